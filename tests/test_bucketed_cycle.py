"""Tests that runs on bucketed tables with corrupt data produce the same rows without shuffling stored data."""

import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import least, lit

from rowtrail import SourceState
from rowtrail.marketplace.dimensions import listing_daily_cycle
from rowtrail.marketplace.project import (
    LISTING_DIM,
    LISTING_EXTRACTS,
    LISTING_HISTORY,
    LISTING_SOURCE,
)
from rowtrail.operators.skew import estimate_bucket_count
from rowtrail.operators.snapshot import build_initial_snapshot
from rowtrail.sources.versions import VersionTable
from tests.samples import (
    OFFER_SCHEMA,
    OFFER_SPEC,
    T2,
    T3,
    collect_multiset,
    override_spark_conf,
    table,
)

EARLY = datetime(2023, 1, 1, 12)
LATER = datetime(2023, 2, 1, 12)


def versions(run_at, *rows):
    return build_initial_snapshot(
        SourceState(table(OFFER_SCHEMA, rows), run_at), OFFER_SPEC.snapshot
    )


def find_shuffled_scans(plan, is_shuffled=False):
    """Return the history and dimension table scans that feed a shuffle."""
    children = plan.children()
    if children.isEmpty() and is_shuffled:
        return re.findall(
            r"(?:snapshot[./]listing|model[./]dim_listing)(?!__state)", plan.toString()
        )
    is_shuffled = {"Exchange": True, "BroadcastExchange": False}.get(
        plan.nodeName(), is_shuffled
    )
    return [
        scan
        for index in range(children.size())
        for scan in find_shuffled_scans(children.apply(index), is_shuffled)
    ]


def test_daily_cycle_does_not_shuffle_stored_tables_after_first_run(
    spark, tmp_path, monkeypatch
):
    # Listing 3 has two open versions with the same surrogate key.
    listings = [(f"{key}-20230101070000", key, 1, 1, 10) for key in (1, 2, 3, 3)]
    timestamps = (EARLY, EARLY, None)
    rows_by_source = {
        LISTING_HISTORY: [
            (str(index), *listing, "", *timestamps)
            for index, listing in enumerate(listings)
        ],
        LISTING_DIM: [(*listing, *timestamps) for listing in listings[:3]],
        LISTING_SOURCE: [(1, 1, 1, 11), (2, 2, 1, 10)],
        LISTING_EXTRACTS: [
            (key, run_at.day, 1, 12, run_at) for run_at in (T2, T3) for key in (1, 3, 4)
        ],
    }
    for source, rows in rows_by_source.items():
        table(source.schema, rows).write.parquet(source.location(str(tmp_path)))
    shuffled_scans = []
    original_write = VersionTable._write

    def spy_on_write(version_table, df, draft):
        if version_table.last_run:
            shuffled_scans.append(
                find_shuffled_scans(df._jdf.queryExecution().executedPlan())
            )
        return original_write(version_table, df, draft)

    monkeypatch.setattr(VersionTable, "_write", spy_on_write)
    with override_spark_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        listing_daily_cycle(spark, str(tmp_path))
    assert shuffled_scans == [[]] * 4


def test_bucket_count_matches_default_parallelism_unless_keys_are_skewed(
    spark, small_keys_are_hot
):
    uniform_df = spark.range(400)
    skewed_df = spark.range(400).select(least("id", lit(100)).alias("id"))
    assert (
        estimate_bucket_count([uniform_df], ["id"])
        == spark.sparkContext.defaultParallelism
    )
    assert estimate_bucket_count([uniform_df, skewed_df], ["id"]) == 0
