from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from rowtrail import FAR_FUTURE
from rowtrail.marketplace.dimensions import dimension_late_restatement
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_DIM,
    LISTING_HISTORY,
    LISTING_RECOVERED,
)
from rowtrail.operators.audit import reconcile
from rowtrail.operators.screening import get_accepted_rows
from tests.hostile import EdgeCaseTableGenerator
from tests.samples import collect_multiset, table


def versions_valid_at(versions, as_of):
    return [
        row
        for row in versions
        if row.valid_from <= as_of < (row.valid_to or datetime.max)
    ]


def test_restated_history_has_exactly_one_valid_version_per_recovered_row(
    spark, warehouse, data_root
):
    data_dir = str(data_root / "sf0.01")
    key_counts = collect_multiset(
        dimension_late_restatement(spark, data_dir, warehouse), "listing_key"
    )
    assert (
        max(key_counts.values()) == 1
        and collect_multiset(LISTING_DIM.read(spark, data_dir), "listing_key")
        < key_counts
    )

    versions = warehouse.history("listing").read().dropna(subset="list_id").collect()
    recovered_df = get_accepted_rows(
        LISTING_RECOVERED.read(spark, data_dir), ["extracted_at", "list_id"]
    )
    recovered_rows = collect_multiset(
        recovered_df, "extracted_at", "list_id", *LISTING.type2
    )
    extract_times = {extracted_at for extracted_at, *_ in recovered_rows}
    as_of_rows = [
        (ts, row.list_id, row.seller_id, row.event_id)
        for ts in extract_times
        for row in versions_valid_at(versions, ts)
    ]
    assert recovered_rows <= Counter(as_of_rows) and len(
        {row[:2] for row in as_of_rows}
    ) == len(as_of_rows)


def test_restatement_repairs_corrupt_history_without_losing_versions(
    spark, warehouse, tmp_path, small_keys_are_hot
):
    rows_by_source = EdgeCaseTableGenerator(seed=3).rows()
    for source in (LISTING_HISTORY, LISTING_DIM, LISTING_RECOVERED):
        table(source.schema, rows_by_source[source]).write.parquet(
            source.location(tmp_path)
        )
    dimension_late_restatement(spark, str(tmp_path), warehouse)

    restated_df = warehouse.history("listing").read()
    preserved_columns = ("scd_id", "listing_key", "list_id", *LISTING.type2)
    assert collect_multiset(
        LISTING_HISTORY.read(spark, str(tmp_path)), *preserved_columns
    ) < collect_multiset(restated_df, *preserved_columns)
    versions = restated_df.dropna(subset="list_id").collect()
    for extracted_at in {row[-1] for row in rows_by_source[LISTING_RECOVERED]}:
        assert (
            max(
                Counter(
                    row.list_id for row in versions_valid_at(versions, extracted_at)
                ).values()
            )
            == 1
        )
