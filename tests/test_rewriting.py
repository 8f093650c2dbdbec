"""Tests the invariants that every history rewrite must preserve, using a heavily corrupted history."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rowtrail import FAR_FUTURE, SnapshotSpec
from rowtrail.marketplace.project import STATUS_HISTORY
from rowtrail.operators.audit import find_integrity_problems
from rowtrail.operators.rewriting import (
    compact_versions,
    repair_intervals,
    splice_corrections,
    switch_open_marker,
)
from tests.hostile import EdgeCaseTableGenerator
from tests.samples import T1, T2, T3, T4, collect_multiset, table

KEY, TRACKED = ["id"], ["status"]


@pytest.fixture
def damaged(spark):
    return table(
        STATUS_HISTORY.schema, EdgeCaseTableGenerator(seed=2).rows()[STATUS_HISTORY]
    ).filter("id IS NOT NULL")


def collect_problems(history_df):
    return {
        problem
        for (problem,) in collect_multiset(
            find_integrity_problems(history_df, SnapshotSpec(KEY, TRACKED)), "problem"
        )
    }


def test_repair_leaves_only_gaps_and_empty_versions_and_is_idempotent(damaged):
    assert collect_problems(damaged) == {
        "empty",
        "extra_open",
        "gap",
        "inverted",
        "overlap",
    }
    repaired_df = repair_intervals(damaged, KEY)
    assert collect_problems(repaired_df) == {"empty", "gap"}
    assert repair_intervals(repaired_df, KEY).filter("repaired").isEmpty()


def test_compaction_accounts_for_every_version(damaged):
    compacted_df = compact_versions(repair_intervals(damaged, KEY), KEY, TRACKED)
    row_count, merged_version_count = compacted_df.agg(
        count("*"), F.sum("merged_versions")
    ).first()
    assert row_count < merged_version_count == damaged.count()


def test_switch_open_marker_round_trips(damaged):
    null_marker_df = switch_open_marker(damaged, None)
    far_future_marker_df = switch_open_marker(null_marker_df, FAR_FUTURE)
    assert far_future_marker_df.filter("valid_to IS NULL").isEmpty()
    assert collect_multiset(
        switch_open_marker(far_future_marker_df, None)
    ) == collect_multiset(null_marker_df)


def test_splice_corrections_assigns_unique_ids_and_is_idempotent(spark):
    updated_at = datetime(2020, 1, 1)
    history_df = table(
        STATUS_HISTORY.schema,
        [
            ("x", 1, "a", updated_at, T1, T1, None),
            ("y", 2, "a", updated_at, T1, T1, T3),
        ],
    )
    corrections_df = table(
        "id BIGINT, status STRING, valid_from TIMESTAMP_NTZ",
        [(1, None, T2), (1, None, T3), (1, "a", T4), (2, "b", T1), (2, "c", T3)],
    )
    spliced_df = splice_corrections(history_df, corrections_df, KEY, TRACKED)
    assert collect_multiset(
        spliced_df, "parent_scd_id", "status", "updated_at", "valid_from", "valid_to"
    ) == Counter(
        [
            ("x", "a", updated_at, T1, T2),
            ("x", None, updated_at, T2, T4),
            ("x", "a", updated_at, T4, None),
            ("y", "b", updated_at, T1, T3),
        ]
    )
    id_counts = collect_multiset(spliced_df, "scd_id")
    assert len(id_counts) == 4 and {("x",), ("y",)} < id_counts.keys()
    rerun_df = splice_corrections(spliced_df, corrections_df, KEY, TRACKED)
    assert collect_multiset(rerun_df.drop("parent_scd_id")) == collect_multiset(
        spliced_df.drop("parent_scd_id")
    )


def test_no_op_corrections_are_not_joined_to_overlapping_versions(spark):
    """Guard against join explosion: pairing every correction with every version would produce 400 million rows."""
    timestamps = [T1 + timedelta(seconds=offset) for offset in range(40_000)]
    history_df = table(
        STATUS_HISTORY.schema,
        [(str(ts), 1, "a", ts, ts, ts, None) for ts in timestamps[:20_000]],
    )
    correction_rows = [*[(1, "a", ts) for ts in timestamps[20_000:]], (1, "b", T4)]
    corrections_df = table(
        "id BIGINT, status STRING, valid_from TIMESTAMP_NTZ", correction_rows
    )
    spliced_df = splice_corrections(history_df, corrections_df, KEY, TRACKED)
    assert collect_multiset(spliced_df, "status", "valid_to") == {
        ("a", T4): 20_000,
        ("b", None): 20_000,
    }
