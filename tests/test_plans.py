"""Tests the physical plan shapes that the library relies on for performance at scale."""

import re

import pytest

from rowtrail import Buckets, SourceState
from rowtrail.marketplace import listing_reports, quality, status_reports
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_DIM,
    LISTING_HISTORY,
    LISTING_SOURCE,
    STATUS_SOURCE,
)
from rowtrail.operators.advance import apply_snapshots
from rowtrail.operators.dimension import merge_dimension_recent
from rowtrail.operators.holdings import compute_peak_holdings
from rowtrail.operators.lookup import VersionLookup
from rowtrail.operators.screening import get_accepted_rows, partition_for_validation
from rowtrail.operators.snapshot import compute_snapshot_changes, build_initial_snapshot
from rowtrail.sources.versions import OPEN
from tests.samples import CLOCKS, T1, override_spark_conf


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(spark):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def state(spark, data_dir):
    return SourceState(LISTING_SOURCE.read(spark, data_dir), T1)


@pytest.fixture
def history(spark, data_dir):
    return LISTING_HISTORY.read(spark, data_dir)


def shape(plan):
    """Count the scans, shuffles and joins in a formatted physical plan."""
    return tuple(
        len(re.findall(rf"^\(\d+\) {node}", plan, re.MULTILINE))
        for node in ("Scan", "Exchange", r"\w+Join")
    )


def test_initial_snapshot_does_not_shuffle(state, plan_of):
    assert shape(plan_of(build_initial_snapshot(state, LISTING.snapshot))) == (1, 0, 0)


def test_validation_shuffles_once_after_partial_aggregation(state, plan_of):
    plan = plan_of(get_accepted_rows(state.rows, LISTING.key))
    assert shape(plan) == (1, 1, 0) and "partial_min" in plan


def test_snapshot_run_and_change_set_each_scan_and_shuffle_both_sides_once(
    state, history, plan_of
):
    assert shape(plan_of(apply_snapshots([state], history, LISTING.snapshot))) == (
        2,
        2,
        1,
    )
    # The third shuffle covers only the changes, which can contain duplicates if a key has several open versions.
    assert shape(
        plan_of(compute_snapshot_changes(state, history, LISTING.snapshot))
    ) == (2, 3, 1)


def test_replaying_multiple_snapshots_shuffles_once(state, history, plan_of):
    states = [SourceState(state.rows, run_at) for run_at in CLOCKS]
    assert shape(plan_of(apply_snapshots(states, history, LISTING.snapshot))) == (
        len(CLOCKS) + 1,
        1,
        0,
    )


def test_incremental_dimension_merge_shuffles_each_input_once(
    spark, data_dir, state, history, plan_of
):
    merged_df = merge_dimension_recent(
        history, state.rows, LISTING_DIM.read(spark, data_dir), LISTING, T1
    )
    assert shape(plan_of(merged_df)) == (3, 3, 2)


def test_bucketed_snapshot_run_and_dimension_merge_shuffle_only_source(
    warehouse, state, history, plan_of
):
    history_table = warehouse.history("listing")
    history_table.seed(history)
    history_table.consolidate(Buckets(LISTING.key, 3))
    open_df = history_table.read([OPEN])
    assert shape(plan_of(apply_snapshots([state], open_df, LISTING.snapshot))) == (
        2,
        1,
        1,
    )
    assert shape(
        plan_of(
            merge_dimension_recent(
                open_df, state.rows, history_table.read([OPEN]), LISTING, T1
            )
        )
    ) == (3, 1, 2)


@pytest.mark.parametrize(
    "report",
    [
        listing_reports.listings_as_of,
        listing_reports.listing_seller_tenures,
        listing_reports.dimension_previous_and_latest,
        quality.history_integrity_audit,
        status_reports.history_diff_between,
        status_reports.order_milestones,
    ],
)
def test_simple_reports_use_one_pruned_scan_and_one_shuffle(
    spark, data_dir, plan_of, report
):
    plan = plan_of(report(spark, data_dir))
    assert shape(plan) == (1, 1, 0) and "t1_key" not in plan


@pytest.mark.parametrize(
    "report",
    [
        listing_reports.history_timeline_join,
        listing_reports.seller_peak_inventory,
        listing_reports.seller_revenue_as_was_as_is,
        status_reports.status_daily_counts,
    ],
)
def test_interval_reports_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, data_dir, plan_of, report
):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", plan_of(report(spark, data_dir))
    )


def test_validation_with_string_columns_sorts_once(spark, data_dir, plan_of):
    plan = plan_of(
        get_accepted_rows(
            partition_for_validation(STATUS_SOURCE.read(spark, data_dir), ["id"]),
            ["id"],
        )
    )
    assert (
        shape(plan) == (1, 1, 0)
        and len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1
    )


def test_point_in_time_join_shuffles_each_side_once_and_avoids_sort_aggregate(
    history, plan_of
):
    facts_df = history.selectExpr("list_id", "row_updated_at AS at")
    plan = plan_of(
        VersionLookup(history, LISTING.key, ["listing_key"]).latest_at(facts_df, "at")
    )
    assert shape(plan) == (2, 2, 1) and "SortAggregate" not in plan


def test_peak_holdings_with_hot_key_does_not_recompute_first_window(
    history, plan_of, small_keys_are_hot
):
    skewed_df = history.withColumn("seller_id", history.seller_id % 2)
    assert shape(
        plan_of(compute_peak_holdings(skewed_df, LISTING.key, "seller_id"))
    ) == (2, 4, 1)
