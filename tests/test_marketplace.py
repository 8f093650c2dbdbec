"""Tests the marketplace jobs and reports against hand-computed results and their reference SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from rowtrail.cli import main
from rowtrail.marketplace import (
    dimensions,
    listing_snapshots,
    project,
    sql,
    status_snapshots,
    tables,
    upkeep,
)
from rowtrail.marketplace.build import warehouse_build_all
from rowtrail.marketplace.catalog import entry_points
from rowtrail.sources.warehouse import QUARANTINE
from tests import worked_example
from tests.comparing import assert_matches_sql
from tests.hostile import EdgeCaseTableGenerator
from tests.samples import (
    LOW_SKEW_THRESHOLDS,
    collect_multiset,
    override_spark_conf,
    table,
)

ENTRY_POINTS = entry_points()
STATEMENTS = sql.load_statements()


def written(data_dir, rows_by_source):
    for source, rows in rows_by_source.items():
        table(source.schema, rows).write.parquet(source.location(data_dir))
    return str(data_dir)


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    return written(
        tmp_path_factory.mktemp("hostile"),
        EdgeCaseTableGenerator(seed=1, size=900).rows(),
    )


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return written(tmp_path_factory.mktemp("example"), worked_example.TABLES)


def run_checks_concurrently(names, check):
    """Run the check for each entry point and return the completed futures by name.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(check, name) for name in names}


def compare_with_sql(spark, data_dir):
    def check_entry_point(name):
        assert_matches_sql(
            ENTRY_POINTS[name](spark, data_dir), STATEMENTS[name], data_dir
        )

    return run_checks_concurrently(STATEMENTS, check_entry_point)


def assert_matches_worked_example(name, result_df):
    columns, expected_rows = worked_example.EXPECTED_RESULTS[name]
    assert collect_multiset(result_df, *columns.split()) == Counter(expected_rows)


@pytest.fixture(scope="module")
def on_the_example(spark, example_dir):
    def check_entry_point(name):
        assert_matches_worked_example(name, ENTRY_POINTS[name](spark, example_dir))

    return run_checks_concurrently(worked_example.EXPECTED_RESULTS, check_entry_point)


@pytest.fixture(scope="module")
def on_given_tables(spark, data_root):
    return compare_with_sql(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def on_hostile_tables(spark, hostile_dir):
    with override_spark_conf(
        spark, {**LOW_SKEW_THRESHOLDS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return compare_with_sql(spark, hostile_dir)


@pytest.mark.parametrize("name", worked_example.EXPECTED_RESULTS)
def test_result_matches_worked_example(on_the_example, name):
    on_the_example[name].result()


def test_worked_example_covers_all_entry_points_except_estimates():
    approx_entry_points = {
        name for name in ENTRY_POINTS if name.startswith("approx_")
    } | {"listing_reprice_model"}
    assert (
        ENTRY_POINTS.keys() - worked_example.EXPECTED_RESULTS.keys()
        == approx_entry_points
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_sql(on_given_tables, name):
    on_given_tables[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_sql_with_edge_cases_skew_and_auto_broadcast_disabled(
    on_hostile_tables, name
):
    on_hostile_tables[name].result()


def test_per_target_builds_match_full_build_and_rerun_is_idempotent(
    spark, warehouse, example_dir
):
    def build(target=None):
        return warehouse_build_all(spark, example_dir, warehouse.reopened(), target)

    assert collect_multiset(build("status_snapshot"), "target_name") == {
        ("status_snapshot",): 3
    }
    build("listing_snapshot")
    assert_matches_worked_example("warehouse_build_all", build("listing_dimension"))
    assert_matches_worked_example("warehouse_build_all", build())
    assert_matches_worked_example(
        "listing_dimension_job", warehouse.dimension("dim_listing").read()
    )


def test_daily_cycle_uses_custom_table_names_and_is_idempotent(
    spark, warehouse, tmp_path
):
    late_extract_rows = [
        (9, 9, 9, 9, worked_example.D),
        (9, 9, 9, 9, worked_example.RUN),
    ]
    extracts = {
        project.LISTING_EXTRACTS: [
            *worked_example.TABLES[project.LISTING_EXTRACTS],
            *late_extract_rows,
        ]
    }
    data_dir = written(tmp_path, worked_example.TABLES | extracts)
    table_names = {
        "source": "shop_live.offers",
        "history": "shop_past.offers",
        "dimension": "shop_marts.offers",
    }
    for _ in range(2):
        dimensions.listing_daily_cycle(
            spark, data_dir, warehouse.reopened(), **table_names
        )
        assert_matches_worked_example(
            "listing_daily_cycle", spark.table("shop_marts.offers")
        )
        assert spark.table("shop_past.offers").count() == 12
        reasons = collect_multiset(
            warehouse.quarantine("shop_past.offers").read(), "quarantine_reason"
        )
        assert reasons == {
            ("null_key",): 2,
            ("conflicting_key",): 4,
            ("late_extract",): 2,
        }


def test_dimension_refresh_uses_preceding_snapshot_run(spark, warehouse, example_dir):
    listing_snapshots.listing_snapshot_run(spark, example_dir, warehouse)
    refreshed_df = dimensions.listing_dimension_refresh(spark, example_dir, warehouse)
    assert ("4-20230301070000",) in collect_multiset(refreshed_df, "listing_key")


def test_late_change_for_processed_week_appears_in_next_snapshot(
    spark, warehouse, tmp_path
):
    arrival_times = worked_example.RUN, worked_example.RUN, worked_example.E2
    feed = [
        (index, "insert", index, "paid", None, arrived_at)
        for index, arrived_at in enumerate(arrival_times)
    ]
    for name, rows in (("first", feed[:1]), ("second", feed)):
        data_dir = written(tmp_path / name, {project.STATUS_FEED: rows})
        history_df = status_snapshots.status_load_and_snapshot_job(
            spark, data_dir, warehouse
        )
    assert collect_multiset(history_df, "id") == Counter(zip(range(3)))


def test_history_takeover_quarantines_future_dated_version_without_skipping_extracts(
    spark, warehouse, tmp_path
):
    future_version = (
        "z",
        "1-z",
        1,
        99,
        1,
        1,
        "",
        datetime(2032, 1, 1),
        datetime(2032, 1, 1),
        worked_example.C,
    )
    history = {
        project.LISTING_HISTORY: [
            *worked_example.TABLES[project.LISTING_HISTORY],
            future_version,
        ]
    }
    result_df = upkeep.history_takeover(
        spark, written(tmp_path, worked_example.TABLES | history), warehouse
    )
    assert_matches_worked_example("history_takeover", result_df)
    assert ("z", "starts_after_handover") in collect_multiset(
        warehouse.quarantine("listing").read(), "scd_id", "quarantine_reason"
    )
    assert "repaired" not in warehouse.history("listing").read().columns


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (tables.upsert_by_key, "listing_source"),
        (upkeep.history_repair_intervals, "listing_repaired"),
    ],
)
def test_rerun_does_not_duplicate_quarantined_rows(
    spark, warehouse, hostile_dir, job, quarantine
):
    row_counts = []
    for _ in range(2):
        job(spark, hostile_dir, warehouse.reopened())
        row_counts.append(
            spark.table(warehouse.qualified_name(QUARANTINE, quarantine)).count()
        )
    assert row_counts[0] == row_counts[1] > 0


def test_cli_lists_all_entry_points(capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        ENTRY_POINTS
    )


def test_cli_runs_job_in_warehouse(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr("rowtrail.cli.build_session", lambda _: spark)
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    main(
        [
            "update_where",
            "--data",
            data_dir,
            "--warehouse",
            str(tmp_path / "tables"),
            "--output",
            output_dir,
        ]
    )
    assert (tmp_path / "tables" / "raw" / "status_source").is_dir()
    assert_matches_sql(
        spark.read.parquet(output_dir), STATEMENTS["update_where"], data_dir
    )
    with pytest.raises(SystemExit):
        main(["check_unique", "--data", data_dir, "--run-at", "2023-03-01"])
