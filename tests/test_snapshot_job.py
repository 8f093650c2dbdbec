from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from rowtrail import (
    FAR_FUTURE,
    CheckFailed,
    Extracts,
    LateRun,
    SnapshotJob,
    SnapshotSpec,
    SourceQuery,
    SourceState,
)
from rowtrail.operators.advance import MAX_STATES_PER_PASS
from rowtrail.plans.maintenance import migrate_open_marker, roll_back, write_repaired
from rowtrail.plans.snapshot_job import require_clean_run
from rowtrail.sources.versions import CLOSED
from rowtrail.sources.warehouse import SNAPSHOT
from tests.samples import (
    ORDER_SCHEMA,
    T1,
    T2,
    T3,
    T4,
    collect_multiset,
    make_extracts,
    inject_failure,
    table,
)

STATUS = SnapshotSpec(key=["id"], tracked=["status"])
JAN = datetime(2023, 1, 31)
FEB = datetime(2023, 2, 1)
INTERVAL_COLUMNS = ("id", "status", "valid_from", "valid_to")


def make_state(run_at, *statuses):
    return SourceState(
        table(
            ORDER_SCHEMA, [(key, status, JAN) for key, status in enumerate(statuses, 1)]
        ),
        run_at,
    )


def test_restart_retries_only_unpublished_run_without_quarantine_duplicates(warehouse):
    invalid_rows = [(None, "x", JAN), (2, "x", JAN), (2, "y", JAN)]
    archive = make_extracts(
        ORDER_SCHEMA,
        {T1: [(1, "a", JAN), *invalid_rows], T2: [(1, "b", JAN), *invalid_rows]},
    )
    interrupted_job = SnapshotJob.open(warehouse, "status", STATUS)
    for validated_state in interrupted_job.pending(archive):
        draft = interrupted_job.prepare(validated_state)
        if validated_state.run_at == T1:
            interrupted_job.history.publish(draft)

    job = SnapshotJob.open(warehouse.reopened(), "status", STATUS)
    assert collect_multiset(
        warehouse.spark.table(job.history.name), *INTERVAL_COLUMNS
    ) == Counter([(1, "a", T1, None)])
    revision_before = job.history.latest.number
    job.catch_up(archive)
    job.catch_up(archive)
    job.run(table(ORDER_SCHEMA, [(1, "c", JAN)]), T2)

    assert job.history.latest.number == revision_before + 1
    assert collect_multiset(job.history.read(), *INTERVAL_COLUMNS) == Counter(
        [(1, "a", T1, T2), (1, "b", T2, None)]
    )
    assert collect_multiset(job.quarantine.read(), "id", "quarantine_reason") == {
        (None, "null_key"): 2,
        (2, "conflicting_key"): 4,
    }


def test_failed_run_leaves_history_unchanged(warehouse):
    job = SnapshotJob.open(warehouse, "status", STATUS)
    job.apply(make_state(T1, "a"))
    with pytest.raises(Exception, match="stopped by the test"):
        job.apply(
            SourceState(inject_failure(make_state(T2, "b").rows.repartition(2)), T2)
        )
    assert job.history.last_run == T1
    assert collect_multiset(job.history.read(), *INTERVAL_COLUMNS) == Counter(
        [(1, "a", T1, None)]
    )


def test_run_preserves_closed_version_files_and_records_metrics(warehouse):
    job = SnapshotJob.open(warehouse, "status", STATUS)
    job.apply(make_state(T1, "a", "a"))
    job.apply(make_state(T2, "b", "a"))
    closed_files = set(job.history.read([CLOSED]).inputFiles())
    job.apply(make_state(T3, "c", "a", "a"))
    assert closed_files < set(job.history.read([CLOSED]).inputFiles())
    assert job.history.latest.summary == {"inserted": 2, "closed": 1}
    assert job.history.progress["rows"] == {"open": 3, "closed": 2}


def test_empty_source_closes_all_versions_and_run_time_defaults_to_now(warehouse):
    job = SnapshotJob.open(warehouse, "status", replace(STATUS, hard_deletes=True))
    job.apply(make_state(T1, "a"))
    job.run(table(ORDER_SCHEMA, []))
    assert job.history.last_run > T4
    assert collect_multiset(job.history.read(), *INTERVAL_COLUMNS) == Counter(
        [(1, "a", T1, job.history.last_run)]
    )


def test_rejects_extract_timestamp_dependent_on_session_time_zone(spark):
    with pytest.raises(ValueError, match="timestamp_ntz"):
        Extracts(spark.sql("SELECT 1 AS id, current_timestamp() AS extracted_at"))


def test_stale_event_times_are_quarantined(warehouse):
    job = SnapshotJob.open(
        warehouse, "status", replace(STATUS, event_time="updated_at")
    )
    job.replay(
        make_extracts(
            ORDER_SCHEMA,
            {
                T1: [(1, "a", FEB), (2, "a", None)],
                T2: [(1, "b", FEB)],
                T3: [(1, "c", JAN)],
            },
        )
    )
    assert collect_multiset(job.history.read(), *INTERVAL_COLUMNS) == Counter(
        [(1, "a", FEB, None)]
    )
    assert collect_multiset(job.quarantine.read(), "id", "status") == Counter(
        [(2, "a"), (1, "b"), (1, "c")]
    )


def test_new_tracked_column_versions_each_key_once_and_evolves_catalog_schema(
    warehouse,
):
    SnapshotJob.open(warehouse, "status", STATUS).apply(make_state(T1, "a"))
    job = SnapshotJob.open(
        warehouse, "status", replace(STATUS, tracked=["status", "carrier"])
    )
    job.replay(
        make_extracts(
            f"{ORDER_SCHEMA}, carrier STRING",
            dict.fromkeys([T2, T3, T4], [(1, "a", JAN, None)]),
        )
    )
    history_df = warehouse.spark.table(job.history.name)
    assert collect_multiset(history_df, "carrier", "valid_from", "valid_to") == Counter(
        [(None, T1, T2), (None, T2, None)]
    )


def test_changing_open_end_sentinel_requires_migration(warehouse):
    SnapshotJob.open(warehouse, "status", STATUS).apply(make_state(T1, "a"))
    job = SnapshotJob.open(warehouse, "status", replace(STATUS, open_end=FAR_FUTURE))
    with pytest.raises(ValueError, match="migrate"):
        job.apply(make_state(T2, "a"))
    migrate_open_marker(job.history, FAR_FUTURE)
    with pytest.raises(ValueError, match="migrate"):
        SnapshotJob.open(warehouse, "status", STATUS).apply(make_state(T2, "a"))
    job.apply(make_state(T2, "a"))
    assert job.history.is_sound
    assert collect_multiset(job.history.read(), *INTERVAL_COLUMNS) == Counter(
        [(1, "a", T1, FAR_FUTURE)]
    )


def test_corrupt_history_is_certified_only_after_repair(warehouse):
    job = SnapshotJob.open(warehouse, "status", STATUS)
    schema = f"{ORDER_SCHEMA}, scd_id STRING, row_updated_at TIMESTAMP_NTZ, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    job.history.seed(
        table(
            schema, [(1, "a", JAN, "x", T1, T1, None), (1, "b", JAN, "y", T2, T2, None)]
        )
    )
    with pytest.raises(CheckFailed) as exc_info:
        job.certify(T2)
    assert collect_multiset(exc_info.value.findings) == {(1,): 1}

    write_repaired(job.history.read(), job.history, STATUS.key, job.quarantine)
    with pytest.raises(CheckFailed, match="future"):
        job.certify(T1)
    job.certify(T2)
    job.apply(make_state(T3, "c"))
    assert job.history.is_sound
    assert collect_multiset(job.history.read(), *INTERVAL_COLUMNS) == Counter(
        [(1, "a", T1, T2), (1, "b", T2, T3), (1, "c", T3, None)]
    )


def test_supports_sql_source_query_with_computed_key(warehouse):
    def select_order_codes(orders_df):
        return warehouse.spark.sql(
            "SELECT 'order-' || id AS code, status FROM {orders}", orders=orders_df
        )

    job = SnapshotJob.open(
        warehouse,
        "coded",
        replace(STATUS, key=["code"]),
        SourceQuery(["id"], select_order_codes),
    )
    job.replay(make_extracts(ORDER_SCHEMA, {T1: [(1, "a", JAN)], T2: [(1, "b", JAN)]}))
    assert collect_multiset(job.history.read(), "code", "valid_to") == Counter(
        [("order-1", T2), ("order-1", None)]
    )


def test_source_query_with_duplicate_keys_fails_run(warehouse):
    query = SourceQuery(
        ["id"], lambda orders_df: orders_df.selectExpr("'same' AS code", "status")
    )
    job = SnapshotJob.open(warehouse, "coded", replace(STATUS, key=["code"]), query)
    with pytest.raises(Exception, match="null or repeated code"):
        job.apply(make_state(T1, "a", "b"))
    assert not job.history.exists


def test_multi_pass_replay_continues_from_stored_history(warehouse):
    run_times = [T1 + timedelta(hours=hour) for hour in range(MAX_STATES_PER_PASS + 2)]
    job = SnapshotJob.open(warehouse, "status", STATUS)
    job.replay(
        make_extracts(
            ORDER_SCHEMA,
            {
                run_at: [(1, str(hour // 3), JAN)]
                for hour, run_at in enumerate(run_times)
            },
        )
    )
    start_times = run_times[::3]
    assert collect_multiset(job.history.read(), "valid_from", "valid_to") == Counter(
        zip(start_times, [*start_times[1:], None])
    )


def test_require_clean_run_raises_on_any_violation(warehouse):
    job = SnapshotJob.open(
        warehouse, "status", replace(STATUS, event_time="updated_at")
    )
    job.apply(make_state(T1, "a"))
    assert require_clean_run(
        table(ORDER_SCHEMA, [(1, "b", FEB)]), job.history.read(), job.spec
    ).isEmpty()
    with pytest.raises(CheckFailed) as exc_info:
        require_clean_run(
            table(ORDER_SCHEMA, [(1, "b", JAN)]), job.history.read(), job.spec
        )
    assert collect_multiset(exc_info.value.findings) == {("same_time", 1, 1): 1}


def test_late_extract_is_rejected_or_quarantined_once_and_processed_extract_is_skipped(
    warehouse,
):
    job = SnapshotJob.open(warehouse, "status", STATUS)
    states = {
        run_at: [(1, status, JAN)] for run_at, status in zip((T1, T2, T3, T4), "abcd")
    }
    job.replay(
        make_extracts(ORDER_SCHEMA, {run_at: states[run_at] for run_at in (T1, T3)})
    )
    with pytest.raises(LateRun):
        job.run(table(ORDER_SCHEMA, states[T2]), T2)
    for _ in range(2):
        job.catch_up(make_extracts(ORDER_SCHEMA, states))
    assert collect_multiset(job.quarantine.read(), "status", "quarantine_reason") == {
        ("b", "late_extract"): 1
    }
    assert collect_multiset(job.history.read(), "status") == Counter(zip("acd"))


@pytest.mark.parametrize("is_sound", [True, False])
def test_wider_source_type_widens_history_and_quarantine_schemas(warehouse, is_sound):
    def make_prices_df(price_type, *rows):
        return table(
            f"id INT, price {price_type}",
            [(key, Decimal(price)) for key, price in rows],
        )

    job = SnapshotJob.open(warehouse, "prices", SnapshotSpec(["id"], ["price"]))
    job.run(make_prices_df("DECIMAL(12,2)", (1, "1.25"), (2, "2.50"), (None, "1")), T1)
    if not is_sound:
        job.history.overwrite(job.history.read())
    job.run(
        make_prices_df(
            "DECIMAL(8,4)", (1, "1.2549"), (2, "2.5"), (3, "7.7777"), (None, "0.0001")
        ),
        T2,
    )

    history_df = warehouse.spark.table(job.history.name)
    assert dict(history_df.dtypes)["price"] == "decimal(14,4)"
    expected = [("1.25", T2), ("1.2549", None), ("2.5", None), ("7.7777", None)]
    assert collect_multiset(history_df, "price", "valid_to") == Counter(
        (Decimal(price), valid_to) for price, valid_to in expected
    )
    assert collect_multiset(job.quarantine.read(), "price") == Counter(
        [(1,), (Decimal("0.0001"),)]
    )
    with pytest.raises(TypeError, match="cannot be widened"):
        job.run(table("id INT, price DOUBLE", [(1, 0.1)]), T3)
    assert job.history.last_run == T2


@pytest.mark.parametrize(
    ("key", "result_key"), [("id", []), ("code", ["'order-' || id"])]
)
def test_quarantined_source_query_key_is_not_treated_as_hard_delete(
    warehouse, key, result_key
):
    query = SourceQuery(
        ["id"],
        lambda orders_df: orders_df.selectExpr(
            "id", "'order-' || id AS code", "status"
        ),
        result_key,
    )
    job = SnapshotJob.open(
        warehouse, "queried", replace(STATUS, key=[key], hard_deletes=True), query
    )
    job.catch_up(
        make_extracts(
            ORDER_SCHEMA,
            {T1: [(1, "a", JAN), (2, "a", JAN)], T2: [(1, "a", JAN), (1, "b", JAN)]},
        )
    )
    assert collect_multiset(job.history.read(), "id", "valid_to") == Counter(
        [(1, None), (2, T2)]
    )


def test_externally_written_history_supports_key_expression_and_change_type_column(
    warehouse,
):
    spec = SnapshotSpec(
        ["code"], ["change_type"], hard_deletes=True, key_expression="lower(name)"
    )
    job = SnapshotJob.open(warehouse, "audit", spec)
    job.run(
        table(
            "name STRING, change_type STRING",
            [("A", "insert"), ("b", "update"), ("c", "x")],
        ),
        T1,
    )
    job.history.overwrite(job.history.read())
    job.run(
        table(
            "name STRING, change_type STRING", [("a", "delete"), ("c", "x"), ("C", "x")]
        ),
        T2,
    )
    job.certify(T2)
    assert "code" not in job.history.read().columns
    assert collect_multiset(
        job.history.read(), "name", "change_type", "valid_to"
    ) == Counter(
        [
            ("A", "insert", T2),
            ("a", "delete", None),
            ("b", "update", T2),
            ("c", "x", None),
        ]
    )


def test_rollback_is_idempotent_and_allows_reruns(warehouse):
    job = SnapshotJob.open(warehouse, "status", STATUS)
    rolled_back_table = warehouse.table(SNAPSHOT, "withdrawn")
    job.replay(
        make_extracts(
            ORDER_SCHEMA,
            {
                T1: [(1, "a", JAN)],
                T3: [(1, "bad", JAN)],
                T4: [(1, "worse", JAN), (None, "x", JAN)],
            },
        )
    )
    for _ in range(2):
        roll_back(job, rolled_back_table, T2)
        assert (
            collect_multiset(job.history.read(), *INTERVAL_COLUMNS)
            == {(1, "a", T1, None): 1}
            and job.history.last_run == T1
        )
        assert collect_multiset(rolled_back_table.read(), *INTERVAL_COLUMNS) == Counter(
            [(1, "bad", T3, T4), (1, "worse", T4, None)]
        )
    job.run(table(ORDER_SCHEMA, [(1, "b", JAN), (None, "y", JAN)]), T4)
    assert collect_multiset(job.quarantine.read(), "status") == Counter(zip("xy"))
    assert collect_multiset(job.history.read(), *INTERVAL_COLUMNS) == Counter(
        [(1, "a", T1, T4), (1, "b", T4, None)]
    )
    assert job.history.runs_since(T1) == {T1, T4}
