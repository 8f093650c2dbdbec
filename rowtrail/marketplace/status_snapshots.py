"""Snapshot jobs that maintain order status history tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2

from rowtrail.errors import CheckFailed
from rowtrail.functions.compare import normalize_text
from rowtrail.functions.times import end_of_week, format_timestamp_micros
from rowtrail.marketplace.project import (
    SOURCES_AS_OF,
    STATUS,
    STATUS_CHANGE_SCHEMA,
    STATUS_CHANGES,
    STATUS_EXTRACTS,
    STATUS_FEED,
    STATUS_HISTORY,
    STATUS_SOURCE,
    STATUS_STAGED,
    normalized_status_differs,
    format_valid_to,
)
from rowtrail.operators.snapshot import build_initial_snapshot
from rowtrail.operators.versioning import SourceState
from rowtrail.plans.feed_job import Mirror, load_and_snapshot
from rowtrail.plans.maintenance import merge_staged
from rowtrail.plans.snapshot_job import SnapshotJob, SourceQuery, require_clean_run
from rowtrail.plans.states import Extracts
from rowtrail.sources.warehouse import RAW, Warehouse
from rowtrail.specs import SnapshotSpec

_VERSION_COLUMNS = ("id", "status", "updated_at", "valid_from", "valid_to")
_HISTORY_COLUMNS = (
    "scd_id",
    "id",
    "status",
    "updated_at",
    "row_updated_at",
    "valid_from",
    "valid_to",
)

_ORDER_STAGES_SQL = """
    SELECT 'order-' || id AS order_code,
        CASE
            WHEN status = 'delivered' THEN 'fulfilled'
            WHEN status IN ('cancelled', 'returned', 'refunded') THEN 'undone'
            WHEN status IN ('placed', 'paid', 'packed', 'in_transit', 'on_hold') THEN 'under_way'
            ELSE 'unknown'
        END AS stage
    FROM {orders}
"""


def status_snapshot_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the status extracts in order into a history table with a far-future ``valid_to`` for open versions."""
    job = SnapshotJob.open(warehouse or Warehouse.scratch(spark), "status", STATUS)
    job.catch_up(Extracts(STATUS_EXTRACTS.read(spark, data_dir)))
    return format_valid_to(job.history.read()).select(*_HISTORY_COLUMNS)


def status_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SOURCES_AS_OF,
) -> DataFrame:
    """Update the existing status history from the live source."""
    job = _bootstrap_status_job(spark, data_dir, warehouse, STATUS)
    job.run(STATUS_SOURCE.read(spark, data_dir).drop("carrier"), run_at)
    return format_valid_to(job.history.read()).select(*_HISTORY_COLUMNS)


def snapshot_added_column(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SOURCES_AS_OF,
) -> DataFrame:
    """Evolve the history schema to track ``carrier``, populating it in a new version of every live order."""
    job = _bootstrap_status_job(
        spark, data_dir, warehouse, replace(STATUS, tracked=["status", "carrier"])
    )
    job.run(STATUS_SOURCE.read(spark, data_dir), run_at)
    history = format_valid_to(job.history.read())
    return history.select(
        "scd_id", "id", "status", "updated_at", "carrier", "valid_from", "valid_to"
    )


def snapshot_event_time_deletes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SOURCES_AS_OF,
) -> DataFrame:
    """Update the existing history, using event time for changes and the run timestamp for hard deletes."""
    job = _bootstrap_status_job(
        spark,
        data_dir,
        warehouse,
        replace(STATUS, event_time="updated_at", hard_deletes=True),
    )
    job.run(STATUS_SOURCE.read(spark, data_dir).drop("carrier"), run_at)
    return format_valid_to(job.history.read()).select(*_VERSION_COLUMNS)


def snapshot_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preflight checks for an event-time snapshot of the live source and return any blocking findings."""
    source = STATUS_SOURCE.read(spark, data_dir)
    history = STATUS_HISTORY.read(spark, data_dir)
    try:
        return require_clean_run(
            source, history, replace(STATUS, event_time="updated_at")
        )
    except CheckFailed as exc:
        return exc.findings


def snapshot_first_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the initial load of an event-time history from the live source, without validation."""
    history = (warehouse or Warehouse.scratch(spark)).history("status_first_load")
    state = SourceState(STATUS_SOURCE.read(spark, data_dir), SOURCES_AS_OF)
    history.overwrite(
        build_initial_snapshot(state, replace(STATUS, event_time="updated_at"))
    )
    columns = [
        "scd_id",
        "id",
        "status",
        "updated_at",
        "carrier",
        "row_updated_at",
        "valid_from",
        "valid_to",
    ]
    return format_valid_to(history.read()).select(*columns)


def snapshot_merge_staged(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge staged change sets from interrupted runs into the existing history."""
    job = _bootstrap_status_job(spark, data_dir, warehouse, STATUS)
    merge_staged(job.history, STATUS_STAGED.read(spark, data_dir), job.quarantine)
    return format_valid_to(job.history.read()).select(*_HISTORY_COLUMNS)


def snapshot_event_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an event-time history from ``updated_at``, quarantining changes whose event time does not advance."""
    spec = SnapshotSpec(key=["id"], tracked=["status"], event_time="updated_at")
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "status_by_event_time", spec
    )
    job.replay(Extracts(STATUS_EXTRACTS.read(spark, data_dir)))
    return job.history.read().select("scd_id", "id", "status", "valid_from", "valid_to")


def snapshot_custom_strategy(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a history with SHA-256 version ids that creates a version only when the normalized status changes."""
    spec = SnapshotSpec(
        key=["id"],
        tracked=["status"],
        changed=normalized_status_differs,
        version_id=_sha256_id,
    )
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "status_by_meaning", spec
    )
    job.replay(Extracts(STATUS_EXTRACTS.read(spark, data_dir)))
    return job.history.read().select("scd_id", "id", "status", "valid_from", "valid_to")


def snapshot_sql_source(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a customer-facing history by snapshotting a SQL query that maps order statuses to coarser stages.

    Matching ignores case and leading or trailing spaces. Null or unrecognized statuses map to the ``unknown`` stage.
    """
    spec = SnapshotSpec(key=["order_code"], tracked=["stage"])
    query = SourceQuery(STATUS.key, _derive_order_stages, result_key=["'order-' || id"])
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "order_stage", spec, query
    )
    job.replay(Extracts(STATUS_EXTRACTS.read(spark, data_dir)))
    return job.history.read().select(
        "scd_id", "order_code", "stage", "valid_from", "valid_to"
    )


def snapshot_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt the last run between writing and publishing, then restart the job."""
    spec = SnapshotSpec(key=["id"], tracked=["status"], hard_deletes=True)
    warehouse = Warehouse.scratch(spark)
    extracts = Extracts(STATUS_EXTRACTS.read(spark, data_dir))
    interrupted_job = SnapshotJob.open(warehouse, "status", spec)
    for state in interrupted_job.pending(extracts):
        pending_commit = interrupted_job.prepare(state)
        if state.run_at < extracts.clocks[-1]:
            interrupted_job.history.publish(pending_commit)

    restarted_job = SnapshotJob.open(warehouse.reopened(), "status", spec)
    restarted_job.catch_up(Extracts(STATUS_EXTRACTS.read(spark, data_dir)))
    return restarted_job.history.read().select(*_VERSION_COLUMNS)


def status_load_and_snapshot_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the change feed to a raw status table in weekly batches, snapshotting the table after each batch."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = SnapshotJob.open(warehouse, "status_from_feed", STATUS)
    mirror = status_mirror(warehouse, "status")
    load_and_snapshot(
        STATUS_FEED.read(spark, data_dir), end_of_week(col("received_at")), mirror, job
    )
    return format_valid_to(job.history.read()).select(*_VERSION_COLUMNS)


def status_mirror(warehouse: Warehouse, name: str) -> Mirror:
    """Return a mirror that applies the change feed to a raw table, creating an empty table if none exists."""
    table = warehouse.table(RAW, name)
    table.create(STATUS_CHANGE_SCHEMA)
    return Mirror(table, STATUS_CHANGES)


def _bootstrap_status_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, spec: SnapshotSpec
) -> SnapshotJob:
    """Create a status snapshot job, seeding its history from ``data_dir`` if the table does not exist."""
    job = SnapshotJob.open(warehouse or Warehouse.scratch(spark), "status", spec)
    job.history.seed(STATUS_HISTORY.read(spark, data_dir))
    return job


def _derive_order_stages(orders: DataFrame) -> DataFrame:
    return orders.sparkSession.sql(
        _ORDER_STAGES_SQL, orders=orders.withColumn("status", normalize_text("status"))
    )


def _sha256_id(key: Sequence[Column], valid_from: Column) -> Column:
    return sha2(
        concat_ws(
            "@",
            *[column.cast("string") for column in key],
            format_timestamp_micros(valid_from),
        ),
        256,
    )
