"""Jobs that publish hybrid (SCD Type 1 and Type 2) listing dimensions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtrail.functions.times import FAR_FUTURE, resolve_run_timestamp
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_DETAILS,
    LISTING_DIM,
    LISTING_EXTRACTS,
    LISTING_HISTORY,
    LISTING_RECOVERED,
    LISTING_SOURCE,
    LOCAL_ZONE,
    SOURCES_AS_OF,
    STATUS_EXTRACTS,
    normalized_status_differs,
    format_valid_to,
)
from rowtrail.operators.skew import estimate_bucket_count
from rowtrail.plans.dimension_job import DimensionJob
from rowtrail.plans.restatement import restate
from rowtrail.plans.states import Extracts, quarantine_late
from rowtrail.sources.warehouse import RAW, Warehouse
from rowtrail.specs import DimensionSpec

DETAILS = DimensionSpec(
    name="details",
    key=["list_id"],
    type2=["delivery"],
    type1=["num_tickets", "unit_price", "notes"],
    zone=LOCAL_ZONE,
)

# Withdrawn listings are closed as hard deletes. Keyed by version id because no consumer joins on a readable key.
LISTED = replace(
    LISTING,
    name="listed",
    hard_deletes=True,
    open_end=FAR_FUTURE,
    keyed_by_version_id=True,
)

# Orders versioned by event time. updated_at is also overwritten in place while the normalized status is unchanged.
ORDERS = DimensionSpec(
    name="status",
    key=["id"],
    type2=["status"],
    type1=["updated_at"],
    zone=LOCAL_ZONE,
    event_time="updated_at",
    changed=normalized_status_differs,
)


def listing_dimension_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the listing dimension from raw extracts, running a snapshot and then a build for each extract."""
    job = DimensionJob.open(warehouse or Warehouse.scratch(spark), LISTING)
    job.catch_up(Extracts(LISTING_EXTRACTS.read(spark, data_dir)))
    return job.dimension.read()


def listing_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SOURCES_AS_OF,
    source: str | None = None,
    history: str = "listing",
    dimension: str = "dim_listing",
) -> DataFrame:
    """Snapshot the live source and refresh the existing dimension, then repeat for each extract.

    ``source``, ``history`` and ``dimension`` are catalog table names, either ``schema.table`` or relative to the
    warehouse. Missing tables are seeded from ``data_dir`` and bucketed by listing, so scheduled runs do not
    shuffle them. Extracts taken at or before ``run_at`` are quarantined.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    num_buckets = estimate_bucket_count(
        [table.read(spark, data_dir) for table in (LISTING_HISTORY, LISTING_DIM)],
        LISTING.key,
    )
    job = _bootstrap_listing_job(
        spark,
        data_dir,
        warehouse,
        history=history,
        dimension=dimension,
        buckets=num_buckets,
    )
    if not source or not spark.catalog.tableExists(source):
        source = warehouse.register(RAW, LISTING_SOURCE, data_dir, source)
    job.run(LISTING_SOURCE.read_table(spark, source), run_at)

    extracts = Extracts(LISTING_EXTRACTS.read(spark, data_dir))
    late_timestamps = [
        timestamp
        for timestamp in extracts.clocks
        if timestamp <= resolve_run_timestamp(run_at)
    ]
    quarantine_late(extracts, late_timestamps, job.snapshots.quarantine)
    job.catch_up(extracts)
    return spark.table(job.dimension.name)


def listing_dimension_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SOURCES_AS_OF,
) -> DataFrame:
    """Refresh the published dimension from the stored history and the live source, preserving Type 1 overwrites."""
    job = _create_listing_job(warehouse or Warehouse.scratch(spark))
    job.dimension.seed(LISTING_DIM.read(spark, data_dir))
    with job.snapshots.screening.live_state(
        LISTING_SOURCE.read(spark, data_dir), run_at
    ) as state:
        job.writer.refresh(_read_stored_history(job, data_dir), state)
    return job.dimension.read()


def listing_dimension_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SOURCES_AS_OF,
) -> DataFrame:
    """Fully rebuild the dimension from the stored history and the live source, replacing any existing dimension."""
    job = _create_listing_job(warehouse or Warehouse.scratch(spark))
    with job.snapshots.screening.live_state(
        LISTING_SOURCE.read(spark, data_dir), run_at
    ) as state:
        job.writer.rebuild(_read_stored_history(job, data_dir), state)
    return job.dimension.read()


def dimension_late_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Restate the history and the dimension from recovered extracts, starting with the missed extract at ``since``.

    ``since`` defaults to the earliest recovered extract. Published keys and Type 1 overwrites are preserved, and
    overlapping versions from ``since`` onward are repaired.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    job = _bootstrap_listing_job(spark, data_dir, warehouse)
    recovered = Extracts(LISTING_RECOVERED.read(spark, data_dir))
    if recovered.clocks:
        restate(
            job,
            recovered,
            since or recovered.clocks[0],
            warehouse.quarantine("listing_recovered"),
        )
    return job.dimension.read()


def dimension_catch_up_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from missed builds: build after the first snapshot, then catch up only after the last."""
    job = DimensionJob.open(Warehouse.scratch(spark), LISTING)
    extracts = Extracts(LISTING_EXTRACTS.read(spark, data_dir))
    job.create(extracts.rows.drop(extracts.clock))
    for state in job.snapshots.pending(extracts):
        job.snapshots.apply(state)
        if state.run_at in (extracts.clocks[0], extracts.clocks[-1]):
            job.build(state)
    return job.dimension.read()


def dimension_many_type1_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the listing details dimension, with delivery as Type 2 and ticket count, price and notes as Type 1."""
    job = DimensionJob.open(warehouse or Warehouse.scratch(spark), DETAILS)
    job.catch_up(
        Extracts(LISTING_DETAILS.read(spark, data_dir).drop("seat", "seat_numbers"))
    )
    return job.dimension.read()


def dimension_sentinel_deletes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the listing dimension with hard deletes and a far-future ``valid_to`` sentinel for open versions.

    The sentinel is not converted to local time.
    """
    job = DimensionJob.open(warehouse or Warehouse.scratch(spark), LISTED)
    job.catch_up(Extracts(LISTING_EXTRACTS.read(spark, data_dir)))
    return format_valid_to(job.dimension.read()).drop(
        LISTED.row_key, LISTED.version_key
    )


def status_dimension_event_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an event-time order dimension that creates a version only when the normalized status changes."""
    job = DimensionJob.open(
        warehouse or Warehouse.scratch(spark), ORDERS, history="status_meanings"
    )
    job.catch_up(Extracts(STATUS_EXTRACTS.read(spark, data_dir)))
    return job.dimension.read()


def _create_listing_job(warehouse: Warehouse, **options: str | int) -> DimensionJob:
    """Create a listing job that quarantines the stored history's known key collisions instead of failing the build."""
    return DimensionJob.open(warehouse, LISTING, quarantine_versions=True, **options)


def _bootstrap_listing_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, **options: str | int
) -> DimensionJob:
    """Create a listing job, seeding its history and dimension from ``data_dir`` if they do not exist."""
    job = _create_listing_job(warehouse, **options)
    job.history.seed(LISTING_HISTORY.read(spark, data_dir))
    job.dimension.seed(LISTING_DIM.read(spark, data_dir))
    return job


def _read_stored_history(job: DimensionJob, data_dir: str) -> DataFrame:
    """Read the history from the warehouse, falling back to ``data_dir`` if no snapshot has run yet."""
    return (
        job.history.read()
        if job.history.exists
        else LISTING_HISTORY.read(job.history.spark, data_dir)
    )
