"""Snapshot jobs that maintain listing history tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from rowtrail.functions.compare import exceeds_drift_threshold
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_DETAILS,
    LISTING_EXTRACTS,
    LISTING_HISTORY,
    LISTING_SOURCE,
    SOURCES_AS_OF,
)
from rowtrail.operators.lifecycle import with_changed_columns, with_closing_reason
from rowtrail.operators.snapshot import compute_snapshot_changes
from rowtrail.operators.timeline import backfill
from rowtrail.plans.snapshot_job import SnapshotJob, SourceQuery
from rowtrail.plans.states import Extracts, SourceValidator, validate_and_quarantine
from rowtrail.sources.scratch import materialize
from rowtrail.sources.warehouse import Warehouse
from rowtrail.specs import ALL_COLUMNS, TIMESTAMP_COLUMNS, SnapshotSpec

_VALUE_COLUMNS = ("seller_id", "event_id", "total_price")
_HISTORY_COLUMNS = (
    "scd_id",
    "listing_key",
    "list_id",
    *_VALUE_COLUMNS,
    "t1_key",
    *TIMESTAMP_COLUMNS,
)
_CHANNEL_KEY_EXPR = f"list_id || '/' || translate(trim(delivery), '{ascii_uppercase}', '{ascii_lowercase}')"


def listing_snapshot_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the listing extracts in order, assigning each version a readable key and a price fingerprint."""
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "listing", LISTING.snapshot
    )
    job.catch_up(Extracts(LISTING_EXTRACTS.read(spark, data_dir)))
    return job.history.read().select(*_HISTORY_COLUMNS)


def listing_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SOURCES_AS_OF,
) -> DataFrame:
    """Update the existing listing history from the live source."""
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "listing", LISTING.snapshot
    )
    job.history.seed(LISTING_HISTORY.read(spark, data_dir))
    job.run(LISTING_SOURCE.read(spark, data_dir), run_at)
    return job.history.read().select(*_HISTORY_COLUMNS)


def snapshot_change_set(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = SOURCES_AS_OF,
) -> DataFrame:
    """Stage the inserts, updates and deletes that a run would apply, for review or for an external MERGE."""
    quarantine = (warehouse or Warehouse.scratch(spark)).quarantine("listing_changes")
    spec = SnapshotSpec(key=LISTING.key, tracked=LISTING.type2, hard_deletes=True)
    with SourceValidator(spec.key, quarantine).live_state(
        LISTING_SOURCE.read(spark, data_dir), run_at
    ) as state:
        changes = compute_snapshot_changes(
            state,
            LISTING_HISTORY.read(spark, data_dir).drop("listing_key", "t1_key"),
            spec,
        )
        return materialize(
            changes.select(
                "change_type", "scd_id", "list_id", *_VALUE_COLUMNS, *TIMESTAMP_COLUMNS
            ),
            "changes",
        )


def snapshot_hard_deletes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a history that closes listings deleted from the source and opens a new version if they reappear."""
    spec = SnapshotSpec(key=LISTING.key, tracked=LISTING.type2, hard_deletes=True)
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "listing_presence", spec
    )
    job.replay(Extracts(LISTING_EXTRACTS.read(spark, data_dir)))
    history = with_closing_reason(job.history.read(), spec)
    return history.select(
        "list_id", *_VALUE_COLUMNS, "valid_from", "valid_to", "closed_by"
    )


def snapshot_price_threshold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    percent: int = 10,
) -> DataFrame:
    """Build a history that creates a version only when price drift crosses the ``percent`` threshold.

    Drift is measured against the last recorded price, so small changes accumulate.
    """

    def has_drifted(old: Column, new: Column) -> Column:
        return exceeds_drift_threshold(old["total_price"], new["total_price"], percent)

    spec = SnapshotSpec(key=LISTING.key, tracked=["total_price"], changed=has_drifted)
    job = SnapshotJob.open(warehouse or Warehouse.scratch(spark), "listing_price", spec)
    job.replay(Extracts(LISTING_EXTRACTS.read(spark, data_dir)))
    return job.history.read().select(
        "list_id", *_VALUE_COLUMNS, "valid_from", "valid_to"
    )


def snapshot_all_columns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a listing details history that tracks all columns and lists the changed columns for each version."""
    spec = SnapshotSpec(key=LISTING.key, tracked=ALL_COLUMNS)
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "listing_details", spec
    )
    job.replay(Extracts(LISTING_DETAILS.read(spark, data_dir)))
    return with_changed_columns(job.history.read(), spec).select(
        "list_id",
        "delivery",
        col("seat.section").alias("seat_section"),
        array_size("seat_numbers").alias("seat_count"),
        "num_tickets",
        "unit_price",
        "notes",
        "changed_columns",
        "valid_from",
        "valid_to",
    )


def snapshot_query_composite_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an offer history keyed by seller and event by snapshotting an aggregate query over the listings."""
    spec = SnapshotSpec(
        key=["seller_id", "event_id"],
        tracked=["listings", "lowest_price"],
        hard_deletes=True,
    )
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark),
        "offer",
        spec,
        SourceQuery(LISTING.key, _aggregate_offers),
    )
    job.replay(Extracts(LISTING_EXTRACTS.read(spark, data_dir)))
    return job.history.read().select(*spec.key, *spec.tracked, "valid_from", "valid_to")


def snapshot_key_expression(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an offer history keyed by listing and normalized delivery channel, closing withdrawn offers."""
    spec = SnapshotSpec(
        ["channel"],
        ["num_tickets", "unit_price"],
        hard_deletes=True,
        key_expression=_CHANNEL_KEY_EXPR,
    )
    offer_columns = ["list_id", "delivery", *spec.tracked]
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "listing_channel", spec
    )
    job.replay(
        Extracts(
            LISTING_DETAILS.read(spark, data_dir).select(*offer_columns, "extracted_at")
        )
    )
    return job.history.read().select("scd_id", *offer_columns, "valid_from", "valid_to")


def unit_price_history(warehouse: Warehouse, archives: Iterable[Extracts]) -> DataFrame:
    """Build each listing's unit price history from successive archives, allowing type widening between them."""
    job = SnapshotJob.open(
        warehouse, "unit_price", SnapshotSpec(key=LISTING.key, tracked=["unit_price"])
    )
    for extracts in archives:
        job.replay(extracts)
    return job.history.read().select("list_id", "unit_price", "valid_from", "valid_to")


def history_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the full history, including price changes, from the archived extracts in a single job."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = warehouse.history("listing_backfill")
    quarantine = warehouse.quarantine("listing_backfill")
    extracts = LISTING_EXTRACTS.read(spark, data_dir)
    with validate_and_quarantine(
        extracts, ["extracted_at", *LISTING.key], quarantine
    ) as (states, _):
        history.overwrite(backfill(states, LISTING.key, _VALUE_COLUMNS, "extracted_at"))
    return history.read()


def _aggregate_offers(listings: DataFrame) -> DataFrame:
    grouped = listings.dropna(subset=["seller_id", "event_id"]).groupBy(
        "seller_id", "event_id"
    )
    return grouped.agg(
        count("*").alias("listings"), F.min("total_price").alias("lowest_price")
    )
