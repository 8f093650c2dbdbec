"""Streaming jobs for the marketplace.

Each ``*_sink`` function builds the handler passed to ``Inbox.start`` for a live stream and registers its output in
the catalog. Each ``stream_*`` function replays the archived table through the same stream in several batches and
returns the stored result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from rowtrail.functions.times import (
    FAR_FUTURE,
    seconds_between,
    start_of_hour,
    to_local_time,
)
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_EXTRACTS,
    LISTING_HISTORY,
    LOCAL_ZONE,
    STATUS_CHANGE_SCHEMA,
    STATUS_CHANGES,
    STATUS_FEED,
    TICKET_PURCHASES,
    format_valid_to,
)
from rowtrail.operators.lookup import VersionLookup
from rowtrail.operators.snapshot import get_open_versions
from rowtrail.plans.dimension_job import DimensionJob
from rowtrail.plans.feed_job import FeedSpec
from rowtrail.sources.tables import StoredTable
from rowtrail.sources.warehouse import MODEL, RAW, SNAPSHOT, Warehouse
from rowtrail.streaming.deltas import DeltaTable
from rowtrail.streaming.extracts import ExtractsSink
from rowtrail.streaming.feed import WRITE_NUMBER, EventHistorySink, MirrorSink
from rowtrail.streaming.inbox import Inbox
from rowtrail.streaming.totals import TotalsSink

# A change counts as late if it is received more than this many seconds after its event time.
_LATE_SECONDS = 3600


def stream_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a mirror of the status table from its CDC stream of inserts, updates and deletes."""
    warehouse = Warehouse.scratch(spark)
    sink = status_mirror_sink(warehouse)
    Inbox(warehouse, "status_current", STATUS_FEED).replay(
        STATUS_FEED.read(spark, data_dir), "received_at", sink
    )
    return spark.sql(sink.query())


def stream_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an event-time status history, handling late, duplicate and out-of-order changes."""
    warehouse = Warehouse.scratch(spark)
    sink = status_history_sink(warehouse)
    Inbox(warehouse, "status_history", STATUS_FEED).replay(
        STATUS_FEED.read(spark, data_dir), "received_at", sink
    )
    return format_valid_to(spark.sql(sink.query()))


def stream_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the change feed's data quality with hourly counts of duplicates, nulls and late changes."""
    warehouse = Warehouse.scratch(spark)
    sink = feed_checks_sink(warehouse)
    Inbox(warehouse, "feed_checks", STATUS_FEED).replay(
        STATUS_FEED.read(spark, data_dir), "received_at", sink
    )
    return spark.sql(sink.query())


def stream_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per event using a point-in-time join of incoming purchases to listing versions."""
    warehouse = Warehouse.scratch(spark)
    sink = event_revenue_sink(warehouse, LISTING_HISTORY.read(spark, data_dir))
    purchases = TICKET_PURCHASES.read(spark, data_dir)
    Inbox(warehouse, "event_revenue", TICKET_PURCHASES).replay(
        purchases, "received_at", sink
    )
    return spark.sql(sink.query())


def stream_listing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the listing dimension as full extracts arrive, and return its open rows with version counts."""
    warehouse = Warehouse.scratch(spark)
    sink = listing_dimension_sink(warehouse)
    extracts = LISTING_EXTRACTS.read(spark, data_dir)
    sink.job.create(extracts.drop("extracted_at"))
    Inbox(warehouse, "listing_dimension", LISTING_EXTRACTS).replay(
        extracts, "extracted_at", sink
    )

    dimension = sink.job.dimension.read()
    version_counts = dimension.groupBy("list_id").agg(count("*").alias("versions"))
    current = get_open_versions(dimension).drop("scd_id", "valid_to")
    return current.join(version_counts, "list_id").select(*current.columns, "versions")


def status_mirror_sink(warehouse: Warehouse) -> MirrorSink:
    """Build a sink that upserts changes into the raw table ``status_current``."""
    key = list(STATUS_CHANGES.key)
    deltas = _deltas(warehouse, RAW, "status_current", STATUS_CHANGE_SCHEMA, key)
    mirror = DeltaTable.of_latest(deltas, key, STATUS_CHANGES.position)
    sink = MirrorSink(mirror, warehouse.quarantine("status_current"), STATUS_CHANGES)
    warehouse.publish_view(RAW, "status_current", sink.query())
    return sink


def status_history_sink(warehouse: Warehouse) -> EventHistorySink:
    """Build a sink that merges changes into the ``status_events`` history."""
    version_key = ["id", "valid_from"]
    schema = "id BIGINT, status STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, deleted BOOLEAN"
    deltas = _deltas(
        warehouse,
        SNAPSHOT,
        "status_events",
        f"{schema}, {WRITE_NUMBER} BIGINT",
        version_key,
    )
    sink = EventHistorySink(
        history=DeltaTable.of_latest(deltas, version_key, WRITE_NUMBER),
        log=warehouse.stream_state("status_history", "log", sorted_by=version_key),
        quarantine=warehouse.quarantine("status_events"),
        spec=FeedSpec(key=["id"], values=["status"]),
        event_time="updated_at",
        open_end=FAR_FUTURE,
    )
    warehouse.publish_view(SNAPSHOT, "status_events", sink.query())
    return sink


def listing_dimension_sink(warehouse: Warehouse) -> ExtractsSink:
    """Build a sink that applies each extract to the ``listing`` history and the ``dim_listing`` dimension.

    Rows are keyed by version ID because two extracts in the same local second would collide on the readable key.
    """
    return ExtractsSink(
        DimensionJob.open(warehouse, replace(LISTING, keyed_by_version_id=True))
    )


def feed_checks_sink(warehouse: Warehouse) -> TotalsSink:
    """Build a sink that aggregates check failure counts into the ``feed_checks`` model."""

    def add_quality_metrics(changes: DataFrame) -> DataFrame:
        failure_conditions = {
            "null_ids": isnull("id"),
            "null_times": isnull("updated_at"),
            "late_changes": seconds_between(col("updated_at"), col("received_at"))
            > _LATE_SECONDS,
        }
        is_new, copies = col("is_new"), col("copies")
        counts = {
            name: when(is_new & failed, 1).otherwise(0)
            for name, failed in failure_conditions.items()
        }
        counts |= {"n_rows": copies, "repeats": copies - is_new.cast("int")}
        return changes.withColumns(
            {"window_start": start_of_hour(col("received_at")), **counts}
        )

    schema = (
        "window_start TIMESTAMP_NTZ, n_rows BIGINT, repeats BIGINT, null_ids BIGINT, null_times BIGINT, "
        "late_changes BIGINT"
    )
    return _totals_sink(
        warehouse,
        "feed_checks",
        schema,
        ["window_start"],
        "change_id",
        add_quality_metrics,
    )


def event_revenue_sink(warehouse: Warehouse, listing_history: DataFrame) -> TotalsSink:
    """Build a sink that sums purchases into ``event_revenue`` by event and local date, skipping undated ones."""
    lookup = VersionLookup(listing_history, LISTING.key, ["event_id"])

    def enrich_purchases(purchases: DataFrame) -> DataFrame:
        return lookup.latest_at(
            purchases.filter("is_new AND purchased_at IS NOT NULL"), "purchased_at"
        ).withColumns(
            {
                "event_id": col("version.event_id"),
                "local_date": to_local_time("purchased_at", LOCAL_ZONE).cast("date"),
                "purchases": lit(1),
                "tickets": zeroifnull("quantity"),
                "revenue": zeroifnull("price_paid"),
            }
        )

    schema = "event_id BIGINT, local_date DATE, purchases BIGINT, tickets BIGINT, revenue DECIMAL(22,2)"
    return _totals_sink(
        warehouse,
        "event_revenue",
        schema,
        ["local_date", "event_id"],
        "purchase_id",
        enrich_purchases,
    )


def _totals_sink(
    warehouse: Warehouse,
    name: str,
    schema: str,
    group_columns: list[str],
    id_column: str,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> TotalsSink:
    totals = DeltaTable.of_sums(
        _deltas(warehouse, MODEL, name, schema, group_columns), group_columns
    )
    warehouse.publish_view(MODEL, name, totals.query())
    return TotalsSink(
        totals,
        warehouse.stream_state(name, "ledger", sorted_by=[id_column]),
        id_column,
        compute_metrics,
    )


def _deltas(
    warehouse: Warehouse, layer: str, name: str, schema: str, key: list[str]
) -> StoredTable:
    """Return the backing table for the view ``name``, creating an empty one if it does not exist."""
    table = warehouse.table(layer, f"{name}_deltas", sorted_by=key)
    table.create(schema)
    return table
