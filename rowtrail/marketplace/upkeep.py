"""Maintenance jobs that migrate, repair, compact, correct and archive the history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from rowtrail.functions.times import FAR_FUTURE, timestamp_literal, format_month
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_EXTRACTS,
    LISTING_HISTORY,
    SOURCES_AS_OF,
    STATUS,
    STATUS_FEED,
    STATUS_HISTORY,
    format_valid_to,
)
from rowtrail.operators.mutations import get_latest_changes
from rowtrail.operators.rewriting import compact_versions, splice_corrections
from rowtrail.plans.maintenance import (
    archive_closed,
    migrate_open_marker,
    roll_back,
    import_history,
    write_repaired,
)
from rowtrail.plans.snapshot_job import SnapshotJob
from rowtrail.plans.states import Extracts
from rowtrail.sources.warehouse import SNAPSHOT, Warehouse


def history_marker_migration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Migrate the listing history's open versions from a null ``valid_to`` to the far-future sentinel."""
    history = (warehouse or Warehouse.scratch(spark)).history("listing_migrated")
    history.seed(LISTING_HISTORY.read(spark, data_dir))
    migrate_open_marker(history, FAR_FUTURE)
    return format_valid_to(history.read())


def history_repair_intervals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair the listing history so that no listing has overlapping versions or multiple open versions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = warehouse.history("listing_repaired")
    quarantine = warehouse.quarantine("listing_repaired")
    write_repaired(
        LISTING_HISTORY.read(spark, data_dir), history, LISTING.key, quarantine
    )
    return history.read().select(
        "scd_id", "list_id", "valid_from", "valid_to", "repaired"
    )


def history_takeover(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cut: datetime = SOURCES_AS_OF,
) -> DataFrame:
    """Import and repair the legacy listing history up to the cutover time ``cut``, then apply the extracts.

    Versions that start after the cutover and extracts taken before it are quarantined.
    """
    job = SnapshotJob.open(
        warehouse or Warehouse.scratch(spark), "listing", LISTING.snapshot
    )
    legacy_history = LISTING_HISTORY.read(spark, data_dir)
    import_history(job, legacy_history, cut)
    job.replay(Extracts(LISTING_EXTRACTS.read(spark, data_dir)))
    return job.history.read().select(*legacy_history.columns)


def history_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cut: datetime = datetime(2023, 2, 15),
) -> DataFrame:
    """Roll back the status history to ``cut``, and return every version labelled withdrawn, reopened or kept."""
    warehouse = warehouse or Warehouse.scratch(spark)
    original = STATUS_HISTORY.read(spark, data_dir)
    job = SnapshotJob.open(warehouse, "status", STATUS)
    withdrawn = warehouse.table(SNAPSHOT, "status_withdrawn")
    job.history.seed(original)
    roll_back(job, withdrawn, cut)

    remaining = job.history.read().join(
        original.select("scd_id", col("valid_to").alias("was_to")), "scd_id", "left"
    )
    action = when(col("valid_to") != col("was_to"), "reopened").otherwise("kept")
    labelled = remaining.select(*original.columns, action.alias("action"))
    return format_valid_to(
        labelled.union(withdrawn.read().select(*original.columns, lit("withdrawn")))
    )


def history_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact the listing history, treating ``seller_id`` as the only tracked column."""
    history = (warehouse or Warehouse.scratch(spark)).history("listing_compacted")
    history.overwrite(
        compact_versions(
            LISTING_HISTORY.read(spark, data_dir), LISTING.key, ["seller_id"]
        )
    )
    return history.read().drop("listing_key", "t1_key", "row_updated_at")


def history_late_splice(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Correct the status history with late-arriving changes whose event times fall in the period it already covers."""
    original = STATUS_HISTORY.read(spark, data_dir)
    (max_valid_from,) = original.agg(F.max("valid_from")).first()
    is_correction = (
        isnotnull("id")
        & (col("op") != "delete")
        & (col("updated_at") <= timestamp_literal(max_valid_from))
    )
    latest = get_latest_changes(
        STATUS_FEED.read(spark, data_dir).filter(is_correction),
        ["id", "updated_at"],
        "change_id",
    )
    corrections = latest.select(
        "id", "status", "updated_at", col("updated_at").alias("valid_from")
    )

    history = (warehouse or Warehouse.scratch(spark)).history("status_corrected")
    history.overwrite(
        splice_corrections(original, corrections, STATUS.key, STATUS.tracked)
    )
    return format_valid_to(history.read()).select(
        "parent_scd_id", "id", "status", "valid_from", "valid_to"
    )


def history_archive(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    closed_before: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Move old closed status versions to a monthly archive, and return every version with its storage location."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = warehouse.history("status")
    archive = warehouse.table(SNAPSHOT, "status_archive")
    history.seed(STATUS_HISTORY.read(spark, data_dir))
    archive_closed(history, archive, closed_before)
    closed_month = format_month(col("valid_to"))
    archived = archive.read().withColumns(
        {"stored_in": lit("archive"), "closed_month": closed_month}
    )
    active = history.read().withColumn("stored_in", lit("active"))
    return format_valid_to(archived.unionByName(active, allowMissingColumns=True))
