"""Data quality checks and audits for the marketplace's source, history and dimension tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from rowtrail.functions.keys import fingerprint, version_key
from rowtrail.functions.times import to_local_time
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_DETAILS,
    LISTING_DIM,
    LISTING_EXTRACTS,
    LISTING_HISTORY,
    LISTING_SOURCE,
    LOCAL_ZONE,
    SOURCES_AS_OF,
    STATUS_EXTRACTS,
    STATUS_FEED,
    STATUS_HISTORY,
    STATUS_SOURCE,
)
from rowtrail.operators import audit, checks
from rowtrail.operators.dimension import merge_dimension
from rowtrail.operators.screening import get_accepted_rows

# The columns that must be unique and not null.
_KEY_COLUMNS = {
    LISTING_SOURCE: ["list_id"],
    STATUS_SOURCE: ["id"],
    LISTING_HISTORY: ["scd_id", "listing_key"],
    STATUS_HISTORY: ["scd_id"],
    LISTING_DIM: ["listing_key"],
}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings within each extract. A variant count of one indicates harmless exact duplicates."""
    return checks.check_unique(
        LISTING_EXTRACTS.read(spark, data_dir), ["extracted_at", "list_id"]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status extract rows with a null ``id``, ``status`` or ``updated_at``, and list the null columns."""
    return checks.check_not_null(
        STATUS_EXTRACTS.read(spark, data_dir), ["id", "status", "updated_at"]
    )


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of all declared key checks on the source, history and dimension tables."""
    return checks.check_tables(
        {
            source.name: (
                source.read(spark, data_dir),
                dict.fromkeys(columns, checks.KEY_CHECKS),
            )
            for source, columns in _KEY_COLUMNS.items()
        }
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the listing history for overlaps, gaps, extra open versions and invalid intervals."""
    problems = audit.find_integrity_problems(
        LISTING_HISTORY.read(spark, data_dir), LISTING.snapshot
    )
    return problems.select("scd_id", "problem", "list_id", "valid_from", "valid_to")


def version_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing keys shared by multiple versions, which would make the dimension upsert ambiguous."""
    return audit.version_key_collisions(LISTING_HISTORY.read(spark, data_dir), LISTING)


def dimension_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published dimension with its history and return the mismatched listing keys."""
    return audit.reconcile(
        LISTING_HISTORY.read(spark, data_dir),
        LISTING_DIM.read(spark, data_dir),
        LISTING,
    )


def dimension_rebuild_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published prices that a full rebuild of the dimension would change."""
    history = LISTING_HISTORY.read(spark, data_dir)
    dimension = LISTING_DIM.read(spark, data_dir)
    source = get_accepted_rows(LISTING_SOURCE.read(spark, data_dir), LISTING.key)
    return audit.preview_rebuild(history, source, dimension, LISTING).select(
        "listing_key",
        "list_id",
        col("published.total_price").alias("published_price"),
        col("rebuilt.total_price").alias("rebuilt_price"),
        "is_open",
    )


def dimension_refresh_preview(
    spark: SparkSession, data_dir: str, run_at: datetime = SOURCES_AS_OF
) -> DataFrame:
    """Dry-run a dimension refresh and return the rows it would insert, close or overwrite, with their new values."""
    history = LISTING_HISTORY.read(spark, data_dir)
    dimension = LISTING_DIM.read(spark, data_dir)
    source = get_accepted_rows(LISTING_SOURCE.read(spark, data_dir), LISTING.key)
    merged = merge_dimension(history, source, dimension, LISTING, run_at)
    return merged.filter("inserted OR closed OR overwritten").select(
        "row.*", "inserted", "closed", "overwritten"
    )


def history_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drift between the open versions and the live listings for each seller."""
    versions = audit.detect_source_drift(
        LISTING_HISTORY.read(spark, data_dir),
        LISTING_SOURCE.read(spark, data_dir),
        LISTING,
    )
    drift_counts = [
        count_if(col("drift") == drift_type).alias(drift_type)
        for drift_type in audit.DRIFT_TYPES
    ]
    drift_by_seller = versions.groupBy("seller_id").agg(
        count("*").alias("open_versions"), *drift_counts
    )
    return drift_by_seller.withColumnRenamed("type1_stale", "price_stale")


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each listing details row so other systems can compare wide rows."""
    row_hash = fingerprint(["delivery", "num_tickets", "unit_price", "notes"])
    return LISTING_DETAILS.read(spark, data_dir).select(
        "list_id", "extracted_at", row_hash.alias("fingerprint")
    )


def version_keys_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a readable version key from each status change's local time and flag key collisions."""
    keyed_changes = STATUS_FEED.read(spark, data_dir).select(
        "change_id",
        "id",
        to_local_time("updated_at", LOCAL_ZONE).alias("local_time"),
        version_key(["id"], col("updated_at"), LOCAL_ZONE).alias("version_key"),
    )
    return audit.flag_shared_values(
        keyed_changes, "version_key", "change_id", "collides"
    ).distinct()
