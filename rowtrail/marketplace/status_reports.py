"""Reports on orders, built from the status history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtrail.functions.compare import normalize_text
from rowtrail.functions.times import seconds_between
from rowtrail.marketplace.project import STATUS, STATUS_HISTORY
from rowtrail.operators import lifecycle
from rowtrail.operators.as_of import diff_between

_MILESTONES = ("placed", "paid", "in_transit", "delivered")


def history_diff_between(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2023, 2, 1),
    second: datetime = datetime(2023, 2, 20),
) -> DataFrame:
    """Return the orders that were added, removed or changed between two UTC timestamps."""
    return diff_between(
        STATUS_HISTORY.read(spark, data_dir), STATUS.key, ["status"], first, second
    )


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and report their durations."""
    return lifecycle.count_transitions(
        STATUS_HISTORY.read(spark, data_dir), STATUS.key, "status"
    )


def status_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status at the start of each day."""
    return lifecycle.compute_daily_counts(
        STATUS_HISTORY.read(spark, data_dir), STATUS.key, "status"
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its milestone timestamps (matched on normalized status) and latest status."""
    history = STATUS_HISTORY.read(spark, data_dir).withColumn(
        "meaning", normalize_text("status")
    )
    milestone_conditions = {
        f"{status}_at": col("meaning") == status for status in _MILESTONES
    }
    orders = lifecycle.compute_milestones(
        history, STATUS.key, "status", milestone_conditions
    )
    duration = seconds_between(col("placed_at"), col("delivered_at"))
    return orders.withColumn("seconds_to_deliver", duration.cast("double"))


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time that orders spend in each status."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return lifecycle.estimate_lifetime_quantiles(
        STATUS_HISTORY.read(spark, data_dir), "status", quantiles
    )
