"""Analyze transitions between the versions of each key, such as order status changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from rowtrail.functions.compare import row_changed
from rowtrail.functions.times import ceil_to_date, seconds_between
from rowtrail.functions.validity import (
    has_nonempty_interval,
    has_open_marker,
    is_open,
    latest_version_value,
)
from rowtrail.operators.lookup import VersionLookup
from rowtrail.operators.ordering import Ordering, lead, lag
from rowtrail.operators.screening import has_null
from rowtrail.specs import VERSION_COLUMNS, SnapshotSpec


def with_closing_reason(history: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Add ``closed_by``: ``update`` if the next version follows without a gap, else ``delete``; null while open."""
    annotated_df = Ordering.of_versions(history, spec.key).annotate(
        history, _next_start=lead("valid_from")
    )
    reason = when(col("valid_to") == col("_next_start"), "update").when(
        ~is_open(spec.open_end), "delete"
    )
    return annotated_df.withColumn("closed_by", reason).drop("_next_start")


def with_changed_columns(history: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Add ``changed_columns``: a comma-separated list of the tracked columns that differ from the previous version."""
    tracked_fields = spec.tracked_fields(history.drop(*VERSION_COLUMNS).schema)
    current = struct(*[field.name for field in tracked_fields])
    previous = col("_before")
    changed_cols = concat_ws(
        ",",
        *[
            when(row_changed(previous, current, [field]), field.name)
            for field in tracked_fields
        ],
    )
    annotated_df = Ordering.of_versions(history, spec.key).annotate(
        history, _before=lag(current)
    )
    return annotated_df.withColumn(
        "changed_columns", when(previous.isNotNull(), changed_cols)
    ).drop("_before")


def count_transitions(history: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Count transitions and distinct keys per pair of consecutive values, with the mean and max seconds elapsed."""
    versions_df = history.filter(~has_null(key))
    annotated_df = Ordering.of_versions(versions_df, key).annotate(
        versions_df, _next=lead(struct(column, "valid_from"))
    )
    next_version = col("_next")
    transition_cols = [f"from_{column}", f"to_{column}"]
    seconds = seconds_between(col("valid_from"), next_version["valid_from"])
    return (
        annotated_df.filter(next_version.isNotNull())
        .groupBy(
            col(column).alias(transition_cols[0]),
            next_version[column].alias(transition_cols[1]),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct(*key).alias("distinct_ids"),
            (F.sum(seconds).cast("double") / count("*")).alias("mean_seconds"),
            F.max(seconds).cast("double").alias("max_seconds"),
        )
    )


def compute_milestones(
    history: DataFrame,
    key: Sequence[str],
    column: str,
    milestones: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key with the time each condition in ``milestones`` was first met, and ``latest_<column>``."""
    milestone_times = [
        F.min(when(condition, col("valid_from"))).alias(name)
        for name, condition in milestones.items()
    ]
    latest = latest_version_value(column).alias(f"latest_{column}")
    return history.filter(~has_null(key)).groupBy(*key).agg(*milestone_times, latest)


def compute_daily_counts(
    history: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Count the keys (``n_ids``) with each value at each midnight, up to the date of the latest ``valid_from``.

    To avoid one row per key per day, each key is looked up only at the first midnight at or after one of its
    versions starts or ends. The counts are a running sum of the daily net changes for each value.
    """
    (max_start_date,) = history.agg(F.max("valid_from").cast("date")).first()
    end_date = lit(max_start_date).cast("date")
    as_of_date = col("as_of_date")
    change_dates = explode(
        array(ceil_to_date(col("valid_from")), ceil_to_date(col("valid_to")))
    )
    changes_df = (
        history.filter(~has_null(key))
        .select(*key, change_dates.alias("as_of_date"))
        .filter(as_of_date <= end_date)
    )
    as_of_df = VersionLookup(history, key, [column]).latest_at(
        changes_df.withColumn("_at", as_of_date.cast("timestamp_ntz")), "_at"
    )

    # In both windows, each partition has at most one row per day.
    value = when(isnotnull("version"), struct(col("version")[column].alias(column)))
    previous_value = F.lag(value).over(Window.partitionBy(*key).orderBy(as_of_date))
    transitions_df = as_of_df.select(
        as_of_date, value.alias("entered"), previous_value.alias("left")
    )
    deltas_df = (
        transitions_df.unpivot("as_of_date", ["entered", "left"], "direction", "value")
        .filter(isnotnull("value"))
        .groupBy(as_of_date, col("value")[column].alias(column))
        .agg(F.sum(when(col("direction") == "entered", 1).otherwise(-1)).alias("net"))
    )
    window = Window.partitionBy(column).orderBy(as_of_date)
    counts_df = deltas_df.withColumns(
        {
            "n_ids": F.sum("net").over(window),
            "until": coalesce(F.lead(as_of_date).over(window) - 1, end_date),
        }
    )
    exploded_dates = explode(sequence(as_of_date, "until"))
    return counts_df.filter(col("n_ids") > 0).select(
        exploded_dates.alias("as_of_date"), column, "n_ids"
    )


def estimate_lifetime_quantiles(
    history: DataFrame, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Count the closed ``versions`` for each value and estimate quantiles of their duration in seconds.

    The estimates use mergeable sketches and have a relative rank error of at most 1/10,000.
    """
    seconds = seconds_between(col("valid_from"), col("valid_to")).cast("double")
    estimates = percentile_approx(seconds, list(quantiles.values()), accuracy=10_000)
    closed_df = history.filter(~has_open_marker() & has_nonempty_interval())
    summary_df = closed_df.groupBy(column).agg(
        count("*").alias("versions"), estimates.alias("_estimates")
    )
    quantile_cols = [
        col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary_df.select(column, "versions", *quantile_cols)
