"""Preflight checks that detect data quality problems before a snapshot run writes anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from rowtrail.functions.compare import to_comparable_struct, differs
from rowtrail.functions.validity import has_open_marker, is_open
from rowtrail.operators.screening import has_null
from rowtrail.operators.skew import join_lookup
from rowtrail.operators.snapshot import get_open_versions
from rowtrail.operators.versioning import tracks_new_column
from rowtrail.specs import SnapshotSpec


def run_preflight_checks(
    source: DataFrame, history: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Return one row per ``problem`` and key, with the number of offending rows in ``n_rows``.

    - ``null_key``, ``repeated_key``: source rows with a null or duplicate key, which cannot match a single version.
    - ``wrong_marker``: stored versions that use the other open-end marker, so the run would not treat them as open.
    - ``null_time``, ``same_time``, ``earlier_time``: if an event time is configured, rows where it is null, or
      that differ in a tracked column from an open version starting at, or after, their event time.
    """
    key = list(spec.key)
    source = spec.with_key(source)
    history = spec.with_key(history)
    row_count, has_key = F.count("*"), ~has_null(key)
    counts = {
        "null_key": when(~has_key, row_count),
        "repeated_key": when(has_key & (row_count > 1), row_count),
    }
    if spec.event_time:
        source = _flag_event_time_errors(source, history, spec)
        counts |= {
            flag: when(has_key, count_if(flag))
            for flag in ("null_time", "same_time", "earlier_time")
        }
    counts_by_key = source.groupBy(*key).agg(
        *[count.alias(problem) for problem, count in counts.items()]
    )
    source_problems = counts_by_key.unpivot(
        key, list(counts), "problem", "n_rows"
    ).filter(col("n_rows") > 0)

    wrong_marker = history.filter(has_key & has_open_marker() & ~is_open(spec.open_end))
    history_problems = wrong_marker.groupBy(*key).agg(
        lit("wrong_marker").alias("problem"), row_count.alias("n_rows")
    )
    return source_problems.unionByName(history_problems).select(
        "problem", *key, "n_rows"
    )


def _flag_event_time_errors(
    source: DataFrame, history: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Return the key of every source row, with a flag for each type of event time error.

    Both sides may contain duplicate keys, so open versions are aggregated to avoid a many-to-many join. Keeping
    two distinct sets of tracked values is enough, because every source row differs from at least one of the two.
    """
    key = list(spec.key)
    tracked = to_comparable_struct(spec.tracked_fields(source.schema))
    events = source.select(
        *key,
        tracked.alias("values"),
        expr(spec.event_time).cast("timestamp_ntz").alias("start"),
    )
    if tracks_new_column(spec, source.schema, history.schema):
        tracked = lit(None).cast(events.schema["values"].dataType)
    open_versions = get_open_versions(history, spec.open_end).select(
        *key,
        struct(tracked.alias("values")).alias("version"),
        col("valid_from").alias("start"),
    )

    by_start = open_versions.groupBy(*key, "start").agg(
        array(F.min("version"), F.max("version")).alias("at_start")
    )
    recency_rank = row_number().over(Window.partitionBy(*key).orderBy(desc("start")))
    latest_versions = (
        open_versions.groupBy(*key, "version")
        .agg(F.max("start").alias("start"))
        .withColumn("recency", recency_rank)
        .filter(col("recency") <= 2)
        .groupBy(*key)
        .agg(collect_list(struct("version.values", "start")).alias("latest"))
    )

    def differs_from_source(version: Column) -> Column:
        return differs(version["values"], col("values"))

    return join_lookup(
        join_lookup(events, by_start, [*key, "start"]), latest_versions, key
    ).select(
        *key,
        isnull("start").alias("null_time"),
        exists("at_start", differs_from_source).alias("same_time"),
        exists(
            "latest", lambda v: differs_from_source(v) & (v["start"] > col("start"))
        ).alias("earlier_time"),
    )
