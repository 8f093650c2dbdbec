"""Build a hybrid SCD dimension: a Type 2 history whose open versions carry the current Type 1 values.

Consumers rely on three differences from standard SCD behavior:

- A Type 1 overwrite applies only to the version published as open, never to older versions.
- If a run both changes a Type 1 column and closes the version, the closed version also gets the new value,
  but keeps its audit timestamp.
- A newly inserted version has the values captured by the snapshot. The next build overwrites them.
"""

from __future__ import annotations

from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowtrail.functions.compare import row_changed
from rowtrail.functions.times import timestamp_literal, to_local_time
from rowtrail.functions.validity import has_open_marker, is_open
from rowtrail.operators.screening import first_row
from rowtrail.operators.skew import join_lookup, union_copartitioned
from rowtrail.specs import TIMESTAMP_COLUMNS, DimensionSpec

# "ambiguous" flags a null or duplicate row key. "stranded" flags an open published row with no matching version.
BUILD_FLAGS = ("inserted", "closed", "overwritten", "ambiguous", "stranded")


def build_initial_dimension(
    history: DataFrame, source: DataFrame, spec: DimensionSpec, run_at: datetime
) -> DataFrame:
    """Build the dimension from scratch. Closed versions use their snapshot values, so past overwrites are lost.

    ``source`` must have one row per key. Versions with a null or duplicate row key are excluded.
    """
    return get_published_rows(merge_dimension(history, source, None, spec, run_at))


def build_incremental_dimension(
    history: DataFrame,
    source: DataFrame,
    previous: DataFrame,
    spec: DimensionSpec,
    run_at: datetime,
) -> DataFrame:
    """Upsert the history's versions into the ``previous`` dimension, preserving overwrites and audit timestamps.

    Published rows whose row key does not match exactly one version are left unchanged.
    """
    return get_published_rows(merge_dimension(history, source, previous, spec, run_at))


def merge_dimension(
    history: DataFrame,
    source: DataFrame,
    previous: DataFrame | None,
    spec: DimensionSpec,
    run_at: datetime,
) -> DataFrame:
    """Compute the merge result for each row key.

    The result contains the struct ``row``, to be published if ``has_row`` is true, and the ``BUILD_FLAGS``. A single
    full join performs the upsert and looks up the published values, and row key validation reuses its shuffle.
    """
    columns = dimension_columns(spec)
    version, live = struct(*columns), col("live")
    versions_df = (
        join_lookup(
            history.select(*columns),
            _select_live_values(source, spec, run_at),
            spec.key,
        )
        .groupBy(spec.row_key)
        .agg(
            (count(spec.row_key) == 1).alias("usable"),
            first_row(version, columns).alias("version"),
            when(count(live) > 0, first_row(live, spec.type1)).alias("live"),
            first("local_clock").alias("local_clock"),
        )
    )
    row_schema = history.select(*columns).schema.toNullable()
    if previous is None:
        # Nothing is published yet, so compare each version directly with the current source values.
        return _apply_merge_rules(
            versions_df.withColumn("published", lit(None).cast(row_schema)),
            "version",
            spec,
        )
    published_df = previous.to(row_schema).select(
        spec.row_key, struct("*").alias("published")
    )
    return _apply_merge_rules(
        versions_df.join(published_df, spec.row_key, "full"), "published", spec
    )


def merge_dimension_recent(
    recent: DataFrame,
    source: DataFrame,
    open_rows: DataFrame,
    spec: DimensionSpec,
    run_at: datetime,
) -> DataFrame:
    """Like ``merge_dimension``, for a valid history's open and newly closed versions and the dimension's open rows.

    Each open row must have its version in ``recent``, and each key at most one open row. This lets both joins
    use the business key and share one shuffle. Row key uniqueness is checked within each business key.
    """
    key = list(spec.key)
    row = struct("*")
    versions_df = recent.select(*dimension_columns(spec))
    is_same_version = col("published")[spec.row_key] == col("version")[spec.row_key]
    is_unique = (
        count("*").over(Window.partitionBy(*key, col("version")[spec.row_key])) == 1
    )
    joined_df = (
        versions_df.select(*key, row.alias("version"))
        .join(_select_live_values(source, spec, run_at), key, "left")
        .join(
            open_rows.to(versions_df.schema.toNullable()).select(
                *key, row.alias("published")
            ),
            key,
            "left",
        )
        .withColumns(
            {"published": when(is_same_version, col("published")), "usable": is_unique}
        )
    )
    return _apply_merge_rules(joined_df, "published", spec)


def merge_dimension_within_keys(
    recent: DataFrame,
    source: DataFrame,
    open_rows: DataFrame,
    spec: DimensionSpec,
    run_at: datetime,
) -> DataFrame:
    """Like ``merge_dimension``, for non-null row keys that each belong to a single business key.

    Other data quality issues are tolerated: null business keys, any number of open versions per key, and open rows
    with no matching version. Rows are matched by grouping, so inputs bucketed by business key are not shuffled.
    """
    columns = dimension_columns(spec)
    group_cols = [*spec.key, spec.row_key]
    versions_df = recent.select(*columns)
    enriched_df = join_lookup(
        versions_df, _select_live_values(source, spec, run_at), spec.key
    )
    updates_df = enriched_df.select(
        *group_cols, struct(*columns).alias("version"), "live", "local_clock"
    )
    published_df = open_rows.to(versions_df.schema.toNullable()).select(
        *group_cols, struct("*").alias("published")
    )
    is_usable = when(count("version") > 0, count("version") == 1).alias("usable")
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in ("version", "live", "local_clock", "published")
    ]
    combined_df, key = union_copartitioned(spec.key, updates_df, published_df)
    return _apply_merge_rules(
        combined_df.groupBy(*key, spec.row_key).agg(is_usable, *agg_exprs),
        "published",
        spec,
    )


def get_published_rows(merge_result: DataFrame) -> DataFrame:
    """Extract the dimension rows to publish from a merge result."""
    return merge_result.filter("has_row").select("row.*")


def dimension_columns(spec: DimensionSpec) -> list[str]:
    """Return the dimension's column names in order."""
    columns = [
        spec.row_key,
        spec.version_key,
        *spec.key,
        *spec.type2,
        *spec.type1,
        *TIMESTAMP_COLUMNS,
    ]
    return list(dict.fromkeys(columns))


def localize_versions(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Convert the history to the dimension's columns and time zone, without applying Type 1 overwrites."""
    return history.select(*dimension_columns(spec)).withColumns(
        _localize_timestamps(struct(*TIMESTAMP_COLUMNS), spec)
    )


def _select_live_values(
    source: DataFrame, spec: DimensionSpec, run_at: datetime
) -> DataFrame:
    local_run_at = to_local_time(timestamp_literal(run_at), spec.zone)
    return source.select(
        *spec.key, struct(*spec.type1).alias("live"), local_run_at.alias("local_clock")
    )


def _apply_merge_rules(df: DataFrame, compared: str, spec: DimensionSpec) -> DataFrame:
    return df.select(*_build_merge_rules(spec, compared, df.schema["live"].dataType))


@lru_cache
def _build_merge_rules(
    spec: DimensionSpec, compared: str, type1: StructType
) -> tuple[Column, ...]:
    """Build the merge expressions over the structs ``version`` (in UTC), ``live`` and ``published``.

    The run timestamp is read from a column so that every build can reuse these expressions and their generated code.
    """
    version, live, published, baseline, is_usable = map(
        col, ("version", "live", "published", compared, "usable")
    )
    is_published = isnotnull(published)
    stays_open = is_open(spec.open_end, version["valid_to"])
    was_open = is_open(spec.open_end, baseline["valid_to"])
    type1_changed = (
        isnotnull(live) & isnotnull(baseline) & row_changed(baseline, live, type1)
    )
    should_overwrite = type1_changed & was_open

    def resolve_value(
        name: str, should_update: Column, new_value: Column, initial_value: Column
    ) -> Column:
        return (
            when(should_update, new_value)
            .when(is_published, published[name])
            .otherwise(initial_value)
        )

    values = _localize_timestamps(version, spec)
    audit_col = "row_updated_at"
    values[audit_col] = resolve_value(
        audit_col, type1_changed & stays_open, col("local_clock"), values[audit_col]
    )
    values |= {
        name: resolve_value(name, should_overwrite, live[name], version[name])
        for name in spec.type1
    }
    merged_row = struct(
        *[
            values.get(name, version[name]).alias(name)
            for name in dimension_columns(spec)
        ]
    )
    return (
        when(is_usable, merged_row).otherwise(published).alias("row"),
        (is_usable | is_published).alias("has_row"),
        (is_usable & ~is_published).alias("inserted"),
        (is_usable & is_published & was_open & ~stays_open).alias("closed"),
        (is_usable & should_overwrite).alias("overwritten"),
        (~is_usable).alias("ambiguous"),
        (isnull(version) & has_open_marker(published["valid_to"])).alias("stranded"),
    )


def _localize_timestamps(version: Column, spec: DimensionSpec) -> dict[str, Column]:
    timestamps = {
        name: to_local_time(version[name], spec.zone) for name in TIMESTAMP_COLUMNS
    }
    if spec.open_end:
        valid_to = version["valid_to"]
        timestamps["valid_to"] = when(
            is_open(spec.open_end, valid_to), valid_to
        ).otherwise(timestamps["valid_to"])
    return timestamps
