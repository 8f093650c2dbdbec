"""Apply source snapshots directly to a valid history's open versions, without an intermediate change set.

A history is valid if it has no null keys and at most one open version per key. Change detection and merging
can then run as one step with a single shuffle, without reading closed versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructType

from rowtrail.functions.times import timestamp_literal
from rowtrail.operators.versioning import PROPOSED_AT, Comparison, SourceState
from rowtrail.specs import SnapshotSpec

IS_NEW = "_is_new"
IS_STALE = "_is_stale"

# Limits the size of the array collected for each key during a replay.
MAX_STATES_PER_PASS = 32


def apply_snapshots(
    snapshots: Sequence[SourceState], open_versions: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Apply one or more consecutive source snapshots to the open versions.

    The result contains every row of ``open_versions``, closed or still open, plus the new versions, flagged
    ``_is_new``. Changes rejected for their event time are flagged ``_is_stale`` and do not count as versions.
    """
    if not 0 < len(snapshots) <= MAX_STATES_PER_PASS:
        raise ValueError(
            f"one pass takes 1 to {MAX_STATES_PER_PASS} states, not {len(snapshots)}"
        )
    comparison = Comparison.between(
        spec, snapshots[0].rows.schema, open_versions.schema
    )
    if len(snapshots) == 1:
        results = _apply_snapshot(snapshots[0], open_versions, comparison)
    elif comparison.tracks_new_column:
        raise ValueError(
            "the run that starts tracking a new column must be applied on its own"
        )
    else:
        results = _replay_snapshots(snapshots, open_versions, comparison)
    versions = comparison.identified(
        results.filter(isnotnull("row")).select("row.*", IS_STALE)
    )
    return versions.withColumn(IS_NEW, isnotnull(PROPOSED_AT)).drop(PROPOSED_AT)


def _apply_snapshot(
    snapshot: SourceState, open_versions: DataFrame, comparison: Comparison
) -> DataFrame:
    """Apply one snapshot with a full outer join that emits each key's old version, a new version, or both."""
    target = comparison.old_side(open_versions).withColumn(
        "clock", timestamp_literal(snapshot.run_at)
    )
    return target.join(
        comparison.new_side(snapshot), list(comparison.spec.key), "full"
    ).select(_build_versions_expr(comparison))


@lru_cache
def _build_versions_expr(comparison: Comparison) -> Column:
    """Build the expression that expands a joined row into its old and new versions.

    The run timestamp is read from a column so that every run reuses this expression and its generated code.
    """
    old, new = col("old"), col("new")
    opens_version, is_stale, is_deleted = comparison.outcome(old, new, col("seen_at"))
    old_end = (
        when(opens_version, new["valid_from"])
        .when(is_deleted, col("clock"))
        .otherwise(old["valid_to"])
    )
    return inline(
        array(
            _closed_result(old, old_end),
            _result_struct(when(opens_version | is_stale, new), is_stale),
        )
    )


def _replay_snapshots(
    snapshots: Sequence[SourceState], open_versions: DataFrame, comparison: Comparison
) -> DataFrame:
    """Apply several snapshots in a single shuffle by folding over each key's source records, one per run.

    A window over adjacent records is not sufficient. Each row is compared with the open version, which depends
    on all earlier runs when a custom change predicate or an event time is used.
    """
    key = comparison.spec.key
    run_struct = struct(col("seen_at").alias("clock"), "seen_at", "new")
    source_records = comparison.new_side(*snapshots).select(
        *key, run_struct.alias("run")
    )
    combined = source_records.unionByName(
        comparison.old_side(open_versions), allowMissingColumns=True
    )
    # Keys cannot be skewed here, and map-side aggregation would not reduce the shuffle size.
    grouped = combined.repartition(*key).groupBy(*key)
    collected_runs = collect_list("run")
    aggregated = grouped.agg(
        first("old", ignorenulls=True).alias("old"),
        map_from_arrays(collected_runs["clock"], collected_runs).alias("seen"),
    )

    def apply_run(acc: Column, run: Column) -> Column:
        old = acc["open"]
        emitted = acc["done"]
        new = run["new"]
        opens_version, is_stale, is_deleted = comparison.outcome(
            old, new, run["seen_at"]
        )
        return (
            when(
                opens_version,
                _build_accumulator(
                    new, concat(emitted, array(_closed_result(old, new["valid_from"])))
                ),
            )
            .when(
                is_deleted,
                _build_accumulator(
                    lit(None), concat(emitted, array(_closed_result(old, run["clock"])))
                ),
            )
            .when(
                is_stale,
                _build_accumulator(
                    old, concat(emitted, array(_result_struct(new, lit(True))))
                ),
            )
            .otherwise(acc)
        )

    null = lit(None)
    placeholders = array(
        *[
            struct(timestamp_literal(snapshot.run_at), null, null)
            for snapshot in snapshots
        ]
    )
    runs = transform(
        placeholders.cast(
            ArrayType(source_records.schema.toNullable()["run"].dataType)
        ),
        lambda placeholder: coalesce(col("seen")[placeholder["clock"]], placeholder),
    )
    result_type = (
        StructType().add("row", comparison.row_type).add(IS_STALE, BooleanType())
    )
    results = aggregate(
        runs,
        _build_accumulator(col("old"), array().cast(ArrayType(result_type))),
        apply_run,
        lambda acc: concat(acc["done"], array(_result_struct(acc["open"], lit(False)))),
    )
    return aggregated.select(inline(results))


def _build_accumulator(open_version: Column, emitted: Column) -> Column:
    return struct(open_version.alias("open"), emitted.alias("done"))


def _result_struct(row: Column, is_stale: Column) -> Column:
    return struct(row.alias("row"), is_stale.alias(IS_STALE))


def _closed_result(version: Column, valid_to: Column) -> Column:
    return _result_struct(version.withField("valid_to", valid_to), lit(False))
