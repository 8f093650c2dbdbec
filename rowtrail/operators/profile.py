"""Profiling of source extracts: change counts between states, cardinality estimates and frequent values."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    equal_null,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lag,
    spark_partition_id,
    struct,
    when,
)

from rowtrail.functions.compare import row_changed
from rowtrail.operators.screening import REASON, validate_keys
from rowtrail.operators.skew import repartition_unless_skewed
from rowtrail.specs import DimensionSpec, select_fields

# With 2 ** 14 HyperLogLog registers, distinct counts have a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 256


def profile_changes(
    extracts: DataFrame, run_col: str, spec: DimensionSpec
) -> DataFrame:
    """Compare each unvalidated source state with the previous one, treating rejected keys as absent.

    The counts are ``arrived``, ``gone``, ``type1_only``, ``type2_only``, ``both_types`` and ``unchanged``.
    """
    # Validation leaves one row per key and state, so the window size is bounded by the number of runs.
    record = when(isnull(REASON), struct(run_col, *spec.type2, *spec.type1))
    pairs = validate_keys(
        repartition_unless_skewed(extracts, spec.key), [run_col, *spec.key]
    ).select(
        run_col,
        record.alias("new"),
        lag(record).over(Window.partitionBy(*spec.key).orderBy(run_col)).alias("old"),
    )
    old, new = col("old"), col("new")
    type1, type2 = (
        row_changed(old, new, select_fields(extracts.schema, names))
        for names in (spec.type1, spec.type2)
    )
    change_types = {
        "type1_only": type1 & ~type2,
        "type2_only": type2 & ~type1,
        "both_types": type1 & type2,
        "unchanged": ~type1 & ~type2,
    }
    counts = pairs.groupBy(run_col, old[run_col].alias("last_seen")).agg(
        count(new).alias("keys"),
        *[
            count_if(new.isNotNull() & cond).alias(name)
            for name, cond in change_types.items()
        ],
    )

    # The remaining steps only process aggregated counts per pair of runs.
    previous_state_window = Window.orderBy("state").rangeBetween(-1, -1)
    states = counts.withColumn(
        "state", dense_rank().over(Window.orderBy(run_col))
    ).withColumns(
        {
            "stayed": equal_null(
                "last_seen", F.max(run_col).over(previous_state_window)
            ).cast("int"),
            "keys_before": F.sum("keys").over(previous_state_window),
        }
    )
    retained_counts = {
        name: F.sum(col(name) * col("stayed")) for name in ("keys", *change_types)
    }
    return (
        states.filter(col("state") > 1)
        .groupBy(run_col)
        .agg(
            (F.sum("keys") - retained_counts["keys"]).alias("arrived"),
            (F.max("keys_before") - retained_counts["keys"]).alias("gone"),
            *[retained_counts[name].alias(name) for name in change_types],
        )
    )


def estimate_state_sizes(
    extracts: DataFrame, run_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate distinct counts of ``columns`` for each source state.

    ``columns`` maps an output name to an integer or string column. ``<name>_so_far`` estimates the cumulative
    distinct count over this and all earlier states. Only HyperLogLog sketches are shuffled, never keys.
    """
    sketches = [
        hll_sketch_agg(column, _SKETCH_BITS).alias(name)
        for name, column in columns.items()
    ]
    states = extracts.groupBy(run_col).agg(count("*").alias("n_rows"), *sketches)
    running_window = Window.orderBy(run_col)
    return states.select(
        run_col,
        "n_rows",
        *[hll_sketch_estimate(name).alias(name) for name in columns],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in columns
        ],
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values found in roughly ``min_support`` or more of a column's non-null rows, with ``est_rows``.

    Every value with at least that fraction of the rows is reported, and none with less than half of it. The error
    is less than a quarter of that fraction. Only frequent-item sketches are shuffled, and they merge in two stages.
    """
    sketch_size = ceil(32 / min_support)
    values = df.select(col(column).alias("value")).dropna()
    partial_counts = values.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k(value, {sketch_size}, {sketch_size})").alias("top"),
    )
    candidates = partial_counts.agg(
        F.sum("rows").alias("rows"), flatten(collect_list("top")).alias("top")
    )
    return (
        candidates.select("rows", inline("top"))
        .groupBy("rows", col("item").alias(column))
        .agg(F.sum("count").alias("est_rows"))
        .filter(col("est_rows") >= 0.75 * min_support * col("rows"))
        .drop("rows")
    )
