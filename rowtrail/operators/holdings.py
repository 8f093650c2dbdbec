"""Analyze key ownership over time, for histories in which a column identifies a holder, such as a seller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    max_by,
    min_by,
    struct,
    when,
)

from rowtrail.functions.compare import differs
from rowtrail.functions.validity import (
    has_nonempty_interval,
    interval_end,
    is_open,
    unbounded_end,
)
from rowtrail.operators.components import connected_components
from rowtrail.operators.ordering import (
    Ordering,
    preceding_max,
    last_value,
    lag,
    row_number,
    running_sum,
)
from rowtrail.operators.screening import has_null
from rowtrail.operators.skew import join_lookup
from rowtrail.sources.scratch import materialize
from rowtrail.specs import DimensionSpec


def with_previous_and_latest(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add ``version_no``, structs of the ``previous`` and ``latest`` values, and ``is_current`` to each row."""
    attribute_cols = [*spec.type2, *spec.type1]
    annotated_df = Ordering.of_versions(dimension, spec.key, spec.row_key).annotate(
        dimension,
        version_no=row_number(),
        previous=lag(struct(*attribute_cols)),
        latest=last_value(struct(spec.row_key, *attribute_cols)),
    )
    is_latest = col(spec.row_key) == col("latest")[spec.row_key]
    return annotated_df.withColumns(
        {
            "version_no": col("version_no").cast("int"),
            "is_current": is_latest & is_open(spec.open_end),
        }
    )


def summarize_tenures(
    dimension: DataFrame, spec: DimensionSpec, holder_col: str, measure_col: str
) -> DataFrame:
    """Summarize ownership with one row per key and holder.

    Reports the number of ``versions`` and ``spells`` (runs of consecutive versions), their overall time span,
    and the measure's last, minimum and maximum values.
    """
    holder = struct(holder_col)
    annotated_df = Ordering.of_versions(dimension, spec.key, spec.row_key).annotate(
        dimension, _before=lag(holder)
    )
    latest = max_by(struct("valid_to", measure_col), struct("valid_from", spec.row_key))
    return annotated_df.groupBy(*spec.key, holder_col).agg(
        count("*").alias("versions"),
        count_if(differs(col("_before"), holder)).alias("spells"),
        F.min("valid_from").alias("first_from"),
        latest["valid_to"].alias("last_to"),
        latest[measure_col].alias("last_value"),
        F.min(measure_col).alias("lowest_value"),
        F.max(measure_col).alias("highest_value"),
    )


def compute_peak_holdings(
    history: DataFrame, key: Sequence[str], holder_col: str
) -> DataFrame:
    """Compute each holder's peak concurrent keys (``peak_keys``, first reached at ``peak_at``) and ``open_keys``."""
    versions_df = history.filter(
        ~has_null([*key, holder_col]) & has_nonempty_interval()
    ).withColumn("_end", interval_end())

    # Clip each version's start to the latest end of the key and holder's earlier versions, so overlaps count once.
    annotated_df = Ordering.of_versions(versions_df, [holder_col, *key]).annotate(
        versions_df, _covered=preceding_max("_end")
    )
    intervals_df = annotated_df.select(
        holder_col,
        greatest("valid_from", "_covered").alias("gained"),
        col("_end").alias("lost"),
    )
    deltas_df = (
        intervals_df.filter(col("gained") < col("lost"))
        .unpivot(holder_col, ["gained", "lost"], "direction", "at")
        .groupBy(holder_col, "at")
        .agg(F.sum(when(col("direction") == "gained", 1).otherwise(-1)).alias("step"))
    )

    ordering = Ordering(
        versions_df.select(holder_col, col("valid_from").alias("at")),
        [holder_col],
        ["at"],
    )
    # With hot keys the deltas are read twice, so materialize them to avoid recomputing the upstream window.
    deltas_df = materialize(deltas_df, "steps") if ordering.hot else deltas_df
    return (
        ordering.annotate(deltas_df, held=running_sum("step"))
        .groupBy(holder_col)
        .agg(
            F.max("held").alias("peak_keys"),
            min_by("at", struct(-col("held"), "at")).alias("peak_at"),
            F.sum(when(col("at") == unbounded_end(), -col("step")).otherwise(0)).alias(
                "open_keys"
            ),
        )
    )


def find_linked_holder_groups(
    history: DataFrame, key: Sequence[str], holder_col: str
) -> DataFrame:
    """Find connected components of holders, where two holders are linked if both have held the same key.

    Returns each holder with its ``group_id`` (the smallest holder in the component) and ``group_size``.
    """
    holdings_df = history.filter(~has_null([*key, holder_col])).select(*key, holder_col)
    # Link each holder to the key's smallest holder, which needs one edge per holder instead of one per pair.
    hubs_df = holdings_df.groupBy(*key).agg(
        F.min(holder_col).alias("_hub"), F.max(holder_col).alias("_greatest")
    )
    edges_df = join_lookup(
        holdings_df, hubs_df.filter(col("_hub") != col("_greatest")), key, "inner"
    ).select(holder_col, "_hub")
    vertices_df = history.select(holder_col).dropna()
    return connected_components(vertices_df, edges_df).toDF(
        holder_col, "group_id", "group_size"
    )


def top_keys_by_version_count(
    history: DataFrame, key: Sequence[str], holder_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` keys by version count, with distinct ``holders`` counts. Ties go to the smaller key."""
    key_stats_df = (
        history.filter(~has_null(key))
        .groupBy(*key)
        .agg(
            count("*").alias("versions"),
            count_distinct(holder_col).alias("holders"),
            F.min("valid_from").alias("first_from"),
            F.max("valid_from").alias("last_from"),
        )
    )
    sort_cols = [desc("versions"), *key]
    return (
        key_stats_df.orderBy(*sort_cols)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_cols)))
    )
