"""Read-only audits of a history and its associated dimension and source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from rowtrail.functions.compare import row_changed
from rowtrail.functions.times import (
    format_compact_timestamp,
    resolve_run_timestamp,
    to_local_time,
)
from rowtrail.functions.validity import is_open
from rowtrail.operators.dimension import build_initial_dimension, localize_versions
from rowtrail.operators.ordering import Ordering, lead, lag
from rowtrail.operators.screening import REASON, first_row, has_null, validate_keys
from rowtrail.operators.skew import repartition_unless_skewed, join_lookup
from rowtrail.operators.snapshot import get_open_versions
from rowtrail.specs import DimensionSpec, SnapshotSpec, select_fields

DRIFT_TYPES = ("gone", "conflicting", "tracked_changed", "type1_stale", "in_sync")


def find_integrity_problems(history: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return one row for each integrity ``problem`` found in each version.

    - ``null_key``: the key contains a null. No other problems are reported for that version.
    - ``inverted`` or ``empty``: ``valid_to`` is before, or equal to, ``valid_from``.
    - ``extra_open``, ``overlap`` or ``gap``: a next version exists, and this one is still open, ends after
      the next one starts, or ends before it starts, respectively.
    """
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("_next_start")
    interval_problem = when(end < start, "inverted").when(end == start, "empty")
    continuity_problem = (
        when(is_open(spec.open_end) & next_start.isNotNull(), "extra_open")
        .when(end > next_start, "overlap")
        .when(end < next_start, "gap")
    )
    problems = when(has_null(spec.key), lit(["null_key"])).otherwise(
        array(interval_problem, continuity_problem)
    )
    ordered = Ordering.of_versions(history, spec.key).annotate(
        history, _next_start=lead("valid_from")
    )
    return ordered.select(explode(problems).alias("problem"), *history.columns).filter(
        isnotnull("problem")
    )


def version_key_collisions(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return duplicate readable version keys with their ``cause``: ``same_second``, ``repeated_hour`` or ``other``."""
    key_stats = (
        history.filter(isnotnull(spec.version_key))
        .groupBy(spec.version_key)
        .agg(
            count("*").alias("n_versions"),
            F.min("valid_from").alias("first_from"),
            F.max("valid_from").alias("last_from"),
        )
    )
    first = col("first_from")
    last = col("last_from")
    local_first = to_local_time(first, spec.zone)
    local_last = to_local_time(last, spec.zone)
    cause = (
        when(
            format_compact_timestamp(first) == format_compact_timestamp(last),
            "same_second",
        )
        .when(
            format_compact_timestamp(local_first)
            == format_compact_timestamp(local_last),
            "repeated_hour",
        )
        .otherwise("other")
    )
    return key_stats.filter(col("n_versions") > 1).withColumn("cause", cause)


def reconcile(
    history: DataFrame, dimension: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the row keys where a dimension and its history differ, each with the first matching ``finding``.

    The findings are ``ambiguous``, ``unpublished``, ``orphan``, ``values_differ`` and ``interval_differs``.
    Type 1 columns and the audit timestamp are not compared, since overwrites are expected to change them.
    """
    value_fields = select_fields(dimension.schema, [*spec.key, *spec.type2])
    interval_fields = select_fields(dimension.schema, ["valid_from", "valid_to"])
    columns = [field.name for field in (*value_fields, *interval_fields)]
    versions = (
        localize_versions(history.filter(isnotnull(spec.row_key)), spec)
        .groupBy(spec.row_key)
        .agg(
            count("*").alias("history_rows"),
            first_row(struct(*columns), columns).alias("version"),
        )
    )
    joined = versions.join(
        dimension.select(spec.row_key, struct(*columns).alias("published")),
        spec.row_key,
        "full",
    )
    version = col("version")
    published = col("published")
    finding = (
        when(col("history_rows") > 1, "ambiguous")
        .when(published.isNull(), "unpublished")
        .when(version.isNull(), "orphan")
        .when(row_changed(version, published, value_fields), "values_differ")
        .when(row_changed(version, published, interval_fields), "interval_differs")
    )
    findings = joined.select(
        spec.row_key,
        finding.alias("finding"),
        zeroifnull("history_rows").alias("history_rows"),
    )
    return findings.filter(isnotnull("finding"))


def preview_rebuild(
    history: DataFrame, source: DataFrame, dimension: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the published rows whose Type 1 values would change in a full rebuild.

    The ``published`` and ``rebuilt`` structs contain the values, and ``is_open`` flags open versions.
    """
    type1_values = struct(*spec.type1)
    rebuilt = build_initial_dimension(
        history, source, spec, resolve_run_timestamp()
    ).select(
        spec.row_key,
        *spec.key,
        type1_values.alias("rebuilt"),
        is_open(spec.open_end).alias("is_open"),
    )
    joined = rebuilt.join(
        dimension.select(spec.row_key, type1_values.alias("published")), spec.row_key
    )
    return joined.filter(
        row_changed(
            col("published"),
            col("rebuilt"),
            select_fields(dimension.schema, spec.type1),
        )
    )


def detect_source_drift(
    history: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Compare open versions with the unvalidated live source, setting ``drift`` to the first ``DRIFT_TYPES`` match."""
    source_values = col("_live")
    values = struct(*spec.type2, *spec.type1)
    validated_source = validate_keys(source, spec.key).select(
        *spec.key, values.alias("_live"), REASON
    )
    drift = (
        when(source_values.isNull(), "gone")
        .when(isnotnull(REASON), "conflicting")
        .when(
            row_changed(
                values, source_values, select_fields(source.schema, spec.type2)
            ),
            "tracked_changed",
        )
        .when(
            row_changed(
                values, source_values, select_fields(source.schema, spec.type1)
            ),
            "type1_stale",
        )
        .otherwise("in_sync")
    )
    current = get_open_versions(history, spec.open_end).filter(~has_null(spec.key))
    return join_lookup(current, validated_source, spec.key).select(
        *history.columns, drift.alias("drift")
    )


def flag_shared_values(
    df: DataFrame, column: str, id_column: str, flag_column: str
) -> DataFrame:
    """Deduplicate rows and set ``flag_column`` to whether another row has the same non-null ``column`` value.

    ``id_column`` must uniquely identify each distinct row.
    """
    ordering = Ordering(df, [column], [id_column])
    deduplicated = repartition_unless_skewed(df, [column], ordering.hot).distinct()
    annotated = ordering.annotate(
        deduplicated, _before=lag(column), _after=lead(column)
    )
    return annotated.select(
        *df.columns, isnotnull(coalesce("_before", "_after")).alias(flag_column)
    )
