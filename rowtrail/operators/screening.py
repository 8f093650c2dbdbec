"""Key validation and deduplication for sources with no enforced primary key.

Exact duplicates are collapsed into one row. A key that is null, or that has conflicting rows, cannot be versioned
or upserted unambiguously, so all its rows are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructField

from rowtrail.functions.compare import any_of, to_comparable, differs, contains_map
from rowtrail.operators.skew import repartition_unless_skewed, join_lookup
from rowtrail.specs import exclude_fields

REASON = "quarantine_reason"

_FIXED_SIZE_TYPES = (BooleanType, DatetimeType, NumericType)


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def first_row(row: Column, field_names: Sequence[str]) -> Column:
    """Aggregate the given fields of a group's first struct.

    Aggregating each field separately lets Spark use hash aggregation instead of sort aggregation.
    """
    return struct(*[first(row[name]).alias(name) for name in field_names])


def partition_for_validation(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``key`` if that avoids a sort in ``validate_keys`` and there are no hot keys.

    Spark uses sort aggregation for variable-length types such as strings, and would sort on both sides of the shuffle.
    """
    can_hash_aggregate = all(
        isinstance(field.dataType, _FIXED_SIZE_TYPES)
        for field in exclude_fields(df.schema, key)
    )
    return df if can_hash_aggregate else repartition_unless_skewed(df, key)


def validate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, with a null ``quarantine_reason`` if accepted. Only accepted rows have meaningful values.

    Rows conflict if any column's minimum and maximum differ. This needs a single aggregation with fixed-size
    state per key, which is partially aggregated before the shuffle regardless of how many duplicates a key has.
    """
    payload = exclude_fields(df.schema, key)
    reason = when(has_null(key), "null_key").when(
        any_of(map(_has_conflicting_values, payload)), "conflicting_key"
    )
    values = [
        (first if contains_map(field.dataType) else F.min)(field.name).alias(field.name)
        for field in payload
    ]
    return (
        df.groupBy(*key).agg(reason.alias(REASON), *values).select(*df.columns, REASON)
    )


def get_accepted_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row for each non-null key whose rows are all identical."""
    return validate_keys(df, key).filter(isnull(REASON)).drop(REASON)


def get_accepted_states(
    extracts: DataFrame, key: Sequence[str], run_col: str
) -> DataFrame:
    """Return the accepted rows of each source state, partitioned by ``key`` for downstream steps unless skewed."""
    return get_accepted_rows(repartition_unless_skewed(extracts, key), [run_col, *key])


def get_rejected_rows(
    df: DataFrame, conflicting_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return every original row whose key is null or in ``conflicting_keys``, with its ``quarantine_reason``."""
    conflicts = conflicting_keys.select(*key, lit("conflicting_key").alias(REASON))
    reason = when(has_null(key), "null_key").otherwise(col(REASON))
    return (
        join_lookup(df, conflicts, key)
        .select(*df.columns, reason.alias(REASON))
        .filter(isnotnull(REASON))
    )


def with_key_assertions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows, with a lazy assertion that fails on evaluation if a key is null or duplicated."""
    is_valid = (count("*") == 1) & ~has_null(key)
    checked = when(is_valid, first(struct("*"))).otherwise(
        raise_error(f"null or repeated {', '.join(key)}")
    )
    return df.groupBy(*key).agg(checked.alias("row")).select("row.*")


def _has_conflicting_values(field: StructField) -> Column:
    """Build an aggregate that is true if a column has multiple distinct values, counting null as a value."""
    value = to_comparable(col(field.name), field.dataType)
    return differs(F.min(value), when(count(value) == count("*"), F.max(value)))
