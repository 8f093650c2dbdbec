"""INSERT, UPDATE and upsert as DataFrame transformations that return the updated table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, max_by, struct, when
from pyspark.sql.types import StructType

from rowtrail.functions.parsing import parse_text
from rowtrail.operators.screening import REASON
from rowtrail.operators.skew import join_lookup
from rowtrail.specs import select_fields


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows that match ``condition``. All expressions are evaluated against the original row."""
    fields = select_fields(df.schema, list(assignments))
    return df.withColumns(
        {
            field.name: when(condition, value.cast(field.dataType)).otherwise(
                col(field.name)
            )
            for field, value in zip(fields, assignments.values(), strict=True)
        }
    )


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace all target rows matching an update's key and insert new keys. ``updates`` must have one row per key."""
    unchanged_df = join_lookup(target, updates.select(*key), key, "left_anti")
    return unchanged_df.unionByName(updates).select(*target.columns)


def cast_rows(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Cast untyped columns to ``schema`` by position.

    Returns the typed rows, and the invalid rows with their original text and ``quarantine_reason``.
    """
    if len(df.columns) != len(schema):
        raise ValueError(
            f"{len(df.columns)} values cannot fill the columns {', '.join(schema.names)}"
        )
    typed_cols, cast_errors = [], []
    for name, field in zip(df.columns, schema, strict=True):
        value = parse_text(col(name).cast("string"), field.dataType)
        typed_cols.append(value.alias(field.name))
        cast_errors.append(
            when(isnotnull(name) & value.isNull(), f"invalid_{field.name}")
        )
    flagged_df = df.withColumn(REASON, coalesce(*cast_errors))
    return flagged_df.filter(isnull(REASON)).select(*typed_cols), flagged_df.filter(
        isnotnull(REASON)
    )


def get_latest_changes(
    changes: DataFrame, key: Sequence[str], position_col: str
) -> DataFrame:
    """Return the change with the highest log position for each key."""
    return (
        changes.groupBy(*key)
        .agg(max_by(struct(*changes.columns), position_col).alias("last"))
        .select("last.*")
    )
