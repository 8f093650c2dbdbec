"""The ``unique`` and ``not_null`` data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rowtrail.functions.compare import to_comparable
from rowtrail.operators.screening import has_null
from rowtrail.operators.skew import repartition_unless_skewed
from rowtrail.specs import exclude_fields

UNIQUE = "unique"
NOT_NULL = "not_null"
KEY_CHECKS = (UNIQUE, NOT_NULL)


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once.

    ``n_rows`` counts a key's rows and ``n_variants`` its distinct rows, so one variant means exact duplicates.
    """
    value_columns = [
        to_comparable(col(field.name), field.dataType)
        for field in exclude_fields(df.schema, key)
    ]
    variants = (
        repartition_unless_skewed(df.filter(~has_null(key)), key)
        .groupBy(*key, *value_columns)
        .agg(F.count("*").alias("_copies"))
    )
    counts = variants.groupBy(*key).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )
    return counts.filter(col("n_rows") > 1)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of ``columns``, with those column names comma-separated in ``null_columns``."""
    null_columns = concat_ws(",", *[when(isnull(name), name) for name in columns])
    return df.filter(has_null(columns)).withColumn("null_columns", null_columns)


def check_report(df: DataFrame, checks: Mapping[str, Sequence[str]]) -> DataFrame:
    """Run the checks declared for each column and return one row per check, whether it passed or failed.

    ``failures`` is the number of duplicated non-null values for ``unique`` and of null rows for ``not_null``.
    """
    return reduce(
        DataFrame.union,
        [_build_column_report(df, column, names) for column, names in checks.items()],
    )


def check_tables(
    tables: Mapping[str, tuple[DataFrame, Mapping[str, Sequence[str]]]],
) -> DataFrame:
    """Union the ``check_report`` results for a mapping of table name to ``(df, checks)``."""
    reports = [
        check_report(df, checks).select(lit(name).alias("table_name"), "*")
        for name, (df, checks) in tables.items()
    ]
    return reduce(DataFrame.union, reports)


def _build_column_report(
    df: DataFrame, column: str, check_names: Sequence[str]
) -> DataFrame:
    unknown_checks = set(check_names).difference(KEY_CHECKS)
    if unknown_checks:
        raise ValueError(
            f"unknown checks on {column}: {', '.join(sorted(unknown_checks))}"
        )
    values = df.select(col(column).alias("value"))
    value_counts = (
        values.groupBy("value").count()
        if UNIQUE in check_names
        else values.withColumn("count", lit(1))
    )
    count, is_null = col("count"), isnull("value")
    totals = value_counts.agg(
        _sum_or_zero(count).alias("table_rows"),
        count_if(~is_null & (count > 1)).alias(UNIQUE),
        _sum_or_zero(when(is_null, count)).alias(NOT_NULL),
    )
    return totals.unpivot(
        "table_rows", list(check_names), "check_name", "failures"
    ).select(
        lit(column).alias("column_name"),
        "check_name",
        "table_rows",
        "failures",
        (col("failures") == 0).alias("passed"),
    )


def _sum_or_zero(count: Column) -> Column:
    return zeroifnull(F.sum(count))
