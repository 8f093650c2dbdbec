"""Joins on potentially skewed keys. Each key is salted across all shuffle partitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

# A partial aggregate expression and the function that merges the partial results.
type Total = tuple[Column, Callable[[str], Column]]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    totals: Mapping[str, Total],
    having: Column | None = None,
) -> DataFrame:
    """Add the per-key aggregates in ``totals`` to each row, keeping only keys that satisfy ``having``.

    ``df`` is read twice and its key must not be null. ``salt_by`` names a column that varies within a key.
    The final aggregation for a key processes only one partial result per salt.
    """
    salted = _add_salt(df, salt_by)
    partials = salted.groupBy(key, "_salt").agg(
        *[partial.alias(name) for name, (partial, _) in totals.items()]
    )
    key_window = Window.partitionBy(key)
    combined = partials.withColumns(
        {name: combine(name).over(key_window) for name, (_, combine) in totals.items()}
    )
    filtered = combined if having is None else combined.filter(having)
    return salted.join(filtered, [key, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, replicating each lookup row only to the salts where its key occurs.

    ``df`` is read twice. ``salt_by`` names one of its columns that varies within a key.
    """
    salted = _add_salt(df, salt_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(F.hash(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
