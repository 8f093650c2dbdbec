"""Point-in-time queries on a history. If versions overlap, the one with the latest ``valid_from`` is used."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from rowtrail.functions.compare import row_changed
from rowtrail.functions.times import timestamp_literal
from rowtrail.functions.validity import is_valid_at, latest_version_value
from rowtrail.operators.screening import has_null
from rowtrail.specs import select_fields


def as_of(history: DataFrame, key: Sequence[str], timestamp: datetime) -> DataFrame:
    """Return the version of each non-null key that was valid at ``timestamp``."""
    valid_versions = history.filter(
        ~has_null(key) & is_valid_at(timestamp_literal(timestamp))
    )
    latest = valid_versions.groupBy(*key).agg(
        latest_version_value(struct(*history.columns)).alias("version")
    )
    return latest.select("version.*")


def diff_between(
    history: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the net changes between two timestamps: ``added``, ``removed`` and ``changed`` keys.

    Each of ``columns`` is returned as ``old_<name>`` and ``new_<name>``. A reverted change produces no row.
    """
    at_start = is_valid_at(timestamp_literal(start))
    at_end = is_valid_at(timestamp_literal(end))
    values = struct(*columns)
    version_pairs = (
        history.filter(~has_null(key) & (at_start | at_end))
        .groupBy(*key)
        .agg(
            latest_version_value(values, at_start).alias("old"),
            latest_version_value(values, at_end).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(row_changed(old, new, select_fields(history.schema, columns)), "changed")
    )
    diff_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in columns
        for side in ("old", "new")
    ]
    return version_pairs.select(
        *key, change_type.alias("change_type"), *diff_columns
    ).filter(isnotnull("change_type"))
