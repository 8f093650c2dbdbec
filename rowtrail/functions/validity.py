"""Column expressions for a version's half-open validity interval, ``[valid_from, valid_to)``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, equal_null, expr, max_by, struct, when

from rowtrail.functions.times import FAR_FUTURE, timestamp_literal


def is_open(open_end: datetime | None, valid_to: Column | str = "valid_to") -> Column:
    """Check whether a version is open in a history table that marks open versions with ``open_end``."""
    return equal_null(valid_to, timestamp_literal(open_end))


def has_open_marker(valid_to: Column | str = "valid_to") -> Column:
    """Check whether ``valid_to`` is either open-version marker: null or ``FAR_FUTURE``."""
    return is_open(None, valid_to) | is_open(FAR_FUTURE, valid_to)


def unbounded_end() -> Column:
    """Return a sentinel later than any storable timestamp, used in place of a null end in interval comparisons."""
    return expr("TIMESTAMP_NTZ '10000-01-01 00:00:00'")


def interval_end() -> Column:
    """Return ``valid_to``, or the unbounded end sentinel if it is null."""
    return coalesce("valid_to", unbounded_end())


def has_nonempty_interval() -> Column:
    """Check that a version's validity interval is neither empty nor inverted."""
    return col("valid_from") < interval_end()


def is_valid_at(timestamp: Column) -> Column:
    """Check whether a version's validity interval contains ``timestamp``."""
    return (col("valid_from") <= timestamp) & (timestamp < interval_end())


def latest_version_value(
    value: Column | str, condition: Column | None = None
) -> Column:
    """Aggregate to the ``value`` of the version with the latest ``valid_from``, breaking ties by highest ``scd_id``.

    The library uses this rule everywhere it resolves overlapping versions in a corrupt history table.
    """
    sort_key = struct("valid_from", "scd_id")
    return max_by(value, sort_key if condition is None else when(condition, sort_key))
