"""Timestamp expressions that are independent of the session time zone.

All timestamps are ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert
these through the session time zone, shifting values that fall in a daylight saving time (DST) gap, so
this module avoids them.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    expr,
    from_utc_timestamp,
    lit,
    next_day,
    rpad,
    substring,
    timestamp_seconds,
    translate,
    unix_micros,
)

# Sentinel end timestamp for history tables that mark open versions with a high date instead of null.
FAR_FUTURE = datetime.fromisoformat("9999-12-31 23:59:59.999")

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def resolve_run_timestamp(run_at: datetime | None = None) -> datetime:
    """Return the UTC timestamp for all rows in a run: ``run_at``, or now. Naive values are treated as UTC."""
    moment = run_at or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or a typed null if ``moment`` is None."""
    if moment is None:
        return expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return expr(f"TIMESTAMP_NTZ '{resolve_run_timestamp(moment).isoformat(sep=' ')}'")


def to_local_time(utc_timestamp: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``.

    Equivalent to ``convert_timezone``, which reparses the time zone names for every row and takes twice as long.
    """
    epoch = timestamp_literal(_EPOCH)
    seconds = seconds_between(
        epoch, col(utc_timestamp) if isinstance(utc_timestamp, str) else utc_timestamp
    )
    local_micros = unix_micros(
        from_utc_timestamp(timestamp_seconds(seconds), time_zone)
    )
    return epoch + local_micros * expr(_MICROSECOND)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, plus any fractional seconds without trailing zeros."""
    return timestamp.cast("string")


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, always with six fractional digits."""
    text = format_timestamp(timestamp)
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 6), 6, "0")
    )


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyyMMddHHmmss``, truncating fractional seconds."""
    return translate(substring(format_timestamp(timestamp), 1, 19), "-: ", "")


def format_month(timestamp: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring(format_timestamp(timestamp), 1, 7)


def start_of_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return substring(format_timestamp(timestamp), 1, 13).cast("timestamp_ntz")


def end_of_week(timestamp: Column) -> Column:
    """Return the exclusive end of the week containing ``timestamp``: 00:00 on the next Monday."""
    return next_day(timestamp.cast("date"), "Monday").cast("timestamp_ntz")


def ceil_to_date(timestamp: Column) -> Column:
    """Return the date of the first midnight at or after ``timestamp``."""
    return date_add((timestamp - expr(_MICROSECOND)).cast("date"), 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return (seconds_between(timestamp_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )
