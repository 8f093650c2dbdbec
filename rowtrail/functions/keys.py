"""Surrogate keys and fingerprints for SCD versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, md5

from rowtrail.functions.times import format_compact_timestamp, to_local_time


def fingerprint(
    values: Sequence[Column | str], separator: str = "-", null_text: str = "_null_"
) -> Column:
    """Return the MD5 hex digest of the values, cast to strings and joined by ``separator``. Never null.

    Separators are not escaped, so ``('a-b', 'c')`` and ``('a', 'b-c')`` collide. This library's operators
    therefore only store fingerprints, and detect changes by comparing the actual values.
    """
    columns = [col(value) if isinstance(value, str) else value for value in values]
    placeholder = lit(null_text)
    return md5(
        concat_ws(
            separator,
            *[coalesce(column.cast("string"), placeholder) for column in columns],
        )
    )


def version_id(key: Sequence[Column], valid_from: Column) -> Column:
    """Build the default ``scd_id``: the MD5 hex digest of the key and ``valid_from``, joined by ``|``.

    Composite keys whose string columns can contain ``|`` need a custom ID to avoid collisions.
    """
    return fingerprint([*key, valid_from], separator="|", null_text="")


def version_key(key: Sequence[str], utc_timestamp: Column, time_zone: str) -> Column:
    """Build a readable key such as ``776-20230301070000`` from the business key and local time, to the second.

    The result is null if any part is null. Timestamps can collide within the same second or across the hour
    repeated when daylight saving time ends, so validate the result before using it as a primary key.
    """
    dash = lit("-")
    parts = [part for name in key for part in (col(name).cast("string"), dash)]
    return concat(
        *parts, format_compact_timestamp(to_local_time(utc_timestamp, time_zone))
    )
