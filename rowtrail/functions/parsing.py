"""Strict parsing of strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Required input formats. Spark's cast is more lenient: it accepts "2023-3" as a date and drops time zones.
_WHOLE_NUMBER = r"[+-]?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_PATTERNS_BY_TYPE = {
    IntegralType: _WHOLE_NUMBER,
    DateType: _DATE,
    TimestampNTZType: f"{_DATE}( {_TIME})?",
}


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid input.

    Surrounding spaces are ignored. If the target type is string, the input is returned unchanged.
    """
    if isinstance(data_type, StringType):
        return text
    trimmed = trim(text)
    for type_class, pattern in _PATTERNS_BY_TYPE.items():
        if isinstance(data_type, type_class):
            return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))
    return trimmed.try_cast(data_type)
