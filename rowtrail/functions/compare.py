"""Null-safe comparisons for change detection: null is equal only to null."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    translate,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return a false literal if there are none."""
    predicates = list(conditions)
    return reduce(or_, predicates) if predicates else lit(False)


def differs(old: Column | str, new: Column | str) -> Column:
    """Check whether two values differ. The result is never null."""
    return ~equal_null(old, new)


def row_changed(old: Column, new: Column, fields: Iterable[StructField]) -> Column:
    """Check whether two structs differ in any of ``fields``. Supports all data types, including maps."""
    return any_of(
        differs(
            to_comparable(old[field.name], field.dataType),
            to_comparable(new[field.name], field.dataType),
        )
        for field in fields
    )


def contains_map(data_type: DataType) -> bool:
    """Check whether a type contains a map at any depth. Spark cannot compare or sort such values."""
    if isinstance(data_type, ArrayType):
        return contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively replace each map in ``value`` with a sorted array of its entries."""
    if not contains_map(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    entries = map_entries(
        transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
    )
    return sort_array(entries)


def to_comparable_struct(fields: Iterable[StructField]) -> Column:
    """Combine the given columns into a struct that can be compared, grouped and sorted."""
    return struct(
        *[
            to_comparable(col(field.name), field.dataType).alias(field.name)
            for field in fields
        ]
    )


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def exceeds_drift_threshold(baseline: Column, current: Column, percent: int) -> Column:
    """Check whether an integer changed by more than ``percent`` of its baseline magnitude, or to or from null.

    Decimal arithmetic keeps the comparison exact over the full 64-bit range.
    """
    old = baseline.cast("decimal(20,0)")
    new = current.cast("decimal(20,0)")
    return coalesce(F.abs(new - old) * 100 > F.abs(old) * percent, differs(old, new))
