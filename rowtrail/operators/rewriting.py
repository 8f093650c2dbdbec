"""Operators that rewrite the validity intervals of an existing history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, least, struct, when

from rowtrail.functions.compare import to_comparable_struct, differs, row_changed
from rowtrail.functions.keys import version_id
from rowtrail.functions.times import epoch_micros, timestamp_literal
from rowtrail.functions.validity import has_open_marker, interval_end
from rowtrail.operators.lookup import VersionLookup
from rowtrail.operators.ordering import Ordering, lead, last_non_null, lag, row_number
from rowtrail.operators.screening import has_null
from rowtrail.sources.scratch import materialize
from rowtrail.specs import exclude_fields, select_fields


def switch_open_marker(history: DataFrame, open_end: datetime | None) -> DataFrame:
    """Set ``valid_to`` to ``open_end`` on all open versions, whichever open-end marker they use."""
    return history.withColumn(
        "valid_to",
        when(has_open_marker(), timestamp_literal(open_end)).otherwise(col("valid_to")),
    )


def rewind_history(
    history: DataFrame, cutoff: datetime, open_end: datetime | None
) -> DataFrame:
    """Roll a history dated by run timestamps back to ``cutoff``: drop later versions and reopen those closed later."""
    closed_later = (col("valid_to") > timestamp_literal(cutoff)) & ~has_open_marker()
    valid_to = when(closed_later, timestamp_literal(open_end)).otherwise(
        col("valid_to")
    )
    return history.filter(col("valid_from") <= timestamp_literal(cutoff)).withColumn(
        "valid_to", valid_to
    )


def repair_intervals(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fix overlaps, extra open versions and inverted intervals, and flag the changed rows as ``repaired``.

    An invalid version ends where its successor starts, or becomes zero-length if it has none. Gaps are kept, since
    they may represent real deletes, and no version is reopened.
    """
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("_next_start")
    repaired_end = when(end < start, coalesce(next_start, start)).otherwise(
        least(end, next_start)
    )
    ordered = Ordering.of_versions(history, key).annotate(
        history, _next_start=lead("valid_from")
    )
    return ordered.withColumns(
        {"valid_to": repaired_end, "repaired": differs(end, repaired_end)}
    ).drop("_next_start")


def compact_versions(
    history: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Merge contiguous versions that have the same ``tracked`` values.

    Each group keeps its first version's columns and its last version's end. ``merged_versions`` is the group size.
    """
    values = to_comparable_struct(select_fields(history.schema, tracked))
    start = _version_boundary("valid_from", values)
    end = _version_boundary("valid_to", values)
    ordering = Ordering.of_versions(history, key)
    versions = ordering.annotate(
        ordering.sliced(history),
        _before=lag(end),
        _after=lead(start),
        _place=row_number(),
    )
    versions = versions.withColumns(
        {
            "_is_first": has_null(key) | differs(col("_before"), start),
            "_is_last": has_null(key) | differs(col("_after"), end),
        }
    )
    # After filtering to group boundaries, a group's first row is either also its last or directly precedes it.
    current = struct("_place", "valid_to")
    boundaries = ordering.annotate(
        versions.filter(col("_is_first") | col("_is_last")), _next=lead(current)
    )
    last = when(col("_is_last"), current).otherwise(col("_next"))
    group_size = (last["_place"] - col("_place") + 1).cast("bigint")
    merged = boundaries.filter("_is_first").withColumns(
        {"valid_to": last["valid_to"], "merged_versions": group_size}
    )
    return merged.select(*history.drop("merged_versions").columns, "merged_versions")


def splice_corrections(
    history: DataFrame,
    corrections: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Split versions at backdated corrections. ``parent_scd_id`` identifies each segment's original version.

    ``corrections`` has one row per key and ``valid_from``, with new values for some of the history's
    columns. They apply until the version's next correction or its end. A correction that changes nothing in
    ``tracked``, or that falls outside every version, is ignored. A version's first segment keeps its ``scd_id``.

    If versions overlap, a correction can match many. Only pairs that cause a split are generated: a version is split
    at its first correction if their values differ, and at each later correction that differs from the previous one.
    """
    fields = select_fields(history.schema, tracked)
    start = col("valid_from")
    parent = col("_parent")
    versions = materialize(
        _with_first_correction(history, corrections, key), "versions"
    )
    corrected = versions.select("_first", struct(*history.columns).alias("_parent"))
    first_splits = corrected.filter(row_changed(parent, col("_first"), fields)).select(
        "_first.*", "_parent"
    )

    values = struct(*tracked)
    lagged = Ordering(corrections, key, ["valid_from"]).annotate(
        corrections, _before=lag(values)
    )
    changes = lagged.filter(
        isnotnull("_before") & row_changed(col("_before"), values, fields)
    ).drop("_before")
    after_first = (col("_first.valid_from") + expr("INTERVAL 1 MICROSECOND")).alias(
        "valid_from"
    )
    remainders = corrected.select(
        *[f"_parent.{name}" for name in (*key, "scd_id", "valid_to")],
        after_first,
        parent,
    )
    later_splits = VersionLookup(remainders, key, ["_parent"]).all_at(
        changes, "valid_from"
    )
    later_splits = later_splits.select(*corrections.columns, "version._parent")
    splits = materialize(
        first_splits.union(later_splits).withColumn("parent_scd_id", parent["scd_id"]),
        "cuts",
    )

    segment_id = version_id([parent["scd_id"]], start)
    segments = Ordering(splits, ["parent_scd_id"], ["valid_from"]).annotate(
        splits, _next_cut=lead("valid_from")
    )
    segments = segments.withColumns(
        {
            field.name: parent[field.name]
            for field in exclude_fields(history.schema, splits.columns)
        }
        | {
            "scd_id": when(start == parent["valid_from"], parent["scd_id"]).otherwise(
                segment_id
            ),
            "row_updated_at": start,
            "valid_to": coalesce("_next_cut", parent["valid_to"]),
        }
    )

    earliest_splits = splits.groupBy("parent_scd_id").agg(
        F.min("valid_from").alias("_first_cut")
    )
    parents = history.withColumn("parent_scd_id", col("scd_id"))
    trimmed_parents = (
        parents.join(earliest_splits, "parent_scd_id", "left")
        .filter(differs("_first_cut", "valid_from"))
        .withColumn("valid_to", coalesce("_first_cut", "valid_to"))
    )
    return trimmed_parents.select(*parents.columns).union(
        segments.select(*parents.columns)
    )


def _with_first_correction(
    history: DataFrame, corrections: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the versions that have corrections, with the earliest one in ``_first``.

    Both inputs are unioned and sorted in reverse chronological order.
    """
    reverse_time = (-epoch_micros(col("valid_from"))).alias("_back")
    version_rows = history.select(
        *key, reverse_time, col("scd_id").alias("_tie"), struct("*").alias("_version")
    )
    correction_rows = corrections.select(
        *key, reverse_time, struct("*").alias("_correction")
    )
    combined = version_rows.unionByName(
        correction_rows, allowMissingColumns=True
    ).filter(~has_null(key))
    matched = Ordering(combined, key, ["_back", "_tie"]).annotate(
        combined, _first=last_non_null("_correction")
    )
    matched = matched.filter(isnotnull("_version")).select("_version.*", "_first")
    return matched.filter(col("_first.valid_from") < interval_end())


def _version_boundary(time_col: str, values: Column) -> Column:
    """Build a struct for a version's start or end. Two versions can merge if one's end equals the next one's start."""
    return struct(col(time_col).alias("time"), values.alias("values"))
