"""Skew-aware window functions that stay parallel when one key accounts for much of the table.

Without hot keys these are plain windows. A hot key is range-partitioned into slices at sampled boundaries, and
each slice becomes its own window partition. One summary row per slice then propagates state across the
boundaries, such as the first or last row of an adjacent slice, or the total of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    collect_list,
    from_json,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)

from rowtrail.operators.skew import HotKeys, find_hot_keys, key_hash

SLICE = "_slice"

_SLICES_PER_TASK = 16
_MAX_SLICES = 8192
_SAMPLED_ROWS_PER_SLICE = 16
# JSON defaults to millisecond precision. A truncated boundary would miss the many rows with its exact timestamp.
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        value: The input expression, evaluated for each row.
        over: The window function, applied to rows within a slice and to summaries across slices. A cumulative
            function must exclude the current row, or a slice would receive its own summary.
        summary: Aggregates a slice's values into one, given each row's sort key.
        combine: Merges a row's result within its slice with the carry-over from other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the previous row, or null for the first row."""
    return Scan(
        _wrap_in_struct(value),
        lambda col, window: F.lag(col).over(window),
        max_by,
        _coalesce_and_unwrap,
    )


def lead(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the next row, or null for the last row."""
    return Scan(
        _wrap_in_struct(value),
        lambda col, window: F.lead(col).over(window),
        min_by,
        _coalesce_and_unwrap,
    )


def last_value(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the key's last row."""
    return Scan(
        _wrap_in_struct(value),
        lambda col, window: last(col).over(
            _with_cumulative_frame(window, Window.unboundedFollowing)
        ),
        max_by,
        lambda local, carry: _coalesce_and_unwrap(carry, local),
    )


def last_non_null(value: Column | str) -> Scan:
    """Return a scan for the last non-null ``value`` up to and including the current row (forward fill)."""
    return Scan(
        _to_column(value),
        lambda col, window: last(col, ignorenulls=True).over(
            _with_cumulative_frame(window, -1)
        ),
        lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        lambda local, carry: coalesce(value, local, carry),
    )


def preceding_max(value: Column | str) -> Scan:
    """Return a scan for the maximum ``value`` over all preceding rows."""
    return Scan(
        _to_column(value),
        lambda col, window: F.max(col).over(_with_cumulative_frame(window, -1)),
        lambda col, _: F.max(col),
        greatest,
    )


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the sum of ``value`` up to and including the current row. ``value`` must not be null."""
    return Scan(
        _to_column(value),
        lambda col, window: F.sum(col).over(_with_cumulative_frame(window, -1)),
        lambda col, _: F.sum(col),
        lambda local, carry: zeroifnull(carry) + zeroifnull(local) + _to_column(value),
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each key."""
    return running_sum(lit(1))


class Ordering:
    """A skew-aware window partitioned by ``key``, including null keys, and sorted ascending by ``order``.

    ``sample`` is only used to detect hot keys and split them evenly, so one ordering can be reused for several
    transformations of a table and DataFrames derived from it. Rows that tie in ``order`` always share a slice.
    """

    def __init__(
        self,
        sample: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> None:
        self.key, self.order = list(key), list(order)
        self.hot = find_hot_keys(sample, key) if hot is None else hot
        self._slice = _slice_number(sample, self.order, self.hot) if self.hot else None

    @classmethod
    def of_versions(
        cls, history: DataFrame, key: Sequence[str], tie_breaker: str = "scd_id"
    ) -> Ordering:
        """Order each key's versions by ``valid_from``, then ``tie_breaker``."""
        return cls(history, key, ["valid_from", tie_breaker])

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the ``_slice`` column if there are hot keys. Call this first to let several steps share a shuffle."""
        return rows.withColumn(SLICE, self._slice) if self.hot else rows

    def annotate(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column to ``rows`` for each scan."""
        if not self.hot:
            return rows.withColumns(self._results(scans, self.key, lambda _: lit(None)))
        if SLICE not in rows.columns:
            return self.annotate(self.sliced(rows), **scans).drop(SLICE)

        partition_cols = [*self.key, SLICE]
        join_key = when(isnotnull(SLICE), struct(*partition_cols))
        joined_df = rows.join(
            broadcast(self._carried(rows, scans)),
            join_key == F.col("_receiver"),
            "left",
        )
        results = self._results(
            scans, partition_cols, lambda name: F.col("_carried")[name]
        )
        return joined_df.withColumns(results).drop("_receiver", "_carried")

    def _results(
        self,
        scans: dict[str, Scan],
        partition_cols: list[str],
        get_carry: Callable[[str], Column],
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return {
            name: scan.combine(scan.over(scan.value, window), get_carry(name))
            for name, scan in scans.items()
        }

    def _carried(self, sliced_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute the carry-over from other slices, with one row per hot-key slice (several thousand at most)."""
        sort_key = struct(*self.order)
        summaries_df = (
            sliced_df.filter(self.hot.contain_row())
            .groupBy(*self.key, SLICE)
            .agg(
                *[
                    scan.summary(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        cross_slice_window = Window.partitionBy(*self.key).orderBy(SLICE)
        carry_cols = [
            scan.over(F.col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        ]
        return summaries_df.select(
            struct(*self.key, SLICE).alias("_receiver"),
            struct(*carry_cols).alias("_carried"),
        )


def _slice_number(sample: DataFrame, order: list[str], hot: HotKeys) -> Column:
    """Build an expression for the slice number of hot-key rows, which is null for other rows.

    The slice number is the count of boundaries at or before the row, found by binary search. The boundaries are
    a literal in the query plan, so a retried task assigns every row to the same slice as before.
    """
    num_slices = min(_MAX_SLICES, _SLICES_PER_TASK * hot.rows // hot.task_rows)
    sample_fraction = min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / hot.rows)
    samples_per_slice = max(1, round(hot.rows * sample_fraction / num_slices))
    sort_key = struct(key_hash(hot.fields).alias("key_hash"), *order)

    sampled_df = (
        sample.filter(hot.contain_row())
        .select(sort_key.alias("position"))
        .sample(sample_fraction, seed=0)
    )
    boundaries_df = sampled_df.agg(
        F.filter(
            sort_array(collect_list("position")),
            lambda _, index: index % samples_per_slice == 0,
        ).alias("cuts")
    )
    boundaries_json, num_boundaries = boundaries_df.select(
        to_json("cuts", _MICROSECOND_FORMAT_OPTIONS), size("cuts")
    ).first()
    boundaries = sort_array(
        from_json(
            lit(boundaries_json),
            boundaries_df.schema["cuts"].dataType,
            _MICROSECOND_FORMAT_OPTIONS,
        )
    )

    def advance_search(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(boundaries, next_index) <= sort_key, next_index
        ).otherwise(index)

    # Use F.aggregate because an unrolled search would grow exponentially when the optimizer inlines it.
    strides = lit([1 << power for power in range(num_boundaries.bit_length(), -1, -1)])
    return when(hot.contain_row(), aggregate(strides, lit(0), advance_search))


def _with_cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _wrap_in_struct(value: Column | str) -> Column:
    """Wrap ``value`` in a struct to distinguish a null value from a missing row."""
    return struct(_to_column(value).alias("value"))


def _coalesce_and_unwrap(*boxes: Column) -> Column:
    return coalesce(*boxes)["value"]
