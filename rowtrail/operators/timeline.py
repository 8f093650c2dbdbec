"""Single-pass construction of histories from all their inputs, and temporal joins between histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    least,
    row_number,
    struct,
    when,
)

from rowtrail.functions.compare import to_comparable_struct, differs
from rowtrail.functions.validity import has_nonempty_interval
from rowtrail.operators.ordering import SLICE, Ordering, lead, last_non_null, lag
from rowtrail.operators.screening import has_null
from rowtrail.operators.skew import HotKeys
from rowtrail.specs import exclude_fields, select_fields


def backfill(
    states: DataFrame, key: Sequence[str], tracked: Sequence[str], run_col: str
) -> DataFrame:
    """Build the history that snapshotting each source state in order would produce, leaving absent keys open.

    ``states`` has one row per key and ``run_col``, so a key's window size is bounded by the number of runs.
    Each version includes its ``version_no``, its ``times_seen`` and its last run timestamp in ``last_seen_at``.
    """
    window = Window.partitionBy(*key).orderBy(run_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = to_comparable_struct(select_fields(states.schema, tracked))
    starts = states.withColumns(
        {
            "_starts": differs(values, F.lag(values).over(window)),
            "_sighting": row_number().over(window),
            "_seen_before": F.lag(run_col).over(window),
            "_sightings": count("*").over(unbounded_window),
            "_seen_last": F.max(run_col).over(unbounded_window),
        }
    ).filter("_starts")
    next_start_index = coalesce(F.lead("_sighting").over(window), col("_sightings") + 1)
    return starts.select(
        *key,
        row_number().over(window).alias("version_no"),
        *[field.name for field in exclude_fields(states.schema, [*key, run_col])],
        col(run_col).alias("valid_from"),
        F.lead(run_col).over(window).alias("valid_to"),
        coalesce(F.lead("_seen_before").over(window), "_seen_last").alias(
            "last_seen_at"
        ),
        (next_start_index - col("_sighting")).alias("times_seen"),
    )


def versions_from_changes(
    changes: DataFrame, tracked: Sequence[str], ordering: Ordering
) -> DataFrame:
    """Convert row-level changes into versions, with a null ``valid_to`` for open versions.

    ``changes`` has one row per key and ``valid_from``, the sort column of ``ordering``. A row flagged ``deleted``
    closes the open version. Any other row opens a new version unless the open one has the same tracked values.
    """
    state = when(
        ~col("deleted"), to_comparable_struct(select_fields(changes.schema, tracked))
    )
    transitions = ordering.annotate(
        ordering.sliced(changes), _before=lag(state)
    ).filter(differs("_before", state))
    versions = ordering.annotate(transitions, valid_to=lead("valid_from"))
    return versions.filter(~col("deleted")).drop("_before", "deleted", SLICE)


def join_timelines(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Return one row for each interval in which a key has a valid version in both histories.

    Neither history may contain overlapping versions, and they may share only the key and interval columns. Instead of
    a range join, both sides are unioned and sorted, and each version start is matched to the other side's latest version.
    """
    starts = _select_version_starts(left, key, "left").unionByName(
        _select_version_starts(right, key, "right"), allowMissingColumns=True
    )
    ordering = Ordering(starts, key, ["valid_from"], hot)
    forward_filled = ordering.annotate(
        starts, _left=last_non_null("left"), _right=last_non_null("right")
    )
    return (
        forward_filled.filter(isnotnull("_left") & isnotnull("_right"))
        .select(
            *key,
            *_value_columns(left, key, "_left"),
            *_value_columns(right, key, "_right"),
            "valid_from",
            least("_left.valid_to", "_right.valid_to").alias("valid_to"),
        )
        .filter(has_nonempty_interval())
    )


def _select_version_starts(
    history: DataFrame, key: Sequence[str], side: str
) -> DataFrame:
    version = struct(
        *[field.name for field in exclude_fields(history.schema, [*key, "valid_from"])]
    )
    return history.filter(~has_null(key) & has_nonempty_interval()).select(
        *key, "valid_from", version.alias(side)
    )


def _value_columns(history: DataFrame, key: Sequence[str], side: str) -> list[Column]:
    fields = exclude_fields(history.schema, [*key, "valid_from", "valid_to"])
    return [col(side)[field.name].alias(field.name) for field in fields]
