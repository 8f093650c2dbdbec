"""Restatement of a history from a given timestamp, using its stored versions and the source states since then.

Both record a key's values at a point in time. When they share a timestamp the stored version takes precedence, so no
version that was ever valid is lost, and no ID or published key is ever reassigned to different Type 2 values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from rowtrail.functions.compare import to_comparable_struct, differs, row_changed
from rowtrail.functions.times import timestamp_literal
from rowtrail.functions.validity import (
    has_nonempty_interval,
    has_open_marker,
    interval_end,
)
from rowtrail.operators.dimension import localize_versions
from rowtrail.operators.mutations import get_latest_changes
from rowtrail.operators.ordering import Ordering, lead, lag
from rowtrail.operators.rewriting import repair_intervals
from rowtrail.operators.screening import has_null
from rowtrail.operators.skew import repartition_unless_skewed
from rowtrail.operators.versioning import PROPOSED_AT, identity_columns
from rowtrail.sources.scratch import materialize
from rowtrail.specs import DimensionSpec, select_fields

# Event types, from lowest to highest precedence when they share a key and timestamp.
_ABSENT, _WITHHELD, _STORED_END, _SEEN, _STORED_START = range(5)


def restate_history(
    history: DataFrame,
    accepted: DataFrame,
    rejected: DataFrame,
    run_times: Sequence[datetime],
    spec: DimensionSpec,
) -> DataFrame:
    """Rebuild ``history`` as if it had processed the source states of all ``run_times``, the first of which it missed.

    ``accepted`` holds their valid rows and ``rejected`` their invalid keys, with the run timestamp in ``valid_from``.
    Overlaps are repaired in versions that extend to the first run timestamp or later. All others are unchanged.
    """
    since = timestamp_literal(run_times[0])
    key = list(spec.key)
    in_range = greatest("valid_from", interval_end()) >= since
    keyed = history.filter(~has_null(key)).withColumn("_reaches", in_range)
    recent = materialize(
        repair_intervals(keyed, key).filter("_reaches").select(*history.columns),
        "recent",
    )
    is_restatable = in_range & has_nonempty_interval()

    events = _build_restatement_events(
        recent.filter(is_restatable), accepted, rejected, run_times, spec
    )
    restated = materialize(_versions(events, spec).select(*history.columns), "derived")
    passthrough = recent.filter(~is_restatable).join(restated, "scd_id", "left_anti")
    return (
        history.filter(has_null(key) | ~in_range)
        .unionByName(passthrough)
        .unionByName(restated)
    )


def add_unpublished_versions(
    dimension: DataFrame, history: DataFrame, since: datetime, spec: DimensionSpec
) -> DataFrame:
    """Add the versions that are valid at or after ``since`` and are missing from ``dimension``.

    A version with the same Type 2 values and end time as a published row is the remainder of that row after a
    late-arriving version split it. It inherits the row's Type 1 overwrites.
    """
    join_key = [*spec.key, "_end"]
    by_end = dimension.withColumn("_end", interval_end()).groupBy(*join_key)
    published = by_end.agg(
        max_by(struct("row_updated_at", *spec.type2, *spec.type1), "valid_from").alias(
            "_cut"
        )
    )
    versions = localize_versions(
        history.filter(interval_end() > timestamp_literal(since)), spec
    )
    unique_row_keys = history.groupBy(spec.row_key).count().filter(col("count") == 1)
    unpublished = (
        versions.join(unique_row_keys, spec.row_key, "left_semi")
        .join(dimension, spec.row_key, "left_anti")
        .withColumn("_end", interval_end())
        .join(published, join_key, "left")
    )

    parent = col("_cut")
    is_remainder = parent.isNotNull() & ~row_changed(
        parent, struct(*spec.type2), select_fields(history.schema, spec.type2)
    )
    inherited = {name: parent[name] for name in spec.type1}
    inherited["row_updated_at"] = greatest("row_updated_at", parent["row_updated_at"])
    values = {
        name: when(is_remainder, value).otherwise(col(name))
        for name, value in inherited.items()
    }
    return dimension.unionByName(
        unpublished.withColumns(values).select(*versions.columns)
    )


def _build_restatement_events(
    stored: DataFrame,
    accepted: DataFrame,
    rejected: DataFrame,
    run_times: Sequence[datetime],
    spec: DimensionSpec,
) -> DataFrame:
    """Build events in the history's schema, tagged by ``_kind``. Only accepted rows and stored starts carry values."""
    key, start = list(spec.key), col("valid_from")
    events_by_type = {
        _STORED_START: stored,
        _STORED_END: stored.filter(~has_open_marker()).select(
            *key, col("valid_to").alias("valid_from")
        ),
        _SEEN: accepted,
    }
    if spec.hard_deletes:
        # Each occurrence of a key implies a delete at the next run, unless that run also contains the key.
        occurrences = reduce(
            DataFrame.union,
            [df.select(*key, start) for df in (stored, accepted, rejected)],
        )
        next_run = get(
            F.filter(
                array(*map(timestamp_literal, run_times)), lambda run_at: run_at > start
            ),
            0,
        )
        events_by_type |= {
            _WITHHELD: rejected,
            _ABSENT: occurrences.withColumn("valid_from", next_run).dropna(),
        }
    tagged = [
        df.withColumn("_kind", lit(event_type))
        for event_type, df in events_by_type.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def _versions(events: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build a version for each state change. If a stored version continues it unchanged, reuse that version's IDs."""
    key = list(spec.key)
    event_type = col("_kind")
    id_cols = ["scd_id", spec.version_key]
    ordering = Ordering(events, key, ["valid_from"])
    deduped = get_latest_changes(
        repartition_unless_skewed(events, key, ordering.hot),
        [*key, "valid_from"],
        "_kind",
    )

    state = when(
        event_type >= _SEEN,
        to_comparable_struct(select_fields(events.schema, spec.type2)),
    )
    lagged = ordering.annotate(
        ordering.sliced(deduped.filter(event_type != _WITHHELD)), _before=lag(state)
    )
    starts = lagged.withColumn("_turns", differs("_before", state)).filter(
        col("_turns") | (event_type == _STORED_START)
    )

    successor_ids = lead(when(~col("_turns"), struct(*id_cols)))
    annotated = ordering.annotate(
        starts, _kind_before=lag("_kind"), _heir=successor_ids
    )
    boundaries = annotated.filter(
        col("_turns") | (col("_kind_before") == _STORED_START)
    )
    versions = ordering.annotate(boundaries, _end=lead("valid_from")).filter(
        event_type >= _SEEN
    )

    def resolve_metadata(name: str, default: Column) -> Column:
        new_value = (
            coalesce(col("_heir")[name], default) if name in id_cols else default
        )
        return when(event_type == _SEEN, new_value).otherwise(col(name))

    new_metadata = identity_columns(spec.snapshot) | {
        "row_updated_at": col("valid_from")
    }
    return versions.withColumn(PROPOSED_AT, col("valid_from")).withColumns(
        {name: resolve_metadata(name, value) for name, value in new_metadata.items()}
        | {"valid_to": coalesce("_end", timestamp_literal(spec.open_end))}
    )
