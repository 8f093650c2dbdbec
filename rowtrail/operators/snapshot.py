"""SCD Type 2 snapshots: compare a source with its open versions, close those that changed and insert new ones."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from rowtrail.functions.times import timestamp_literal
from rowtrail.functions.validity import has_open_marker, is_open
from rowtrail.operators.skew import join_lookup, union_copartitioned
from rowtrail.operators.versioning import (
    PROPOSED_AT,
    Comparison,
    SourceState,
    identity_columns,
    build_proposed_versions,
)
from rowtrail.specs import TIMESTAMP_COLUMNS, SnapshotSpec

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
STALE = "stale"
# The change type column of a change set, and an internal name for it that avoids collisions with source columns.
CHANGE_TYPE = "change_type"
PRIVATE_CHANGE_TYPE = "_rowtrail_change_type"


def get_open_versions(
    history: DataFrame, open_end: datetime | None = None
) -> DataFrame:
    """Return the versions that are open according to the given open-end marker."""
    return history.filter(is_open(open_end))


def build_initial_snapshot(state: SourceState, spec: SnapshotSpec) -> DataFrame:
    """Build the initial load, where every source row becomes an open version. Performs no shuffle or validation."""
    id_cols = identity_columns(spec)
    versions = build_proposed_versions([state], spec).withColumns(id_cols)
    return versions.select(*state.rows.columns, *id_cols, *TIMESTAMP_COLUMNS)


def snapshot(
    state: SourceState, history: DataFrame | None, spec: SnapshotSpec
) -> DataFrame:
    """Return the full history after one run. ``history`` is ``None`` for the initial load."""
    if history is None:
        return build_initial_snapshot(state, spec).filter(isnotnull("valid_from"))
    changes = compute_snapshot_changes(state, history, spec, PRIVATE_CHANGE_TYPE)
    return merge_snapshot_changes(history, changes, tag=PRIVATE_CHANGE_TYPE)


def compute_snapshot_changes(
    state: SourceState, history: DataFrame, spec: SnapshotSpec, tag: str = CHANGE_TYPE
) -> DataFrame:
    """Compute the change set for one run: rows in the history's schema, with their change type in the column ``tag``.

    - ``insert``: a new open version.
    - ``update``: the source values with the ``scd_id`` of the version to close, ending at the new version's start.
    - ``delete``: the key and ``scd_id`` of a version whose key is missing from the source, ending at the run timestamp.
    - ``stale``: a change that is rejected because of its event time. The merge ignores it.

    A single join detects all four. Corrupt histories are tolerated: each open version of a key is compared separately.
    """
    comparison = Comparison.between(spec, state.rows.schema, history.schema)
    if tag.lower() in map(str.lower, comparison.row_type.names):
        raise ValueError(f"{tag} is a column already; choose another tag")
    key = list(spec.key)
    proposed = comparison.new_side(state)
    latest_start = None
    if spec.event_time:
        latest_starts = (
            spec.with_key(history)
            .groupBy(*key)
            .agg(F.max("valid_from").alias("latest_start"))
        )
        proposed = proposed.join(latest_starts, key, "left")
        latest_start = col("latest_start")
    joined = join_lookup(
        comparison.old_side(get_open_versions(history, spec.open_end)),
        proposed,
        key,
        "full",
    )

    old, new = col("old"), col("new")
    outcome = comparison.outcome(old, new, col("seen_at"), latest_start)
    candidate_changes = array(
        _change_struct(INSERT, outcome.opens, new),
        _change_struct(STALE, outcome.stale, new),
        _change_struct(
            UPDATE,
            outcome.opens & old.isNotNull(),
            new.withField("valid_to", new["valid_from"]),
        ),
        _change_struct(DELETE, outcome.deleted, _tombstone(comparison, state.run_at)),
    )
    exploded = joined.select(
        old["scd_id"].alias("_old_id"),
        struct(*key).alias("_key"),
        inline(candidate_changes),
    )
    exploded = exploded.filter(isnotnull("kind")).select(
        col("kind").alias(tag), "row.*", "_old_id", "_key"
    )
    scd_id = when(_is_closing(tag), col("_old_id")).otherwise(col("scd_id"))
    changes = (
        comparison.identified(exploded)
        .withColumn("scd_id", scd_id)
        .drop("_old_id", PROPOSED_AT)
    )
    return changes.dropDuplicates([tag, "scd_id", "_key"]).drop("_key")


def drop_stale_changes(
    state: SourceState, history: DataFrame, spec: SnapshotSpec
) -> SourceState:
    """Drop the changes that the state's run rejected for their event time. ``history`` must already include the run."""
    if not spec.event_time:
        return state
    comparison = Comparison.between(spec, state.rows.schema, history.schema)
    key = list(spec.key)
    joined = comparison.new_side(state).join(
        comparison.old_side(get_open_versions(history, spec.open_end)), key, "left"
    )
    opens_version, is_stale, _ = comparison.outcome(
        col("old"), col("new"), col("seen_at")
    )
    return replace(
        state,
        rows=state.rows.join(joined.filter(opens_version | is_stale), key, "left_anti"),
    )


def merge_snapshot_changes(
    history: DataFrame,
    changes: DataFrame,
    existing_ids: DataFrame | None = None,
    tag: str = CHANGE_TYPE,
) -> DataFrame:
    """Merge a change set into the history, matching on ``scd_id`` only. The merge is idempotent.

    An insert is skipped if its ID already exists. When ``history`` contains only the open versions of a table, pass
    the full table as ``existing_ids``; only its ``scd_id`` column is read.
    """
    inserts = get_inserted_versions(changes, tag).join(
        history if existing_ids is None else existing_ids, "scd_id", "left_anti"
    )
    return close_versions(history, changes, tag).unionByName(
        inserts, allowMissingColumns=True
    )


def close_versions(
    history: DataFrame,
    changes: DataFrame,
    tag: str = CHANGE_TYPE,
    partition_key: Sequence[str] = (),
) -> DataFrame:
    """Close each open version at its earliest update or delete, whichever open-end marker it uses.

    ``partition_key`` optionally names columns that every change shares with the version it closes. If both tables
    are co-partitioned by that key, neither is shuffled.
    """
    closing_changes = changes.filter(_is_closing(tag) & isnotnull("scd_id"))
    end_times = closing_changes.groupBy(*partition_key, "scd_id").agg(
        F.min("valid_to").alias("_ends_at")
    )
    if partition_key:
        # A join would shuffle on all its join keys, whereas a window can reuse a partitioning on a subset of them.
        combined, aliases = union_copartitioned(
            partition_key, history.withColumn("_is_stored", lit(True)), end_times
        )
        end_time = F.min("_ends_at").over(Window.partitionBy(*aliases, "scd_id"))
        with_end_times = (
            combined.withColumn("_ends_at", end_time)
            .filter("_is_stored")
            .withColumnsRenamed(aliases)
        )
    else:
        with_end_times = history.join(end_times, "scd_id", "left")
    valid_to = coalesce(when(has_open_marker(), col("_ends_at")), "valid_to")
    return with_end_times.withColumn("valid_to", valid_to).select(*history.columns)


def get_inserted_versions(changes: DataFrame, tag: str = CHANGE_TYPE) -> DataFrame:
    """Return the versions that a change set inserts."""
    return changes.filter(col(tag) == INSERT).drop(tag)


def _is_closing(tag: str) -> Column:
    return col(tag).isin(UPDATE, DELETE)


def _change_struct(change_type: str, condition: Column, row: Column) -> Column:
    return when(condition, struct(lit(change_type).alias("kind"), row.alias("row")))


def _tombstone(comparison: Comparison, run_at: datetime) -> Column:
    """Build a tombstone row with the key, ``run_at`` in all three timestamp columns, and nulls elsewhere."""
    populated = {
        name.lower(): col(name) for name in comparison.spec.key
    } | dict.fromkeys(TIMESTAMP_COLUMNS, timestamp_literal(run_at))
    null_value = lit(None)
    values = [
        populated.get(name.lower(), null_value) for name in comparison.row_type.names
    ]
    return struct(*values).cast(comparison.row_type)
