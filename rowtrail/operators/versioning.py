"""SCD Type 2 change detection and versioning rules, shared by all snapshot implementations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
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
from pyspark.sql.types import StructType

from rowtrail.functions.compare import row_changed
from rowtrail.functions.times import timestamp_literal, resolve_run_timestamp
from rowtrail.functions.types import widen_schema
from rowtrail.specs import VERSION_COLUMNS, SnapshotSpec, exclude_fields

# Timestamp of the run that proposes a version. Null for versions that are already stored.
PROPOSED_AT = "_proposed_at"


@dataclass(frozen=True)
class SourceState:
    """A full snapshot of the source for one run.

    Attributes:
        rows: Source rows with unique, non-null keys.
        run_at: The run timestamp, in UTC.
        withheld: Keys present in the source whose rows were quarantined. They are not treated as deletes.
    """

    rows: DataFrame
    run_at: datetime
    withheld: DataFrame | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_at", resolve_run_timestamp(self.run_at))


class Outcome(NamedTuple):
    """The change classification of a key in one run. The three conditions are mutually exclusive.

    Attributes:
        opens: The source row opens a new version and closes the current one, if any.
        stale: The row is new or changed, but its event time is null or not after the key's latest ``valid_from``.
        deleted: The key is missing from the source, which closes its open version.
    """

    opens: Column
    stale: Column
    deleted: Column


def build_proposed_versions(
    states: Sequence[SourceState], spec: SnapshotSpec
) -> DataFrame:
    """Convert each source row to a proposed open version, without the identity columns."""
    conflicts = {name.lower() for name in states[0].rows.columns}.intersection(
        VERSION_COLUMNS
    )
    if conflicts:
        raise ValueError(
            f"a history needs the names {', '.join(sorted(conflicts))}; rename them in the source"
        )
    valid_from = (
        F.expr(spec.event_time).cast("timestamp_ntz")
        if spec.event_time
        else col(PROPOSED_AT)
    )
    source_df = _union_runs([(state.rows, state.run_at) for state in states])
    return source_df.withColumns(
        {
            "row_updated_at": valid_from,
            "valid_from": valid_from,
            "valid_to": timestamp_literal(spec.open_end),
        }
    )


def identity_columns(spec: SnapshotSpec) -> dict[str, Column]:
    """Return expressions for the captured columns and ``scd_id`` of a proposed version."""
    captured_cols = spec.captured(col(PROPOSED_AT)) if spec.captured else {}
    return {
        **captured_cols,
        "scd_id": spec.version_id(spec.key_values(), col("valid_from")),
    }


def tracks_new_column(
    spec: SnapshotSpec, source: StructType, history: StructType
) -> bool:
    """Return whether a tracked column is missing from the history. If so, every source row counts as changed."""
    return bool(exclude_fields(StructType(spec.tracked_fields(source)), history.names))


class Comparison:
    """Compares a source with a history, allowing extra columns or wider types on either side.

    Both sides are packed into structs with a common schema, ``old`` and ``new``. Hashing is deferred to
    ``identified``, so hashes are computed and shuffled only for the few rows that open a version.
    """

    def __init__(
        self, spec: SnapshotSpec, source: StructType, history: StructType
    ) -> None:
        self.spec = spec
        self.tracks_new_column = tracks_new_column(spec, source, history)
        self._tracked = spec.tracked_fields(source)
        identity_cols = identity_columns(spec)
        is_proposed = isnotnull(PROPOSED_AT)
        self._identity = {
            name: when(is_proposed, expr).otherwise(col(name))
            for name, expr in identity_cols.items()
        }
        empty_state = SourceState(
            SparkSession.active().range(0).select().to(source.toNullable()),
            resolve_run_timestamp(),
        )
        new_fields = exclude_fields(
            build_proposed_versions([empty_state], spec)
            .withColumns(identity_cols)
            .schema,
            history.names,
        )
        self.row_type = StructType(
            [*widen_schema(history, source), *new_fields]
        ).toNullable()

    @staticmethod
    @lru_cache
    def between(
        spec: SnapshotSpec, source: StructType, history: StructType
    ) -> Comparison:
        """Return the comparison for two schemas, cached across runs because building expressions is slow."""
        return Comparison(spec, source, history)

    def old_side(self, open_df: DataFrame) -> DataFrame:
        """Return the key and ``old`` struct for each open version."""
        return open_df.to(self.row_type).select(
            *self.spec.key_values(), struct("*").alias("old")
        )

    def new_side(self, *states: SourceState) -> DataFrame:
        """Return the key, ``new`` and run timestamp ``seen_at`` per key and state. Withheld keys have null ``new``."""
        key_cols = self.spec.key_values()
        seen_at = col(PROPOSED_AT).alias("seen_at")
        new_df = (
            build_proposed_versions(states, self.spec)
            .to(self.row_type)
            .select(*key_cols, struct("*").alias("new"), seen_at)
        )
        withheld_by_run = [
            (state.withheld, state.run_at)
            for state in states
            if state.withheld is not None
        ]
        if self.spec.hard_deletes and withheld_by_run:
            return new_df.unionByName(
                _union_runs(withheld_by_run).select(*self.spec.key, seen_at),
                allowMissingColumns=True,
            )
        return new_df

    def outcome(
        self,
        old: Column,
        new: Column,
        seen_at: Column,
        latest_start: Column | None = None,
    ) -> Outcome:
        """Classify the change for a key. Pass ``latest_start`` if the key has a version that starts after ``old``."""
        no_open_version = old.isNull()
        always_false = lit(False)
        is_change = new.isNotNull() & (no_open_version | self._changed(old, new))
        is_deleted = (
            ~no_open_version & seen_at.isNull()
            if self.spec.hard_deletes
            else always_false
        )
        if not self.spec.event_time:
            return Outcome(is_change, always_false, is_deleted)
        new_start = new["valid_from"]
        previous_start = old["valid_from"] if latest_start is None else latest_start
        is_newer = coalesce(new_start > previous_start, new_start.isNotNull())
        return Outcome(is_change & is_newer, is_change & ~is_newer, is_deleted)

    def identified(self, versions_df: DataFrame) -> DataFrame:
        """Populate the identity columns of proposed versions. Expects flat rows with the ``row_type`` schema."""
        return versions_df.withColumns(self._identity)

    def _changed(self, old: Column, new: Column) -> Column:
        if self.tracks_new_column:
            return lit(True)
        if self.spec.changed:
            return coalesce(self.spec.changed(old, new), lit(False))
        return row_changed(old, new, self._tracked)


def _union_runs(runs: Sequence[tuple[DataFrame, datetime]]) -> DataFrame:
    """Union the rows of several runs, tagging each row with its run timestamp."""
    if len(runs) == 1:
        return runs[0][0].withColumn(PROPOSED_AT, timestamp_literal(runs[0][1]))
    # inline hides the input partitioning from the planner. Otherwise, co-partitioned runs (e.g. outputs of the
    # same aggregation) would be unioned partition by partition, into tasks sized for a single run.
    tagged_dfs = [
        df.select(
            inline(array(struct("*", timestamp_literal(run_at).alias(PROPOSED_AT))))
        )
        for df, run_at in runs
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
