"""Snapshot job that maintains an SCD Type 2 history table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when, xxhash64

from rowtrail.errors import CheckFailed, LateRun
from rowtrail.functions.times import timestamp_literal, resolve_run_timestamp
from rowtrail.functions.validity import has_open_marker, is_open
from rowtrail.operators.advance import IS_NEW, IS_STALE, apply_snapshots
from rowtrail.operators.preflight import run_preflight_checks
from rowtrail.operators.rewriting import rewind_history
from rowtrail.operators.screening import REASON, with_key_assertions, has_null
from rowtrail.operators.snapshot import (
    DELETE,
    INSERT,
    PRIVATE_CHANGE_TYPE,
    STALE,
    UPDATE,
    close_versions,
    get_inserted_versions,
    compute_snapshot_changes,
    build_initial_snapshot,
)
from rowtrail.operators.versioning import SourceState, tracks_new_column
from rowtrail.plans.states import Extracts, SourceValidator, quarantine_late
from rowtrail.sources.quarantine import Quarantine
from rowtrail.sources.revisions import Buckets, Revision
from rowtrail.sources.scratch import materialize_with_count, temporary_copy
from rowtrail.sources.tables import PART
from rowtrail.sources.versions import (
    OPEN,
    VersionTable,
    record_runs,
    record_open_marker,
    version_part,
)
from rowtrail.sources.warehouse import Warehouse
from rowtrail.specs import SnapshotSpec


@dataclass(frozen=True)
class SourceQuery:
    """A transformation, ``select``, applied before snapshotting. The source is validated on its own ``key``.

    A null or duplicate key in the result indicates a bug in the query and fails the run.

    A quarantined key is not treated as deleted if the history uses the same key, or if ``result_key`` defines the
    history key as SQL expressions over the source key. Any other query, such as an aggregation, simply runs
    without the quarantined rows.
    """

    key: Sequence[str]
    select: Callable[[DataFrame], DataFrame]
    result_key: Sequence[str] = ()

    def applied(self, state: SourceState, history_key: Sequence[str]) -> SourceState:
        """Apply the query to a source state and return the result as a new state."""
        has_same_key = sorted(map(str.lower, history_key)) == sorted(
            map(str.lower, self.key)
        )
        result_key = self.result_key or (history_key if has_same_key else ())
        propagate_withheld = result_key and state.withheld is not None
        withheld_df = (
            state.withheld.selectExpr(*result_key).toDF(*history_key)
            if propagate_withheld
            else None
        )
        return SourceState(
            with_key_assertions(self.select(state.rows), history_key),
            state.run_at,
            withheld_df,
        )


@dataclass(frozen=True)
class SnapshotJob:
    """Applies source states to a history table.

    Run timestamps are published with the history and completed runs are skipped, so the job can be interrupted at
    any point and restarted with the same arguments. An unapplied state older than the last run is never silently
    dropped: a late extract is quarantined in full, and a single late run raises ``LateRun``.

    If a source column's type has widened, the history schema is widened first. Other type changes are rejected.
    """

    history: VersionTable
    quarantine: Quarantine
    spec: SnapshotSpec
    query: SourceQuery | None = None

    def __post_init__(self) -> None:
        if self.query and self.spec.key_expression:
            raise ValueError(
                "a query can compute its own key, so it takes no key expression"
            )

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        name: str,
        spec: SnapshotSpec,
        query: SourceQuery | None = None,
        buckets: int = 0,
    ) -> SnapshotJob:
        """Return a job for the warehouse's history table ``name``, which need not exist yet.

        If ``buckets`` is set, a new history is bucketed by key so that runs do not shuffle it.
        """
        history = warehouse.history(
            name, Buckets(list(spec.key), buckets) if buckets else None
        )
        return cls(history, warehouse.quarantine(name), spec, query)

    @property
    def screening(self) -> SourceValidator:
        return SourceValidator(
            self.query.key if self.query else self.spec.key,
            self.quarantine,
            self.history,
        )

    def run(self, source_df: DataFrame, run_at: datetime | None = None) -> None:
        """Snapshot a live source at ``run_at``, which defaults to the current time."""
        run_at = resolve_run_timestamp(run_at)
        if self.is_due(run_at):
            with self.screening.live_state(
                self.spec.with_key(source_df), run_at
            ) as state:
                self.apply(state)

    def is_due(self, run_at: datetime) -> bool:
        """Return True for a pending run and False for a completed one. Raise ``LateRun`` if it is neither."""
        if self.history.awaits(run_at):
            return True
        if run_at != self.history.last_run and run_at not in self.history.runs_since(
            run_at
        ):
            raise LateRun(
                f"{self.history.name} stands at {self.history.last_run} and never ran at {run_at}"
            )
        return False

    def create(self, source_df: DataFrame) -> None:
        """Create an empty history table if none exists, deriving its schema from the source."""
        if not self.history.exists:
            self.history.create(
                build_initial_snapshot(
                    self._queried(SourceState(source_df, resolve_run_timestamp())),
                    self.spec,
                ).schema
            )

    def timely_clocks(self, extracts: Extracts) -> list[datetime]:
        """Return the timestamps of completed and pending extracts, and quarantine the rest as late."""
        pending_runs = extracts.clocks_after(self.history.last_run)
        past_runs = extracts.clocks[: len(extracts.clocks) - len(pending_runs)]
        completed_runs = self.history.runs_since(past_runs[0]) if past_runs else set()
        quarantine_late(
            extracts,
            [run_at for run_at in past_runs if run_at not in completed_runs],
            self.quarantine,
        )
        return [*sorted(completed_runs.intersection(past_runs)), *pending_runs]

    def pending(self, extracts: Extracts) -> Iterator[SourceState]:
        """Yield validated states newer than the last run, oldest first. Consume each before requesting the next."""
        for states in self._pending_groups(extracts):
            yield from states

    def catch_up(self, extracts: Extracts) -> None:
        """Apply every extract newer than the last run, publishing the history after each."""
        for state in self.pending(extracts):
            self.apply(state)

    def replay(self, extracts: Extracts) -> None:
        """Produce the same history as ``catch_up`` with one shuffle and one write per batch of extracts."""
        for states in self._pending_groups(extracts):
            while states and not self._can_replay_from(states[0]):
                self.apply(states.pop(0))
            if states:
                self.history.publish(self.prepare(*states))

    def apply(self, state: SourceState) -> None:
        """Apply a validated state and publish the history, unless that run has already completed."""
        if self.is_due(state.run_at):
            self.history.publish(self.prepare(state))

    def prepare(self, *states: SourceState) -> Revision:
        """Apply the states and write the resulting history as an unpublished revision."""
        self.history.require_marker(self.spec.open_end)
        transformed_states = [self._queried(state) for state in states]
        self.history.widen(transformed_states[0].rows.schema)
        is_consistent = self.history.is_sound or self.history.is_empty
        if self.history.is_empty:
            draft = self._draft_flagged(
                self._first_versions(transformed_states), transformed_states
            )
        elif self._can_advance():
            draft = self._draft_flagged(
                apply_snapshots(
                    transformed_states, self.history.read([OPEN]), self.spec
                ),
                transformed_states,
            )
        else:
            draft = self._draft_merged(*transformed_states)
        if not draft.summary["inserted"] and not draft.summary["closed"]:
            draft = self.history.unless_same(draft)
        return record_runs(
            record_open_marker(draft, self.spec.open_end, is_consistent),
            *[state.run_at for state in states],
        )

    def history_at(self, run_at: datetime) -> DataFrame:
        """Return the history as of the end of an earlier run."""
        if not self.spec.event_time:
            return rewind_history(self.history.read(), run_at, self.spec.open_end)
        # Event times do not identify the run that wrote a version, so read that run's revision files instead.
        revision = next(
            revision
            for run_timestamp, revision in self.history.runs()
            if run_timestamp == run_at
        )
        if revision.progress[
            "run_at"
        ] != run_at.isoformat() or not self.history.can_read(revision.folders()):
            raise LateRun(
                f"{self.history.name} can no longer be read as it stood at {run_at}"
            )
        return self.history.read(revision=revision)

    def certify(self, cutover_at: datetime) -> None:
        """Verify that an imported or repaired history is consistent, so later runs can use the fast path.

        The history is marked up to date as of ``cutover_at``. Validation fails if any version starts after that.
        """
        key = self.spec.key
        cutover_at = max(
            resolve_run_timestamp(cutover_at), self.history.last_run or datetime.min
        )
        starts_after_cutover = col("valid_from") > timestamp_literal(cutover_at)
        is_invalid = (
            has_null(key)
            | (F.count("*") > 1)
            | bool_or(starts_after_cutover | ~is_open(self.spec.open_end))
        )
        versions_df = self.spec.with_key(
            self.history.read().filter(has_open_marker() | starts_after_cutover)
        )
        keys_df = versions_df.groupBy(*key).agg(is_invalid.alias("faulty"))
        findings_df, count = materialize_with_count(
            keys_df.filter("faulty").drop("faulty"), "findings"
        )
        if count:
            raise CheckFailed(
                f"{count} keys of {self.history.name} have faulty open or future versions",
                findings_df,
            )
        certified_revision = record_open_marker(
            self.history.latest.successor(), self.spec.open_end, sound=True
        )
        self.history.publish(record_runs(certified_revision, cutover_at))

    def _pending_groups(self, extracts: Extracts) -> Iterator[list[SourceState]]:
        if not extracts.clocks:
            self.create(extracts.rows.drop(extracts.clock))
        pending_runs = list(filter(self.history.awaits, self.timely_clocks(extracts)))
        return self.screening.in_groups(
            replace(extracts, rows=self.spec.with_key(extracts.rows)), pending_runs
        )

    def _queried(self, state: SourceState) -> SourceState:
        if self.spec.key_expression:
            return replace(state, rows=state.rows.drop(*self.spec.key))
        return self.query.applied(state, self.spec.key) if self.query else state

    def _can_advance(self) -> bool:
        """Return whether the fast path, which reads only open versions, is safe.

        With both ``event_time`` and ``hard_deletes``, a reinserted key must also be checked against closed versions.
        """
        needs_closed_versions = self.spec.event_time and self.spec.hard_deletes
        return not needs_closed_versions and (
            self.history.is_sound or self.history.is_empty
        )

    def _can_replay_from(self, state: SourceState) -> bool:
        latest_revision = self.history.latest
        adds_tracked_column = latest_revision and tracks_new_column(
            self.spec, self._queried(state).rows.schema, latest_revision.schema
        )
        return self._can_advance() and not adds_tracked_column

    def _first_versions(self, states: Sequence[SourceState]) -> DataFrame:
        versions_df = build_initial_snapshot(states[0], self.spec)
        if len(states) > 1:
            return apply_snapshots(states, versions_df.limit(0), self.spec)
        return versions_df.withColumns(
            {IS_NEW: lit(True), IS_STALE: isnull("valid_from")}
        )

    def _draft_flagged(
        self, flagged_df: DataFrame, states: Sequence[SourceState]
    ) -> Revision:
        """Replace the open partition with the output of ``apply_snapshots``.

        The same write collects row counts and separates out stale rows.
        """
        is_stale = col(IS_STALE)
        metrics = Observation()
        observed_df = flagged_df.observe(
            metrics,
            count_if(col(IS_NEW) & ~is_stale).alias("inserted"),
            count_if(~is_open(self.spec.open_end)).alias("closed"),
        )
        partitioned_df = observed_df.withColumn(
            PART, when(is_stale, STALE).otherwise(version_part())
        )
        is_single_join = len(states) == 1 and not self.history.is_empty
        draft = self.history.draft(
            partitioned_df.drop(IS_NEW, IS_STALE),
            replacing=[OPEN],
            in_buckets=is_single_join,
        )
        if STALE in draft.written:
            self._quarantine_stale(self.history.read([STALE], draft), states[-1])
        return draft.without_written(STALE).with_summary(**metrics.get)

    def _draft_merged(self, state: SourceState) -> Revision:
        """Stage the change set and merge it on ``scd_id``. This fallback makes no assumptions about the history."""
        change_type = col(PRIVATE_CHANGE_TYPE)
        metrics = Observation()
        history_df = self.history.read(None if self.spec.event_time else [OPEN])
        observed_df = compute_snapshot_changes(
            state, history_df, self.spec, PRIVATE_CHANGE_TYPE
        ).observe(
            metrics,
            count_if(change_type == INSERT).alias("inserted"),
            count_if(change_type.isin(UPDATE, DELETE)).alias("closed"),
            count_if(change_type == STALE).alias("stale"),
        )
        with temporary_copy(observed_df, "changes") as changes_df:
            if metrics.get["stale"]:
                self._quarantine_stale(changes_df.filter(change_type == STALE), state)
            inserts_df = get_inserted_versions(changes_df, PRIVATE_CHANGE_TYPE)
            if not self.spec.event_time:
                # Event times were already checked against stored valid_from values, but a run timestamp may be reused.
                inserts_df = self._without_stored_ids(inserts_df)
            bucket_cols = (
                self.spec.key if self.history.is_bucketed_by(self.spec.key) else ()
            )
            if bucket_cols:
                changes_df, inserts_df = (
                    df.repartition(self.history.buckets.number, *bucket_cols)
                    for df in (changes_df, inserts_df)
                )
            existing_df = close_versions(
                self.history.read([OPEN]), changes_df, PRIVATE_CHANGE_TYPE, bucket_cols
            )
            merged_df = existing_df.unionByName(inserts_df, allowMissingColumns=True)
            return self.history.draft(
                merged_df, replacing=[OPEN], in_buckets=bool(bucket_cols)
            ).with_summary(**metrics.get)

    def _without_stored_ids(self, versions_df: DataFrame) -> DataFrame:
        """Drop versions whose ``scd_id`` is already in the history.

        IDs are long and rarely match, so stored IDs are shuffled only if their much shorter hashes find a match.
        """
        existing_df = self.history.read()
        existing_hashes_df, new_hashes_df = (
            df.select(xxhash64("scd_id").alias("id_hash"))
            for df in (existing_df, versions_df)
        )
        if existing_hashes_df.join(new_hashes_df, "id_hash", "left_semi").isEmpty():
            return versions_df
        return versions_df.join(existing_df, "scd_id", "left_anti")

    def _quarantine_stale(self, changes_df: DataFrame, state: SourceState) -> None:
        rejected_df = changes_df.select(
            *state.rows.columns, lit("stale_event_time").alias(REASON)
        )
        self.quarantine.add_once(
            rejected_df, "times_checked_through", state.run_at.isoformat()
        )


def require_clean_run(
    source_df: DataFrame, history_df: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Raise ``CheckFailed`` if a run would quarantine any rows; otherwise return the empty findings.

    Call this before ``SnapshotJob.run`` when a run must be all-or-nothing.
    """
    findings_df, count = materialize_with_count(
        run_preflight_checks(source_df, history_df, spec), "findings"
    )
    if count:
        raise CheckFailed(f"the run is refused for {count} findings", findings_df)
    return findings_df
