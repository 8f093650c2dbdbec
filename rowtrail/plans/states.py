"""Validate raw source extracts and stage them as source states for jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    equal_null,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import TimestampNTZType

from rowtrail.functions.times import timestamp_literal, resolve_run_timestamp
from rowtrail.operators.advance import MAX_STATES_PER_PASS
from rowtrail.operators.screening import (
    REASON,
    partition_for_validation,
    get_rejected_rows,
    validate_keys,
)
from rowtrail.operators.skew import find_hot_keys
from rowtrail.operators.versioning import SourceState
from rowtrail.sources.quarantine import Quarantine
from rowtrail.sources.revisions import Revision
from rowtrail.sources.scratch import temporary_location
from rowtrail.sources.tables import PART, StoredTable
from rowtrail.specs import select_fields

# Timestamp of the run that quarantined a live source row or a stored version.
QUARANTINED_AT = "quarantined_at"

_LOG = logging.getLogger(__name__)
_ACCEPTED, _REFUSED = "accepted", "refused"
_VALIDATED_THROUGH_KEY = "screened_through"


@dataclass(frozen=True)
class Extracts:
    """Full source extracts in one DataFrame. ``clock`` names the non-null column holding each row's run timestamp."""

    rows: DataFrame
    clock: str = "extracted_at"

    def __post_init__(self) -> None:
        (field,) = select_fields(self.rows.schema, [self.clock])
        if field.dataType != TimestampNTZType():
            raise ValueError(
                f"{self.clock} must be a timestamp_ntz in UTC, not {field.dataType.simpleString()}"
            )

    @cached_property
    def clocks(self) -> list[datetime]:
        """Distinct run timestamps, oldest first. Only one value per run is collected, regardless of extract size."""
        return sorted(
            run_at
            for (run_at,) in self.rows.select(self.clock).dropna().distinct().collect()
        )

    def clocks_after(self, last_run: datetime | None) -> list[datetime]:
        return [
            run_at for run_at in self.clocks if last_run is None or run_at > last_run
        ]

    def between(self, start: datetime, end: datetime) -> Extracts:
        return Extracts(
            self.rows.filter(
                col(self.clock).between(
                    timestamp_literal(start), timestamp_literal(end)
                )
            ),
            self.clock,
        )

    def at(self, clocks: Sequence[datetime]) -> Extracts:
        return Extracts(
            self.rows.filter(col(self.clock).isin(*map(timestamp_literal, clocks))),
            self.clock,
        )


@dataclass(frozen=True)
class SourceValidator:
    """Validates source extracts on ``key`` and quarantines each run's rejected rows exactly once.

    If ``target`` is bucketed by the same key, the states are staged with matching buckets, so
    validation is the only shuffle in a run.
    """

    key: Sequence[str]
    quarantine: Quarantine
    target: StoredTable | None = None

    def in_groups(
        self, extracts: Extracts, clocks: Sequence[datetime]
    ) -> Iterator[list[SourceState]]:
        """Yield the runs' states in batches sized for one pass. A batch is readable until the next is requested."""
        for batch in batched(clocks, MAX_STATES_PER_PASS):
            with self._states(extracts.at(batch), batch) as states:
                yield states

    @contextmanager
    def live_state(
        self, source_df: DataFrame, run_at: datetime
    ) -> Iterator[SourceState]:
        """Yield the validated state of a live source for the run at ``run_at``."""
        run_at = resolve_run_timestamp(run_at)
        extract = Extracts(
            source_df.withColumn(QUARANTINED_AT, timestamp_literal(run_at)),
            QUARANTINED_AT,
        )
        with self._states(extract, [run_at]) as (state,):
            yield state

    @contextmanager
    def _states(
        self, extracts: Extracts, clocks: Sequence[datetime]
    ) -> Iterator[list[SourceState]]:
        timestamp_col = extracts.clock
        run_key = [extracts.clock, *self.key]
        buckets = self.target and self.target.buckets
        if (
            buckets
            and list(buckets.columns) == list(self.key)
            and not find_hot_keys(extracts.rows, self.key)
        ):
            partitioned_df = extracts.rows.repartition(buckets.number, *self.key)
            bucketed_like = self.target
        else:
            partitioned_df = partition_for_validation(extracts.rows, run_key)
            bucketed_like = None
        with split_by_run(
            Extracts(validate_keys(partitioned_df, run_key), timestamp_col),
            clocks,
            bucketed_like,
        ) as (run_dfs, rejected_keys_df):
            if rejected_keys_df is None:
                yield list(map(SourceState, run_dfs, clocks))
            else:
                rejected = Extracts(
                    get_rejected_rows(extracts.rows, rejected_keys_df, run_key),
                    timestamp_col,
                )
                quarantine_runs(rejected, clocks, self.quarantine)
                withheld_dfs = [
                    rejected_keys_df.filter(
                        equal_null(timestamp_col, timestamp_literal(run_at))
                    )
                    for run_at in clocks
                ]
                yield list(map(SourceState, run_dfs, clocks, withheld_dfs))


@contextmanager
def split_by_run(
    marked: Extracts,
    clocks: Sequence[datetime],
    bucketed_like: StoredTable | None = None,
) -> Iterator[tuple[list[DataFrame], DataFrame | None]]:
    """Stage rows in a single write, partitioned by run, so each run scans only its own rows.

    Yields the valid rows of each run, plus all rows with a ``quarantine_reason`` (``None`` if there are none).
    If the input partitioning matches a table's buckets, pass that table as ``bucketed_like`` to preserve it.
    """
    run_number = array_position(
        array(*map(timestamp_literal, clocks)), col(marked.clock)
    ).cast("string")
    partitioned_df = marked.rows.withColumn(
        PART, when(isnull(REASON), run_number).otherwise(_REFUSED)
    )
    with _staged(partitioned_df, bucketed_like) as (staging_table, revision):
        run_dfs = [
            staging_table.read([str(index + 1)], revision).drop(marked.clock, REASON)
            for index in range(len(clocks))
        ]
        yield run_dfs, (
            staging_table.read([_REFUSED], revision)
            if _REFUSED in revision.written
            else None
        )


@contextmanager
def validate_and_quarantine(
    rows: DataFrame, key: Sequence[str], quarantine: Quarantine
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Validate rows not tied to a run and quarantine the rejected ones. Yields the valid rows and rejected keys."""
    partition = when(isnull(REASON), _ACCEPTED).otherwise(_REFUSED)
    with _staged(
        validate_keys(partition_for_validation(rows, key), key).withColumn(
            PART, partition
        )
    ) as (staging_table, revision):
        rejected_keys_df = staging_table.read([_REFUSED], revision).select(*key)
        if _REFUSED in revision.written:
            quarantine.add_unless_repeated(
                get_rejected_rows(rows, rejected_keys_df, key)
            )
        yield staging_table.read([_ACCEPTED], revision).drop(REASON), rejected_keys_df


def quarantine_late(
    extracts: Extracts, clocks: Sequence[datetime], quarantine: Quarantine
) -> None:
    """Quarantine late-arriving extracts in full, skipping any that are already quarantined."""
    recorded_names = quarantine.names() if clocks else set()
    unrecorded_runs = {
        name: run_at
        for run_at in clocks
        if (name := f"late {run_at.isoformat()}") not in recorded_names
    }
    if unrecorded_runs:
        _LOG.warning(
            "%s takes extracts that only a restatement can apply: %s",
            quarantine.name,
            ", ".join(unrecorded_runs),
        )
        quarantine.add_named(
            extracts.at(list(unrecorded_runs.values())).rows.withColumn(
                REASON, lit("late_extract")
            ),
            *unrecorded_runs,
        )


def quarantine_runs(
    rejected: Extracts, clocks: Sequence[datetime], quarantine: Quarantine
) -> None:
    """Quarantine the rejected rows of the given runs, skipping runs recorded by an earlier attempt."""
    unrecorded_runs = [
        run_at
        for run_at in clocks
        if not quarantine.has_reached(_VALIDATED_THROUGH_KEY, run_at.isoformat())
    ]
    if unrecorded_runs:
        rejected_df = rejected.between(unrecorded_runs[0], unrecorded_runs[-1]).rows
        quarantine.add_once(
            rejected_df, _VALIDATED_THROUGH_KEY, unrecorded_runs[-1].isoformat()
        )


@contextmanager
def _staged(
    rows: DataFrame, like: StoredTable | None = None
) -> Iterator[tuple[StoredTable, Revision]]:
    """Write rows to a temporary staging table and yield the table and its draft revision.

    Rejected keys have their own partition, so Spark can see how small it is and broadcast it where possible.
    """
    with temporary_location(rows.sparkSession, "screened") as location:
        name, buckets = (
            (f"{like.name}__state_{uuid4().hex[:12]}", like.buckets)
            if like
            else (None, None)
        )
        staging_table = StoredTable(rows.sparkSession, location, name, buckets=buckets)
        try:
            yield staging_table, staging_table.draft(rows, in_buckets=True)
        finally:
            staging_table.leave_catalog()
