"""Storage for SCD Type 2 row versions: history and dimension tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from datetime import datetime
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, when

from rowtrail.functions.validity import has_open_marker
from rowtrail.sources.revisions import Revision
from rowtrail.sources.tables import PART, StoredTable

OPEN = "open"
CLOSED = "closed"


class VersionTable(StoredTable):
    """A table that stores open and closed versions in separate partitions.

    Closed versions make up most of a long history, and runs never modify them. A run therefore reads and
    overwrites only the open partition, which is the size of the source, and appends to the closed partition.
    """

    @property
    def last_run(self) -> datetime | None:
        """The timestamp of the last published run."""
        return _parse_last_run_at(self.progress)

    @property
    def is_sound(self) -> bool:
        """Whether the open partition is known to have unique, non-null keys and a single open marker."""
        return bool(self.progress.get("sound"))

    @property
    def was_written(self) -> bool:
        """Whether the table has been seeded or built, even with no rows, rather than only created."""
        return "rows" in self.progress

    def runs(self) -> Iterator[tuple[datetime, Revision]]:
        """Yield the timestamp and revision of each applied run, newest first, excluding rolled-back runs.

        A restatement may backfill an older run, so timestamps are ordered only between restatements.
        """
        watermark = datetime.max
        for number in range(self.latest.number if self.exists else 0, 0, -1):
            revision = self.revision(number)
            # A rollback lowers the watermark, which invalidates all runs past it in earlier revisions.
            watermark = min(
                watermark, _parse_last_run_at(revision.progress) or datetime.min
            )
            run_times = sorted(
                map(datetime.fromisoformat, revision.absorbed), reverse=True
            )
            yield from (
                (run_at, revision) for run_at in run_times if run_at <= watermark
            )

    def runs_since(self, start: datetime) -> set[datetime]:
        """Return the timestamps of applied runs at or after ``start``, excluding rolled-back runs."""
        recent_runs = takewhile(
            lambda run: _parse_last_run_at(run[1].progress) >= start, self.runs()
        )
        return {run_at for run_at, _ in recent_runs if run_at >= start}

    def awaits(self, run_at: datetime) -> bool:
        """Return whether ``run_at`` is later than the last published run, or no run has been published."""
        last_run = self.last_run
        return last_run is None or run_at > last_run

    def require_marker(self, open_end: datetime | None) -> None:
        """Raise on an open marker mismatch, which would make a run find no open versions and reinsert every key."""
        stored_marker = self.progress.get("open_marker")
        if stored_marker not in (None, _marker_name(open_end)):
            raise ValueError(
                f"the open versions of {self.name} end in {stored_marker}; migrate the marker first"
            )

    def draft_rewrite(
        self, df: DataFrame, parts: Collection[str] | None = None
    ) -> Revision:
        """Draft an overwrite of some or all partitions with versions built outside a run, marked as unvalidated."""
        draft = self.draft(df, parts)
        return draft.with_progress(
            sound=False, rewritten_in=draft.number, history_revision=None
        )

    def overwrite(self, df: DataFrame, parts: Collection[str] | None = None) -> None:
        self.publish(self.draft_rewrite(df, parts))

    def append(self, df: DataFrame) -> None:
        self.overwrite(df, parts=())

    def read_changed_since(self, number: int) -> DataFrame | None:
        """Read the open versions, plus the versions closed by runs after revision ``number``.

        Returns ``None`` if versions have since been changed outside a run, or their directories have expired.
        """
        base, *later_revisions = revisions = self.revisions(after=number - 1)
        latest = revisions[-1]
        closed_folders = [
            rev.written[CLOSED]
            for rev in later_revisions
            if rev.absorbed and CLOSED in rev.written
        ]
        same_layout = latest.buckets == base.buckets and set(base.schema) == set(
            latest.schema
        )
        if (
            latest.progress.get("rewritten_in", 0) > number
            or not same_layout
            or not self.can_read(closed_folders)
        ):
            return None
        return self._read_folders([*latest.folders([OPEN]), *closed_folders], latest)

    def can_read(self, folders: Collection[str]) -> bool:
        """Return whether all the given directories are still active or retained."""
        latest = self.latest
        return {*latest.folders(), *latest.retired}.issuperset(folders)

    def _write(self, df: DataFrame, draft: Revision) -> Revision:
        """Write versions to the open and closed partitions, and record both row counts in the draft's progress."""
        partitioned_df = (
            df if PART in df.columns else df.withColumn(PART, version_part())
        )
        metrics = Observation()
        count_exprs = [
            count_if(col(PART) == part).alias(part) for part in (OPEN, CLOSED)
        ]
        draft = super()._write(partitioned_df.observe(metrics, *count_exprs), draft)
        prev_counts = draft.progress.get("rows", {})
        return draft.with_progress(
            rows={
                part: count + (prev_counts[part] if part in draft.kept else 0)
                for part, count in metrics.get.items()
            }
        )


def version_part() -> Column:
    """Return the partition label for a version. Both open markers are recognized, so the layout needs no spec."""
    return when(has_open_marker(), OPEN).otherwise(CLOSED)


def record_open_marker(
    draft: Revision, open_end: datetime | None, sound: bool
) -> Revision:
    """Record a draft's open marker and whether its open versions are known to be unique per key."""
    return draft.with_progress(open_marker=_marker_name(open_end), sound=sound)


def record_runs(draft: Revision, *run_times: datetime) -> Revision:
    """Record the runs applied in a draft and set its last run timestamp to the latest of them."""
    return draft.absorbing(*map(datetime.isoformat, run_times)).with_progress(
        run_at=max(run_times).isoformat()
    )


def _parse_last_run_at(progress: Mapping[str, Any]) -> datetime | None:
    iso_timestamp = progress.get("run_at")
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def _marker_name(open_end: datetime | None) -> str:
    return "null" if open_end is None else "the far future"
