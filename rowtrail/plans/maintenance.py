"""Idempotent maintenance jobs that modify a history table outside its regular runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from rowtrail.functions.times import (
    timestamp_literal,
    format_month,
    resolve_run_timestamp,
)
from rowtrail.operators.mutations import upsert
from rowtrail.operators.rewriting import (
    repair_intervals,
    switch_open_marker,
    rewind_history,
)
from rowtrail.operators.screening import REASON, has_null
from rowtrail.operators.snapshot import (
    CHANGE_TYPE,
    INSERT,
    get_inserted_versions,
    merge_snapshot_changes,
)
from rowtrail.plans.snapshot_job import SnapshotJob
from rowtrail.plans.states import validate_and_quarantine
from rowtrail.sources.quarantine import Quarantine
from rowtrail.sources.tables import PART, StoredTable
from rowtrail.sources.versions import CLOSED, OPEN, VersionTable, record_open_marker


def merge_staged(
    history: VersionTable,
    staged_df: DataFrame,
    quarantine: Quarantine,
    change_type_col: str = CHANGE_TYPE,
) -> None:
    """Merge staged change sets that may be duplicated, conflicting or already applied.

    Conflicting inserts with the same ``scd_id`` are quarantined.
    """
    with validate_and_quarantine(
        get_inserted_versions(staged_df, change_type_col), ["scd_id"], quarantine
    ) as (inserts_df, _):
        changes_df = staged_df.filter(col(change_type_col) != INSERT).unionByName(
            inserts_df.withColumn(change_type_col, lit(INSERT))
        )
        history.overwrite(
            merge_snapshot_changes(
                history.read([OPEN]), changes_df, history.read(), change_type_col
            ),
            [OPEN],
        )


def migrate_open_marker(history: VersionTable, open_end: datetime | None) -> None:
    """Set ``valid_to`` to ``open_end`` on all open versions. Later runs that use the old marker are rejected."""
    draft = history.draft_rewrite(
        switch_open_marker(history.read([OPEN]), open_end), [OPEN]
    )
    history.publish(record_open_marker(draft, open_end, history.is_sound))


def write_repaired(
    corrupt_df: DataFrame,
    target: VersionTable,
    key: Sequence[str],
    quarantine: Quarantine,
) -> None:
    """Repair ``corrupt_df`` and overwrite ``target`` with the result. The input may be read from ``target``.

    Versions with a null key are quarantined. The rest keep all their columns and gain a ``repaired`` flag.
    """
    quarantine.add_unless_repeated(
        corrupt_df.filter(has_null(key)).withColumn(REASON, lit("null_key"))
    )
    target.overwrite(repair_intervals(corrupt_df.filter(~has_null(key)), key))


def import_history(
    job: SnapshotJob, legacy_df: DataFrame, cutover_at: datetime
) -> None:
    """Import, repair and certify a history that another tool maintained until ``cutover_at``.

    That tool cannot have recorded anything after the cutover, so versions that start later are quarantined
    and versions that end later are reopened. Versions with a null key are also quarantined.
    """
    spec = job.spec
    if not job.history.exists:
        starts_after_cutover = col("valid_from") > timestamp_literal(cutover_at)
        reject_reason = when(has_null(spec.key), "null_key").when(
            starts_after_cutover, "starts_after_handover"
        )
        versions_df = spec.with_key(legacy_df)
        job.quarantine.add_unless_repeated(
            versions_df.withColumn(REASON, reject_reason).filter(isnotnull(REASON))
        )
        valid_df = rewind_history(
            versions_df.filter(reject_reason.isNull()), cutover_at, spec.open_end
        )
        repaired_df = repair_intervals(
            switch_open_marker(valid_df, spec.open_end), spec.key
        )
        job.history.overwrite(repaired_df.select(*legacy_df.columns))
    if not job.history.is_sound:
        job.certify(cutover_at)


def roll_back(job: SnapshotJob, rollback_table: StoredTable, cutoff: datetime) -> None:
    """Roll back all of a job's runs after ``cutoff`` so they can be rerun.

    Versions inserted by those runs move to ``rollback_table``, and versions they closed are reopened. As in
    ``archive_closed``, the first write is an upsert, so it is safe to retry after a failure before the final write.
    """
    history, open_end, cutoff = (
        job.history,
        job.spec.open_end,
        resolve_run_timestamp(cutoff),
    )
    if job.spec.event_time:
        raise ValueError(
            "versions that are dated by event times do not tell which run recorded them"
        )
    history.require_marker(open_end)
    inserted_df = history.read().filter(col("valid_from") > timestamp_literal(cutoff))
    rollback_table.overwrite(
        upsert(rollback_table.read().to(inserted_df.schema), inserted_df, ["scd_id"])
        if rollback_table.exists
        else inserted_df
    )
    job.quarantine.rewind(cutoff.isoformat())
    last_retained_run = next(
        (run_at.isoformat() for run_at, _ in history.runs() if run_at <= cutoff), None
    )
    history.publish(
        history.draft_rewrite(
            rewind_history(history.read(), cutoff, open_end)
        ).with_progress(run_at=last_retained_run)
    )


def archive_closed(
    history: VersionTable, archive: StoredTable, closed_before: datetime
) -> None:
    """Move versions that ended before ``closed_before`` to an archive partitioned by ``valid_to`` month.

    The archive is upserted first, so a failure between the two writes loses no data
    and a retry creates no duplicates.
    """
    closed_df = history.read([CLOSED])
    should_archive = col("valid_to") < timestamp_literal(closed_before)
    to_archive_df = closed_df.filter(should_archive)
    closed_month = format_month(col("valid_to"))
    months = [
        month for (month,) in to_archive_df.select(closed_month).distinct().collect()
    ]
    if not months:
        archive.create(closed_df.schema)
        return
    archived_df = (
        upsert(archive.read(months), to_archive_df, ["scd_id"])
        if archive.exists
        else to_archive_df
    )
    archive.publish(
        archive.draft(archived_df.withColumn(PART, closed_month), replacing=months)
    )
    history.publish(
        history.draft(closed_df.filter(~should_archive), replacing=[CLOSED])
    )
