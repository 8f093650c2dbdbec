"""Restate a history and its dimension to include late-arriving source extracts."""

from __future__ import annotations

from datetime import datetime

from rowtrail.functions.times import resolve_run_timestamp
from rowtrail.operators.mutations import get_latest_changes
from rowtrail.operators.restating import restate_history, add_unpublished_versions
from rowtrail.operators.versioning import SourceState
from rowtrail.plans.dimension_job import DimensionJob
from rowtrail.plans.states import Extracts, validate_and_quarantine
from rowtrail.sources.quarantine import Quarantine
from rowtrail.sources.versions import record_runs


def restate(
    job: DimensionJob, extracts: Extracts, since: datetime, quarantine: Quarantine
) -> None:
    """Backfill late extracts, the earliest taken at ``since``, into tables that already include later runs.

    ``extracts`` must cover every run from ``since`` through the history's last run, or through the last extract
    for an imported history with no recorded runs. The resulting intervals match in-order processing, and overlaps
    among the affected versions are repaired. Data already published to consumers is preserved where possible:

    - A backdated version keeps its ``scd_id`` and its published key.
    - Published rows keep their overwrites, and a version that resumes after a backfilled one inherits them.

    Rejected source rows go to ``quarantine``. Both tables are written before either is published. It is safe to
    rerun a restatement or retry it after a failure.
    """
    spec = job.writer.spec
    since = resolve_run_timestamp(since)
    if spec.event_time or spec.changed:
        raise ValueError(
            "only a history with run clocks and the plain change test can be restated"
        )
    job.history.require_marker(spec.open_end)
    run_timestamps = _get_clocks_to_restate(job, extracts, since)
    job.history.widen(extracts.rows.schema)

    with validate_and_quarantine(
        extracts.at(run_timestamps).rows, [extracts.clock, *spec.key], quarantine
    ) as validation_result:
        valid_df, rejected_keys_df = (
            df.withColumnRenamed(extracts.clock, "valid_from")
            for df in validation_result
        )
        history_draft = job.history.draft_rewrite(
            restate_history(
                job.history.read(), valid_df, rejected_keys_df, run_timestamps, spec
            )
        )
        versions_df = job.history.read(revision=history_draft)
        published_df = job.writer.published()
        previous_df = (
            None
            if published_df is None
            else add_unpublished_versions(published_df, versions_df, since, spec)
        )
        # A key's latest values may come from a late extract, so reapply the overwrites using all extracts.
        latest_state = SourceState(
            get_latest_changes(valid_df, spec.key, "valid_from"), run_timestamps[-1]
        )
        dimension_draft = job.writer.prepare_whole(
            versions_df, latest_state, previous_df
        )
    job.history.publish(
        record_runs(
            history_draft.with_progress(sound=job.history.is_sound), *run_timestamps
        )
    )
    job.dimension.publish(
        dimension_draft.with_summary().with_progress(
            run_at=run_timestamps[-1].isoformat()
        )
    )


def _get_clocks_to_restate(
    job: DimensionJob, extracts: Extracts, since: datetime
) -> list[datetime]:
    last_run = job.history.last_run
    if last_run and since >= last_run:
        raise ValueError(f"the state of {since} is not late; apply it as a regular run")
    run_timestamps = [
        run_at for run_at in extracts.clocks if since <= run_at <= (last_run or run_at)
    ]
    missing_runs = job.history.runs_since(since).difference(run_timestamps)
    if missing_runs or not run_timestamps:
        raise ValueError(
            f"the extracts lack the run of {min(missing_runs, default=since)}, so what it saw would be lost"
        )
    return run_timestamps
