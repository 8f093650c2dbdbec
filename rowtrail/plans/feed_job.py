"""Replicate a table from its change data capture (CDC) feed and snapshot it after each batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when

from rowtrail.functions.times import timestamp_literal
from rowtrail.operators.advance import MAX_STATES_PER_PASS
from rowtrail.operators.mutations import get_latest_changes
from rowtrail.operators.screening import REASON, has_null
from rowtrail.operators.versioning import SourceState
from rowtrail.plans.snapshot_job import SnapshotJob
from rowtrail.plans.states import Extracts, quarantine_runs, split_by_run
from rowtrail.sources.tables import StoredTable


@dataclass(frozen=True)
class FeedSpec:
    """Column mapping for a CDC feed.

    Attributes:
        key: The primary key columns of the source table.
        values: The non-key columns, holding the values after the change.
        position: The column holding the source log position. Rows with the same position are duplicates.
        operation: The change type column. The exact value ``delete`` is a delete; anything else is an upsert.
    """

    key: Sequence[str]
    values: Sequence[str]
    position: str = "change_id"
    operation: str = "op"

    def changes(self, feed_df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select the key, values, any ``extra_cols``, position and a ``deleted`` flag from the feed."""
        is_deleted = col(self.operation).eqNullSafe("delete")
        return feed_df.select(
            *self.key,
            *self.values,
            *extra_cols,
            self.position,
            is_deleted.alias("deleted"),
        )


@dataclass(frozen=True)
class Mirror:
    """A replica of a source table that stores the latest change for each key.

    Deleted keys are kept as tombstones flagged ``deleted``, so a late-arriving older change cannot reinsert them.
    Applying changes is therefore idempotent and independent of ordering and batching.
    ``table`` must already exist with the schema returned by ``spec.changes``.
    """

    table: StoredTable
    spec: FeedSpec

    def apply(self, feed_df: DataFrame, batch_id: int | str) -> None:
        """Merge a large batch of changes with non-null keys, using one aggregation over the table and the batch."""
        if not self.table.has_reached("batch", batch_id):
            changes_df = self.table.read().unionByName(self.spec.changes(feed_df))
            draft = self.table.draft(
                get_latest_changes(changes_df, self.spec.key, self.spec.position)
            )
            self.table.publish(draft.with_progress(batch=batch_id))

    def live_rows(self) -> DataFrame:
        """Read the non-deleted rows through the catalog, including the position of each row's latest change."""
        return (
            self.table.spark.table(self.table.name)
            .filter(~col("deleted"))
            .drop("deleted")
        )


def load_and_snapshot(
    feed_df: DataFrame, run_at: Column, mirror: Mirror, snapshot_job: SnapshotJob
) -> None:
    """Apply a feed in batches and snapshot the table after each. ``run_at`` is each row's batch timestamp.

    Changes can arrive after their batch was applied, so completed batches are reapplied with the next pending one.
    """
    key = mirror.spec.key
    snapshot_job.create(feed_df.select(*key, *mirror.spec.values))
    pending_runs = Extracts(
        feed_df.withColumn("run_at", run_at), "run_at"
    ).clocks_after(snapshot_job.history.last_run)
    applied_at = when(has_null(key), run_at).otherwise(
        greatest(run_at, timestamp_literal(min(pending_runs, default=None)))
    )
    batches = Extracts(
        feed_df.withColumns(
            {"run_at": applied_at, REASON: when(has_null(key), "null_key")}
        ),
        "run_at",
    )
    for run_timestamps in batched(pending_runs, MAX_STATES_PER_PASS):
        with split_by_run(
            batches.between(run_timestamps[0], run_timestamps[-1]), run_timestamps
        ) as (run_dfs, null_key_df):
            if null_key_df is not None:
                quarantine_runs(
                    Extracts(null_key_df, batches.clock),
                    run_timestamps,
                    snapshot_job.quarantine,
                )
            for run_timestamp, changes_df in zip(run_timestamps, run_dfs, strict=True):
                mirror.apply(changes_df, run_timestamp.isoformat())
                snapshot_job.apply(
                    SourceState(
                        mirror.live_rows().drop(mirror.spec.position), run_timestamp
                    )
                )
