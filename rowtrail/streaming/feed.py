"""Maintain tables from a change data capture (CDC) stream with late, duplicate and out-of-order events."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from rowtrail.functions.times import timestamp_literal
from rowtrail.functions.validity import interval_end
from rowtrail.operators.mutations import get_latest_changes
from rowtrail.operators.ordering import Ordering
from rowtrail.operators.screening import REASON, has_null
from rowtrail.operators.skew import join_lookup
from rowtrail.operators.timeline import versions_from_changes
from rowtrail.plans.feed_job import FeedSpec
from rowtrail.sources.quarantine import Quarantine
from rowtrail.sources.scratch import temporary_copy
from rowtrail.sources.tables import StoredTable
from rowtrail.streaming.deltas import DeltaTable, build_range_filter

# Sequence column that orders the deltas of a streaming history table.
WRITE_NUMBER = "write_no"


@dataclass(frozen=True)
class MirrorSink:
    """Upserts each micro-batch into a mirror of the source table, without reading or rewriting stored rows.

    ``mirror`` has the columns of ``spec.changes`` and keeps the latest change per key by feed position. A deleted
    key remains as a tombstone flagged ``deleted``, so that a late-arriving older change cannot reinsert it.
    """

    mirror: DeltaTable
    quarantine: Quarantine
    spec: FeedSpec

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = _quarantine_invalid_rows(
            batch, batch_id, when(has_null(self.spec.key), "null_key"), self.quarantine
        )
        self.mirror.add(self.spec.changes(valid_df), batch_id)

    def query(self) -> str:
        """Return SQL for the current state of the source table, with the feed position of each row's last change."""
        return (
            f"SELECT * EXCEPT (deleted) FROM ({self.mirror.query()}) WHERE NOT deleted"
        )


@dataclass(frozen=True)
class EventHistorySink:
    """Maintains an SCD Type 2 history of ``spec.values``, using ``event_time`` as the effective time.

    A late change can split a version or turn a previous no-op update into a real change, so every change is
    retained in ``log``. For each key in a batch, the versions from its earliest new event time onward are
    retracted and recomputed, and only those are written. Both tables are sorted by key and time, and reads are
    pruned to the batch's key ranges.

    ``history`` holds the key, the values, the validity interval, ``deleted`` and ``write_no``, and keeps the
    latest write for each key and ``valid_from``.
    """

    history: DeltaTable
    log: StoredTable
    quarantine: Quarantine
    spec: FeedSpec
    event_time: str
    open_end: datetime | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.history.has_batch(batch_id):
            return
        key = list(self.spec.key)
        valid_from = col("valid_from")
        since = col("_since")
        reject_reason = when(has_null(key), "null_key").when(
            isnull(self.event_time), "null_time"
        )
        valid_df = _quarantine_invalid_rows(
            batch, batch_id, reject_reason, self.quarantine
        )
        changes_df = self.spec.changes(
            valid_df, col(self.event_time).alias("valid_from")
        )
        if not self.log.has_reached("batch", batch_id):
            self.log.publish(
                self.log.draft(changes_df, replacing=()).with_progress(batch=batch_id)
            )

        key_filter = build_range_filter(changes_df, key[0])
        since_df = changes_df.groupBy(*key).agg(F.min(valid_from).alias("_since"))
        recent_df = (
            join_lookup(self.log.read().filter(key_filter), since_df, key, "inner")
            .filter(valid_from >= since)
            .drop("_since")
        )
        recent_df = get_latest_changes(
            recent_df, [*key, "valid_from"], self.spec.position
        ).drop(self.spec.position)
        with temporary_copy(
            self._affected(key_filter, since_df), "affected"
        ) as affected_df:
            # Start from the version in effect just before the new changes, so earlier history need not be replayed.
            baseline_df = affected_df.filter(valid_from < since).select(
                *recent_df.columns
            )
            ordering = Ordering(self.log.read().filter(key_filter), key, ["valid_from"])
            recomputed_df = versions_from_changes(
                recent_df.union(baseline_df), self.spec.values, ordering
            ).withColumns(
                {
                    "valid_to": coalesce("valid_to", timestamp_literal(self.open_end)),
                    "deleted": lit(False),
                    WRITE_NUMBER: lit(2 * batch_id + 1),
                }
            )
            retracted_df = affected_df.withColumns(
                {"deleted": lit(True), WRITE_NUMBER: lit(2 * batch_id)}
            )
            self.history.add(
                recomputed_df.unionByName(retracted_df.drop("_since")), batch_id
            )

    def query(self) -> str:
        """Return SQL for the current state of the history table."""
        return f"SELECT * EXCEPT (deleted, {WRITE_NUMBER}) FROM ({self.history.query()}) WHERE NOT deleted"

    def _affected(self, key_filter: Column, since_df: DataFrame) -> DataFrame:
        """Return stored versions not ending before their key's earliest new event time, merging only their deltas."""
        deltas_df = join_lookup(
            self.history.table.read().filter(key_filter),
            since_df,
            self.spec.key,
            "inner",
        )
        is_affected = col("_since") <= interval_end()
        candidates_df = deltas_df.join(
            deltas_df.filter(is_affected), list(self.history.key), "left_semi"
        )
        return get_latest_changes(candidates_df, self.history.key, WRITE_NUMBER).filter(
            is_affected & ~col("deleted")
        )


def _quarantine_invalid_rows(
    batch: DataFrame, batch_id: int, reject_reason: Column, quarantine: Quarantine
) -> DataFrame:
    """Quarantine rows with a non-null ``reject_reason`` and return the valid rows."""
    invalid_df = batch.withColumn(REASON, reject_reason).filter(isnotnull(REASON))
    if not invalid_df.isEmpty():
        quarantine.add_once(invalid_df, "batch", batch_id)
    return batch.filter(reject_reason.isNull())
