"""Running totals over an at-least-once stream in which duplicates can arrive arbitrarily late."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from rowtrail.sources.scratch import temporary_copy
from rowtrail.sources.tables import StoredTable
from rowtrail.streaming.deltas import DeltaTable, build_range_filter


@dataclass(frozen=True)
class TotalsSink:
    """Appends each micro-batch's sums to stored totals, detecting duplicates with a table of seen IDs.

    Attributes:
        totals: The sums by group.
        ledger: A sorted table containing only the IDs seen so far. Reads are pruned to the batch's ID ranges.
        row_id: The non-null deduplication key column. Rows with the same ID are exact duplicates.
        amounts: Maps a batch's deduplicated rows to their contributions, with the columns of ``totals``.
            Input rows include ``copies`` (their count in the batch) and ``is_new`` (false if seen in an earlier batch).
    """

    totals: DeltaTable
    ledger: StoredTable
    row_id: str
    amounts: Callable[[DataFrame], DataFrame]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.has_reached("batch", batch_id):
            return
        with temporary_copy(self._arrivals(batch), "arrivals") as arrivals_df:
            self.totals.add(self.amounts(arrivals_df), batch_id)
            # Commit the ledger last: a batch retried after an interruption must still see its own rows as new.
            ledger_draft = self.ledger.draft(
                arrivals_df.filter("is_new").select(self.row_id), replacing=()
            )
            self.ledger.publish(ledger_draft.with_progress(batch=batch_id))

    def query(self) -> str:
        """Return SQL for the current totals."""
        return self.totals.query()

    def _arrivals(self, batch: DataFrame) -> DataFrame:
        deduped_df = batch.groupBy(*batch.columns).agg(count("*").alias("copies"))
        if not self.ledger.exists:
            return deduped_df.withColumn("is_new", lit(True))
        pruned_ledger_df = self.ledger.read().filter(
            build_range_filter(batch, self.row_id)
        )
        seen_df = pruned_ledger_df.join(
            batch.select(self.row_id).distinct(), self.row_id, "left_semi"
        )
        return deduped_df.join(
            seen_df.withColumn("is_new", lit(False)), self.row_id, "left"
        ).fillna({"is_new": True})
