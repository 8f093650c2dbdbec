"""Quarantine tables for rows rejected during a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, xxhash64

from rowtrail.functions.compare import to_comparable_struct
from rowtrail.sources.revisions import Revision
from rowtrail.sources.tables import StoredTable


class Quarantine(StoredTable):
    """A table of rejected rows as they were received, each with its ``quarantine_reason``.

    The table is created on first write, so it may not exist for a clean source. Each ``add_*`` method
    provides a way to detect reruns, so that jobs stay idempotent.
    """

    def add_once(self, df: DataFrame, step: str, position: int | str) -> None:
        """Append the rows ``step`` rejected in a run or batch, unless it has already reached ``position``."""
        if not self.has_reached(step, position):
            self.publish(self._appended(df).with_progress(**{step: position}))

    def rewind(self, position: str) -> None:
        """Reset progress so every step can record rejects after ``position`` again. Existing rows are kept."""
        steps_ahead = [
            step
            for step, last in self.progress.items()
            if isinstance(last, str) and last > position
        ]
        if steps_ahead:
            self.publish(
                self.latest.successor().with_progress(
                    **dict.fromkeys(steps_ahead, position)
                )
            )

    def add_named(self, df: DataFrame, *batch_ids: str) -> None:
        """Append rows under unordered batch IDs. Callers must first check ``names()`` for IDs already recorded."""
        self.publish(self._appended(df).absorbing(*batch_ids))

    def add_unless_repeated(self, df: DataFrame) -> None:
        """Append rows that are not tied to a run, unless an identical batch has already been added."""
        fingerprint = Observation()
        checksum = F.sum(
            xxhash64(to_comparable_struct(df.schema).cast("string")).cast(
                "decimal(20,0)"
            )
        )
        draft = self._appended(
            df.observe(fingerprint, concat_ws(":", count("*"), checksum).alias("name"))
        )
        if fingerprint.get["name"] in self.names():
            self.discard(draft)
        else:
            self.publish(draft.absorbing(fingerprint.get["name"]))

    def names(self) -> set[str]:
        return {
            batch_id for revision in self.revisions() for batch_id in revision.absorbed
        }

    def _appended(self, df: DataFrame) -> Revision:
        self.widen(df.schema)
        return self.draft(df, replacing=())
