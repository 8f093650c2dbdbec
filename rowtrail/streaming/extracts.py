"""Maintain history tables and dimensions from a stream of full source extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowtrail.plans.dimension_job import DimensionJob
from rowtrail.plans.snapshot_job import SnapshotJob
from rowtrail.plans.states import Extracts


@dataclass(frozen=True)
class ExtractsSink:
    """Runs a batch job once per extract in a micro-batch. Extracts must arrive complete and in chronological order.

    The job skips run timestamps it has already processed, so retries are idempotent regardless of batch ID.
    """

    job: SnapshotJob | DimensionJob
    clock: str = "extracted_at"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.job.catch_up(Extracts(batch, self.clock))
