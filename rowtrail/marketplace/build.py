"""Entry point for the marketplace's scheduled warehouse builds."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtrail.marketplace.project import (
    LISTING,
    LISTING_EXTRACTS,
    STATUS,
    STATUS_EXTRACTS,
)
from rowtrail.plans.build import build_run_report, run_concurrently
from rowtrail.plans.dimension_job import DimensionJob
from rowtrail.plans.snapshot_job import SnapshotJob
from rowtrail.plans.states import Extracts
from rowtrail.sources.warehouse import Warehouse

TARGETS = ("status_snapshot", "listing_snapshot", "listing_dimension")


def warehouse_build_all(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target: str | None = None,
) -> DataFrame:
    """Apply pending extracts to all targets, or only to ``target``, and return a report of all runs to date.

    The dimension always runs its snapshot first and is built once per extract, even if the snapshot is further ahead.
    It is keyed by version id, so multiple extracts can share the same local second. Restarts skip completed runs.
    """
    if target not in (None, *TARGETS):
        raise ValueError(f"unknown target {target!r}; choose from {', '.join(TARGETS)}")
    warehouse = warehouse or Warehouse.scratch(spark)
    status_job = SnapshotJob.open(warehouse, "status", STATUS)
    listing_job = DimensionJob.open(
        warehouse, replace(LISTING, keyed_by_version_id=True)
    )
    listing_extracts = Extracts(LISTING_EXTRACTS.read(spark, data_dir))
    steps = {
        "status_snapshot": partial(
            status_job.catch_up, Extracts(STATUS_EXTRACTS.read(spark, data_dir))
        ),
        "listing_snapshot": partial(listing_job.snapshots.catch_up, listing_extracts),
        "listing_dimension": partial(listing_job.catch_up, listing_extracts),
    }
    selected_targets = [target] if target else ["status_snapshot", "listing_dimension"]
    run_concurrently(spark, [steps[name] for name in selected_targets])
    return build_run_report(
        dict(
            zip(
                TARGETS,
                (status_job.history, listing_job.history, listing_job.dimension),
                strict=True,
            )
        )
    )
