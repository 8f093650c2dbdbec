"""Slowly changing dimensions (SCD) on Apache Spark: Type 2 history tables, hybrid dimensions and supporting jobs."""

from rowtrail.errors import CheckFailed, ConcurrentWrite, LateRun
from rowtrail.functions.times import FAR_FUTURE
from rowtrail.operators.versioning import SourceState
from rowtrail.plans.snapshot_job import SnapshotJob, SourceQuery
from rowtrail.plans.states import Extracts
from rowtrail.sources.declared import Source
from rowtrail.sources.revisions import Buckets
from rowtrail.sources.warehouse import Warehouse
from rowtrail.specs import ALL_COLUMNS, DimensionSpec, SnapshotSpec

__all__ = [
    "ALL_COLUMNS",
    "FAR_FUTURE",
    "Buckets",
    "CheckFailed",
    "ConcurrentWrite",
    "DimensionSpec",
    "Extracts",
    "LateRun",
    "SnapshotJob",
    "SnapshotSpec",
    "Source",
    "SourceQuery",
    "SourceState",
    "Warehouse",
]
