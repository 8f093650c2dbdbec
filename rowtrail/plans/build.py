"""Concurrent job execution and run metrics for a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull

from rowtrail.sources.versions import VersionTable

_RUN_LOG_SCHEMA = """
    progress STRUCT<run_at: STRING, rows: STRUCT<open: BIGINT, closed: BIGINT>>,
    summary STRUCT<inserted: BIGINT, closed: BIGINT, overwritten: BIGINT>
"""


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Concurrently run jobs that write to different tables. All jobs finish before any failure is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def build_run_report(targets: Mapping[str, VersionTable]) -> DataFrame:
    """Return one row per target and published run, with the row counts recorded at write time."""
    log_dfs = [
        table.read_log(_RUN_LOG_SCHEMA).withColumn("target_name", lit(name))
        for name, table in targets.items()
    ]
    runs_df = reduce(DataFrame.union, log_dfs).filter(isnotnull("summary.inserted"))
    return runs_df.select(
        "target_name",
        col("progress.run_at").cast("timestamp_ntz").alias("run_at"),
        "summary.inserted",
        "summary.closed",
        zeroifnull("summary.overwritten").alias("overwritten"),
        (col("progress.rows.open") + col("progress.rows.closed")).alias("total_rows"),
    )
