"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rowtrail.sources.folders import Folder


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not location:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        location = _get_local_temp_dir()
    return Folder(spark, location)


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path. It is not cleaned up, because lazy DataFrames may still read from it."""
    scratch_root = get_scratch_root(spark)
    return scratch_root.path(scratch_root.reserve(purpose))


@contextmanager
def temporary_location(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    scratch_root = get_scratch_root(spark)
    name = scratch_root.reserve(purpose)
    try:
        yield scratch_root.path(name)
    finally:
        scratch_root.release(name)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage and lets Spark choose downstream join strategies from actual file sizes.
    """
    return _read_materialized(rows, new_scratch_location(rows.sparkSession, purpose))


def materialize_with_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count, collected during the same write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count("*").alias("rows")), purpose
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def temporary_copy(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` and delete its files on exit."""
    with temporary_location(rows.sparkSession, purpose) as location:
        yield _read_materialized(rows, location)


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="rowtrail-")).as_uri()


def _read_materialized(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
