"""Helpers for running this package's Python code in Spark tasks and aggregating the results."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtrail.llm.arrays import run_starts, chunk_text_batches

type Batches = Iterator[pa.RecordBatch]

_ARCHIVE = "rowtrail-tasks.zip"
_SHIP_PACKAGE_LOCK = Lock()
_ROWS_PER_BATCH = 256
_BLOCK_BYTES = 1 << 18
_TREE_FAN_IN = 128
_MAX_PENDING_KEYS = 3_000_000


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` without requiring rowtrail to be installed on the executors."""
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Run ``map_batches`` with a function that processes individual rows, such as a file format writer."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for results in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return map_batches(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: list[str],
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship rowtrail to the executors and run ``applyInArrow``. Callers must ensure each group fits in task memory."""
    _ship_package(rows.sparkSession)
    return rows.groupBy(*key).applyInArrow(
        lambda group: func(pa.concat_batches(group.to_batches())), schema
    )


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count each 64-bit ``key`` that ``extract_keys`` finds in the texts, pre-aggregating before the shuffle."""

    def flush_counts(pending: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = map(np.concatenate, zip(*pending, strict=True))
        pending.clear()
        order = np.argsort(keys, kind="stable")
        group_starts = run_starts(keys[order])
        totals = np.add.reduceat(counts[order], group_starts)
        return pa.record_batch(
            {"key": keys[order[group_starts]].view(np.int64), "count": totals}
        )

    def count_partition(batches: Batches) -> Batches:
        pending = []
        for chunk in chunk_text_batches(batches, 1 << 22):
            pending.append(np.unique(extract_keys(chunk["text"]), return_counts=True))
            if sum(len(keys) for keys, _ in pending) > _MAX_PENDING_KEYS:
                yield flush_counts(pending)
        if pending:
            yield flush_counts(pending)

    partial_counts = map_batches(
        docs.select("text"), count_partition, "key LONG, count LONG"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def aggregate_arrays(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    size: int,
    dtype: type,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Run ``accumulate`` on a zero-initialized array per partition, then ``merge`` the arrays element-wise.

    The arrays are shuffled as compressed blocks in a tree aggregation, so each task holds only a few blocks per
    branch and the driver collects just one array of ``size`` elements.
    """
    block_size = _BLOCK_BYTES // np.dtype(dtype).itemsize
    schema = "start LONG, branch LONG, block BINARY"

    def serialize_block(
        start: int, child_id: int, values: np.ndarray
    ) -> dict[str, list]:
        return {
            "start": [start],
            "branch": [child_id // _TREE_FAN_IN],
            "block": [zstandard.compress(values.data, 1)],
        }

    def deserialize_block(block: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(block.as_buffer()), dtype)

    def aggregate_partition(batches: Batches) -> Batches:
        values = np.zeros(size, dtype)
        accumulate(values, batches)
        for start in range(0, size, block_size):
            if (block := values[start : start + block_size]).any():
                yield pa.record_batch(
                    serialize_block(start, TaskContext.get().partitionId(), block)
                )

    def merge_blocks(group: pa.RecordBatch) -> pa.Table:
        values = reduce(merge, map(deserialize_block, group["block"]))
        return pa.table(
            serialize_block(
                group["start"][0].as_py(), group["branch"][0].as_py(), values
            )
        )

    blocks = map_batches(rows, aggregate_partition, schema)
    n_branches = rows.rdd.getNumPartitions()
    while n_branches > 1:
        blocks = map_groups(blocks, ["start", "branch"], merge_blocks, schema)
        n_branches = -(-n_branches // _TREE_FAN_IN)

    result = np.zeros(size, dtype)
    collected = blocks.toArrow()
    for start, block in zip(
        collected["start"].to_pylist(), collected["block"], strict=True
    ):
        result_slice = result[start : start + block_size]
        merge(result_slice, deserialize_block(block), out=result_slice)
    return result


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package like ``--py-files``, once per application. Spark serves the archive to new executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _SHIP_PACKAGE_LOCK:
        # If the package is not a directory, it was imported from an archive already shipped with the application.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        archive_path = Path(SparkFiles.getRootDirectory(), _ARCHIVE)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        sc.addPyFile(str(archive_path))
