"""Data skew handling: detect hot keys that are too large for one task, and join without shuffling them.

Adaptive query execution splits skewed partitions only in some joins: not in a full join, not next to an
aggregation and never under a window. History operators need all three, so hot keys are handled explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64
from pyspark.sql.types import StructField

from rowtrail.specs import select_fields

# Session settings. Inputs of at most SMALL_INPUT_BYTES fit in a single task and are not sampled.
# A key with fewer than HOT_KEY_ROWS rows is never hot. Neither setting affects results.
SMALL_INPUT_BYTES = "spark.rowtrail.skew.smallInputBytes"
HOT_KEY_ROWS = "spark.rowtrail.skew.hotKeyRows"
_DEFAULTS = {SMALL_INPUT_BYTES: 4 << 20, HOT_KEY_ROWS: 50_000}

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 4096
_MAX_ROWS_PER_TASK = 20_000_000
# Amount of compressed table data that one task can sort without spilling.
_BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that each have too many rows for one task, identified by their hashes.

    A hash collision marks a non-hot key as hot, which is harmless: both code paths give exact results.
    """

    fields: Sequence[StructField] = ()
    hashes: Sequence[int] = ()
    rows: int = 0
    task_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain_row(self) -> Column:
        """Return whether a row's key is hot. The result is never null."""
        return key_hash(self.fields).isin(*self.hashes)


NO_HOT_KEYS = HotKeys()


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], num_partitions: int | None = None
) -> HotKeys:
    """Find the keys, including null, that exceed the average shuffle partition size or the per-task row limit.

    Runs one job on a small sample of the key columns. ``num_partitions`` defaults to the session's shuffle partitions.
    """
    conf = rows.sparkSession.conf
    small_input_bytes, min_hot_rows = (
        int(conf.get(name, str(default))) for name, default in _DEFAULTS.items()
    )
    if _estimate_input_bytes(rows) <= small_input_bytes:
        return NO_HOT_KEYS

    fields = select_fields(rows.schema, key)
    sample_rate = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    counts = (
        rows.select(key_hash(fields).alias("key_hash"))
        .sample(sample_rate, seed=0)
        .rollup("key_hash")
        .count()
    )
    candidates = counts.filter(col("count") >= min_hot_rows * sample_rate).orderBy(
        desc("count"), "key_hash"
    )
    estimated_counts = {
        hash_value: count / sample_rate
        for hash_value, count in candidates.take(_MAX_HOT_KEYS + 1)
    }

    total_rows = estimated_counts.pop(None, 0)
    rows_per_partition = total_rows / (
        num_partitions or int(conf.get("spark.sql.shuffle.partitions"))
    )
    rows_per_task = max(min_hot_rows, min(rows_per_partition, _MAX_ROWS_PER_TASK))
    hot_counts = {
        hash_value: count
        for hash_value, count in estimated_counts.items()
        if count >= rows_per_task
    }
    return HotKeys(
        fields,
        sorted(hot_counts),
        round(sum(hot_counts.values())),
        round(rows_per_task),
    )


def estimate_bucket_count(tables: Sequence[DataFrame], key: Sequence[str]) -> int:
    """Estimate from file sizes how many buckets by ``key`` to use for copies of these tables, at least one per core.

    Returns 0 if a key has more rows than an average bucket, since a bucket cannot be split across tasks.
    """
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        num_cores, math.ceil(max(map(_estimate_input_bytes, tables)) / _BUCKET_BYTES)
    )
    return (
        0 if any(find_hot_keys(df, key, num_buckets) for df in tables) else num_buckets
    )


def repartition_unless_skewed(
    rows: DataFrame, key: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``key``, so that all aggregations and windows that include it share one shuffle.

    With hot keys the input is returned unchanged, so the first aggregation can still combine rows map-side.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    return rows if hot else rows.repartition(*key)


def union_copartitioned(
    key: Sequence[str], left: DataFrame, right: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Union two tables, preserving their shared partitioning by ``key``. Missing columns are filled with null.

    Spark recognizes a stored table's matching buckets only if the key is renamed on both sides. The returned dict maps
    the aliases to the original names, which can be restored after the aggregation or window that needs the partitioning.
    """
    aliases = {name: f"_stacked_{name}" for name in key}
    combined = left.withColumnsRenamed(aliases).unionByName(
        right.withColumnsRenamed(aliases), allowMissingColumns=True
    )
    return combined, {new: old for old, new in aliases.items()}


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed on the join key, to a ``lookup`` with few rows per key.

    Spark chooses the join strategy for non-hot keys. Hot keys use a broadcast join to avoid shuffling their
    rows, and the broadcast size is bounded by the number of hot keys.

    Args:
        how: ``inner``, ``left``, ``full``, ``left_semi`` or ``left_anti``.
        hot: The hot keys of ``rows``, if they are already known or cheaper to find in one of its inputs.
        condition: A join condition in addition to key equality. Not supported for full joins.
    """

    def join_on_key(
        left: DataFrame, right: DataFrame, join_type: str = how
    ) -> DataFrame:
        if condition is None:
            return left.join(right, list(key), join_type)
        aliases = {name: f"_lookup_{name}" for name in key}
        equal_keys = [col(name) == col(alias) for name, alias in aliases.items()]
        return left.join(
            right.withColumnsRenamed(aliases), [*equal_keys, condition], join_type
        ).drop(*aliases.values())

    if hot is None:
        hot = (
            NO_HOT_KEYS
            if how != "full" and fits_broadcast(lookup)
            else find_hot_keys(rows, key)
        )
    if not hot:
        return join_on_key(rows, lookup)

    is_hot = hot.contain_row()
    hot_rows = rows.filter(is_hot)
    hot_lookup = lookup.filter(is_hot)
    non_hot_joined = join_on_key(rows.filter(~is_hot), lookup.filter(~is_hot))
    if how != "full":
        return non_hot_joined.unionByName(join_on_key(hot_rows, broadcast(hot_lookup)))
    hot_joined = join_on_key(hot_rows, broadcast(hot_lookup), "left")
    unmatched_lookup = join_on_key(
        hot_lookup, hot_rows.select(*key).distinct(), "left_anti"
    )
    return non_hot_joined.unionByName(hot_joined).unionByName(
        unmatched_lookup, allowMissingColumns=True
    )


def key_hash(fields: Sequence[StructField]) -> Column:
    """Return a 64-bit hash of a key. The cast keeps hashes consistent across tables whose key types differ in width."""
    return xxhash64(*[col(field.name).try_cast(field.dataType) for field in fields])


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within Spark's auto-broadcast threshold, so a join won't shuffle the other side."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of ``rows``. Spark reports a very large size if it is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
