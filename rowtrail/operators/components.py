"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from rowtrail.operators.skew import find_hot_keys, join_lookup
from rowtrail.sources.scratch import materialize, materialize_with_count

# At Spark's default Arrow batch size, a task holds one million edges in memory at a time.
_BATCHES_PER_CHUNK = 100
# At or below this edge count, finishing in a single task is cheaper than another distributed pass.
_LAST_PASS_EDGES = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its ``component`` (the smallest node in it) and the component's ``size``.

    ``nodes`` must have one column and ``edges`` two, without nulls. Each pass assigns the nodes new
    pseudo-random ranks and merges each into the lowest-ranked node it is known to reach: a neighbour, or any node
    connected to it by edges in the same task. The graph shrinks by a constant factor in expectation,
    so even a long chain takes a logarithmic number of passes, each smaller than the last. Once few
    edges remain, they are coalesced into one partition to avoid many passes that would each remove only a few.
    """
    merges = []
    edges, edge_count = materialize_with_count(
        _normalize_edges(edges.toDF("node", "other")), "edges"
    )
    while edge_count > _LAST_PASS_EDGES:
        merges.append(
            materialize(_find_merge_targets(edges, seed=len(merges)), "merges")
        )
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, merges[-1]), "edges"
        )
    if edge_count:
        merges.append(
            materialize(
                _compute_local_labels(
                    edges.coalesce(1), len(merges), chunk_batches=edge_count
                ),
                "merges",
            )
        )

    labels = nodes.toDF("node").distinct().withColumn("label", col("node"))
    if merges:
        # Joining on the node reuses the shuffle from distinct(), and the deduplicated join key cannot be skewed.
        merged = labels.join(
            _compose_merges(merges).toDF("node", "_later"), "node", "left"
        )
        labels = merged.select("node", coalesce("_later", "label").alias("label"))
    labels = materialize(labels, "labels")
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(labels, components, ["label"]).select(
        "node", "component", "size"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    ordered = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return ordered.filter(col("node") != col("other")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``label`` to the lowest-ranked node that any task found it connected to."""
    local_labels = _compute_local_labels(edges, seed, _BATCHES_PER_CHUNK)
    return local_labels.groupBy("node").agg(
        min_by("label", _hash_rank("label", seed)).alias("label")
    )


def _compute_local_labels(edges: DataFrame, seed: int, chunk_batches: int) -> DataFrame:
    """Return one row per node per chunk of edges, with the lowest-ranked node of its local component as ``label``."""
    ranked = edges.withColumns(
        {"node_rank": _hash_rank("node", seed), "other_rank": _hash_rank("other", seed)}
    )
    return ranked.mapInArrow(
        _make_local_labeller(chunk_batches), edges.toDF("node", "label").schema
    )


def _hash_rank(column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column)


def _make_local_labeller(
    chunk_batches: int,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. As a closure it is pickled by value, so executors do not need this package."""

    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, chunk_batches):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            endpoints = np.concatenate(columns[:2])
            ranks = np.concatenate(columns[2:])
            nodes, first_indices, inverse_indices = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            rank_order = np.argsort(ranks[first_indices])
            edges = np.argsort(rank_order)[inverse_indices].reshape(2, -1)

            # Union-find: attach each edge's higher root to its lower root and compress paths until convergence.
            roots = np.arange(len(nodes))
            while (edges[0] != edges[1]).any():
                np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                edges = roots[edges]
            sorted_nodes = pa.array(
                nodes[rank_order], chunk[0].schema.field("node").type
            )
            yield pa.record_batch(
                [sorted_nodes, sorted_nodes.take(roots)], names=["node", "label"]
            )

    return label_partition


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract the graph by replacing both endpoints of each edge with their labels, one endpoint per join."""
    hot_keys = find_hot_keys(
        edges.select("node").union(edges.select("other")), ["node"]
    )
    for _ in range(2):
        edges = (
            join_lookup(edges, labels, ["node"], "inner", hot_keys)
            .select("other", "label")
            .toDF("node", "other")
        )
    return _normalize_edges(edges)


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Return the final label of each node. Composing backwards from the last pass keeps the joins small."""
    labels = merges[-1]
    for merge in reversed(merges[:-1]):
        labels = _remap_labels(merge, labels)
    return labels


def _remap_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each label that appears as a node in ``mapping`` with that node's label."""
    hot_keys = find_hot_keys(labels, ["label"])
    # A skew join reads its lookup twice, so materialize it to stop recomputation from compounding across passes.
    lookup = (materialize(mapping, "labels") if hot_keys else mapping).toDF(
        "label", "_later"
    )
    joined = join_lookup(labels, lookup, ["label"], hot=hot_keys)
    return joined.select("node", coalesce("_later", "label").alias("label"))
