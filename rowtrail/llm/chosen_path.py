"""Candidate generation for the similarity join, using Chosen Path trees over MinHash signatures.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", ICDE 2018. Each run starts with all
sets in one bucket. A bucket samples ``1 / threshold`` signature positions on average and, for each position, partitions
its sets into child buckets by token. A similar pair therefore shares one child bucket on average, while dissimilar
pairs are quickly separated. Splitting stops when a bucket is small enough to search by brute force, or when its sets
are so similar that splitting would not shrink it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    substring,
    xxhash64,
)

from rowtrail.llm.arrays import run_starts, unpack_rows
from rowtrail.llm.groups import with_group_totals
from rowtrail.llm.shingles import SIGNATURE_TOKENS, union_roots
from rowtrail.llm.tasks import Batches, map_batches
from rowtrail.operators.skew import join_lookup
from rowtrail.sources.scratch import materialize, temporary_copy

_SPLITS_PER_PASS = 2
# Tree depth assumed when choosing the initial number of runs. More runs are added if the trees grow deeper.
_EXPECTED_DEPTH = 6
# Stop splitting a large bucket once the mean similarity of sampled members reaches this fraction of the threshold.
_DENSE_FRACTION = 0.6
_DENSITY_SAMPLE = 5
# Fraction of the false negative budget reserved for signature comparison.
_SCREEN_SHARE = 0.05


@dataclass(frozen=True)
class PathSearch:
    """Search parameters: pairs with similarity >= ``threshold`` are found with probability >= ``recall``.

    This is a worst-case bound, for a pair at the threshold in the deepest bucket. ``bucket_size`` affects only cost.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size >= 2
        ):
            raise ValueError(
                "threshold and recall are fractions, and a bucket holds at least two sets"
            )

    def miss_probability(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no bucket after ``depth`` splits in one run."""
        branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = 0.0
        for _ in range(depth):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return max(miss_prob, 1e-12)

    def least_equal_tokens(self) -> int:
        """Return a high-probability lower bound on matching signature tokens for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in count())
        return next(
            k
            for k, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > _SCREEN_SHARE * (1 - self.recall)
        )


class _Leaves(NamedTuple):
    """Leaf buckets from one pass: members of small buckets, and hub links for any dense buckets."""

    small: DataFrame
    hub_links: DataFrame | None


def find_candidate_links(sets: DataFrame, search: PathSearch) -> DataFrame:
    """Return links (``doc_id``, ``other``) that connect potentially similar sets directly or through a shared hub.

    ``sets`` must have ``doc_id`` and ``signature`` and be cheap to rescan. Buckets emit at most one link per member
    rather than all pairs. Runs are repeated in batches until the target recall is met at the observed tree depth.
    """
    max_miss_prob = (1 - _SCREEN_SHARE) * (1 - search.recall)
    links, miss_prob, runs, depth = [], 1.0, range(0), _EXPECTED_DEPTH
    while miss_prob > max_miss_prob:
        runs = range(
            runs.stop,
            runs.stop
            + math.ceil(
                math.log(max_miss_prob / miss_prob, search.miss_probability(depth))
            ),
        )
        roots = array(*[xxhash64(lit(search.seed), lit(run)) for run in runs])
        new_links, depth = _search_trees(
            sets.select("doc_id", "signature", explode(roots).alias("path")),
            sets,
            search,
        )
        links.append(new_links)
        miss_prob *= search.miss_probability(depth) ** len(runs)
    return reduce(DataFrame.union, links)


def _search_trees(
    roots: DataFrame, sets: DataFrame, search: PathSearch
) -> tuple[DataFrame, int]:
    """Return the links and depth of the trees under ``roots``. Small buckets from all depths are searched together."""
    with ExitStack() as stack:
        passes = _split_recursively(roots, sets, search, stack)
        direct_links = _brute_force_links(
            reduce(DataFrame.union, [leaves.small for leaves in passes]), search
        )
        hub_links = [
            leaves.hub_links for leaves in passes if leaves.hub_links is not None
        ]
        return materialize(
            reduce(DataFrame.union, hub_links, direct_links), "links"
        ), _SPLITS_PER_PASS * len(passes)


def _split_recursively(
    parents: DataFrame, sets: DataFrame, search: PathSearch, stack: ExitStack
) -> list[_Leaves]:
    """Split buckets recursively and return the leaves from each pass. ``stack`` owns their temporary storage."""
    children = reduce(
        lambda df, _: _split_buckets(df, search.threshold),
        range(_SPLITS_PER_PASS),
        parents,
    )
    # Most sets end up in singleton buckets, so filter those out before joining the signatures back.
    size_aggs = {"size": (F.count("*"), F.sum)}
    candidates = with_group_totals(
        children.select("doc_id", "path"), "path", "doc_id", size_aggs, col("size") > 1
    )
    is_large = col("size") > search.bucket_size

    members = stack.enter_context(
        temporary_copy(candidates.join(sets, "doc_id"), "buckets")
    )
    small = members.filter(~is_large)
    large = members.filter(is_large)
    if large.isEmpty():
        return [_Leaves(small, None)]
    large_buckets = stack.enter_context(
        temporary_copy(_estimate_density(large, search), "large-buckets")
    )
    large = join_lookup(large, large_buckets, ["path"], "inner")
    leaves = _Leaves(small, large.filter("dense").select("doc_id", "hub"))
    if large_buckets.filter(~col("dense")).isEmpty():
        return [leaves]
    return [
        leaves,
        *_split_recursively(large.filter(~col("dense")), sets, search, stack),
    ]


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to its child buckets. All random choices are seeded only by the bucket's path."""
    random_fraction = pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
    branches = sequence(lit(1), floor(random_fraction + 1 / threshold).cast("int"))
    position = pmod(F.hash("path", "branch"), lit(SIGNATURE_TOKENS))
    child_path = xxhash64(
        "path", "branch", _signature_token(col("signature"), position)
    )
    return members.withColumn("branch", explode(branches)).select(
        "doc_id", "signature", child_path.alias("path")
    )


def _signature_token(signature: Column, position: Column) -> Column:
    return substring(signature, 2 * position + 1, 2)


def _estimate_density(members: DataFrame, search: PathSearch) -> DataFrame:
    """Return each bucket's lowest ``doc_id`` as ``hub``, and a ``dense`` flag estimated from a small random sample."""
    samples = [
        min_by("signature", xxhash64("path", "doc_id", lit(seed)))
        for seed in range(_DENSITY_SAMPLE)
    ]
    buckets = members.groupBy("path").agg(
        F.min("doc_id").alias("hub"), array(*samples).alias("picks")
    )

    def tokens_match(left: int, right: int) -> Callable[[Column], Column]:
        return lambda pos: _signature_token(
            col("picks")[left], pos
        ) == _signature_token(col("picks")[right], pos)

    positions = sequence(lit(0), lit(SIGNATURE_TOKENS - 1))
    match_counts = [
        size(F.filter(positions, tokens_match(*pair)))
        for pair in pairwise(range(_DENSITY_SAMPLE))
    ]
    similarity = sum(match_counts) / (len(match_counts) * SIGNATURE_TOKENS)
    return buckets.select(
        "path", "hub", (similarity >= _DENSE_FRACTION * search.threshold).alias("dense")
    )


def _brute_force_links(members: DataFrame, search: PathSearch) -> DataFrame:
    """Compare signatures within each small bucket and link each set to the first in its connected component."""
    min_matches = search.least_equal_tokens()

    def find_links(batches: Batches) -> Batches:
        for batch in _align_batches_to_buckets(batches):
            paths = batch["path"].to_numpy()
            tokens = unpack_rows(batch["signature"], np.uint16)
            rows = roots = np.arange(len(batch))
            # Vectorize across buckets: compare each row with the one `offset` rows ahead, if they share a bucket.
            for offset in range(1, search.bucket_size):
                rows = rows[rows + offset < len(batch)]
                rows = rows[paths[rows] == paths[rows + offset]]
                if not len(rows):
                    break
                unlinked = rows[roots[rows] != roots[rows + offset]]
                matched = unlinked[
                    (tokens[unlinked] == tokens[unlinked + offset]).sum(axis=1)
                    >= min_matches
                ]
                roots = union_roots(roots, matched, matched + offset)
            links = pa.record_batch(
                {"doc_id": batch["doc_id"], "other": batch["doc_id"].take(roots)}
            )
            yield links.filter(roots != np.arange(len(batch)))

    sorted_df = (
        members.select("path", "doc_id", "signature")
        .repartition("path")
        .sortWithinPartitions("path", "doc_id")
    )
    return map_batches(sorted_df, find_links, "doc_id LONG, other LONG")


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Rebatch rows so that no bucket spans multiple batches. The input must be sorted by path."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = run_starts(batch["path"].to_numpy())[-1]
        pending = [batch.slice(last_bucket_start)]
        if last_bucket_start:
            yield batch.slice(0, last_bucket_start)
    yield from pending
