"""Resolve most pairs in a large group of similar texts without pairwise comparison.

A few randomly sampled members (voters) define the group's *centre*: the shingles that most of them contain. By the
triangle inequality, the distance between two sets is at most the sum of their distances to the centre, so all sets
close enough to it are pairwise linked. They form the group's *core*. This holds for any centre: a poor one shrinks
the core but never produces a false link.

Pages generated from one template are also similar, but rarely linked. If ``p`` of a set's ``n`` shingles are
*exclusive* (found in no other member), its similarity to any other set is at most ``(n - p) / n``. The similarity of
two sets is also bounded by the greater of their ``(n - p) / (n + p)``. Sets for which that bound is below the
threshold form the *fringe*, within which no pair is linked.

Sets that are in neither zone are *undecided*.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from rowtrail.llm.groups import salted_join
from rowtrail.llm.shingles import (
    split_exclusive_shingles,
    hash_shingles,
    similarity_lower_bounds,
)
from rowtrail.llm.tasks import map_groups

ZONES = CORE, FRINGE, UNDECIDED = range(3)

_NUM_VOTERS = 9
_PROFILE_SCHEMA = (
    "neighbourhood LONG, doc_id LONG, floor DOUBLE, size LONG, held ARRAY<LONG>"
)


def profile_members(members: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each member's similarity lower bound (``floor``), ``size`` and exclusive shingles (``held``).

    Exclusivity is per block. Each block also emits one row with a null id that holds its remaining shingles.

    ``members`` has ``neighbourhood``, ``doc_id``, ``text`` and a ``block`` that fits in a task, and should be cheap to
    rescan. The voters' texts are replicated to every block as rows with a null id, so all compute the same centre.
    """

    def profile_block(block: pa.RecordBatch) -> pa.Table:
        block, num_sets = (
            block.sort_by("doc_id"),
            len(block) - block["doc_id"].null_count,
        )
        shingles, offsets = hash_shingles(block["text"], shingle_words)
        lower_bounds = similarity_lower_bounds(
            shingles, offsets, is_voter=np.arange(len(block)) >= num_sets
        )
        values, value_offsets, sizes = split_exclusive_shingles(
            shingles[: offsets[num_sets]], offsets[: num_sets + 1]
        )
        return pa.table(
            {
                "neighbourhood": block["neighbourhood"][: num_sets + 1],
                "doc_id": block["doc_id"][: num_sets + 1],
                "floor": lower_bounds[: num_sets + 1],
                "size": np.append(sizes, 0),
                "held": pa.ListArray.from_arrays(
                    pa.array(value_offsets, pa.int32()), values.view(np.int64)
                ),
            }
        )

    block_key = ["neighbourhood", "block"]
    samples = [
        min_by("text", xxhash64("doc_id", lit(seed))) for seed in range(_NUM_VOTERS)
    ]
    voters = members.groupBy("neighbourhood").agg(array(*samples).alias("texts"))
    voters = salted_join(
        members.select(*block_key).distinct(), voters, "neighbourhood", "block"
    )
    voters = voters.select(*block_key, explode("texts").alias("text"))
    blocks = members.select(*block_key, "doc_id", "text").unionByName(
        voters, allowMissingColumns=True
    )
    return map_groups(blocks, block_key, profile_block, _PROFILE_SCHEMA)


def assign_member_zones(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return the ``doc_id`` and ``zone`` of each member that could have a link. ``profiles`` is read twice."""
    shingles = profiles.select(
        "neighbourhood", "doc_id", explode("held").alias("shingle")
    )
    aggregations = count("*").alias("blocks"), F.min("doc_id").alias("doc_id")
    shingles = shingles.groupBy("neighbourhood", "shingle").agg(*aggregations)
    exclusive_counts = shingles.filter(col("blocks") == 1).groupBy("doc_id").count()
    stats = profiles.filter(col("doc_id").isNotNull()).join(
        exclusive_counts, "doc_id", "left"
    )

    size = col("size")
    exclusive = coalesce("count", lit(0))
    zone = when(col("floor") >= threshold, CORE).when(
        (size - exclusive) / (size + exclusive) < threshold, FRINGE
    )
    return stats.filter((size - exclusive) / size >= threshold).select(
        "doc_id", zone.otherwise(UNDECIDED).alias("zone")
    )
