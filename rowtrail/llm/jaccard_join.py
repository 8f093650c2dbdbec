"""Near-duplicate clustering using a self-join on the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. The Chosen Path search then groups candidate sets into
*neighbourhoods*, which are verified exactly against their texts. Each task counts the links it finds and emits only a
spanning forest of them, so no stage has a row per pair. In a large neighbourhood, link counts within the core follow
from the core's size, and there are no links within the fringe (see ``cores``). Only the remaining pairs are compared.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rowtrail.llm.arrays import pack_rows, chunk_text_batches
from rowtrail.llm.chosen_path import PathSearch, find_candidate_links
from rowtrail.llm.cores import (
    CORE,
    UNDECIDED,
    ZONES,
    assign_member_zones,
    profile_members,
)
from rowtrail.llm.groups import salted_join, with_group_totals
from rowtrail.llm.shingles import (
    jaccard_matrix,
    union_roots,
    hash_shingles,
    minhash_signatures,
)
from rowtrail.llm.tasks import Batches, map_batches, map_groups
from rowtrail.operators.components import connected_components
from rowtrail.sources.scratch import materialize, temporary_copy

# Verification blocks are sized for this many shingles per set.
_BLOCK_SHINGLES_PER_SET = 1000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    search: PathSearch | None = None,
    block_sets: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return one row per ``doc_id`` with its ``class_id`` and ``n_links``.

    Two documents are linked if their sets of lower-cased ``shingle_words``-word shingles have a Jaccard similarity of
    at least the search's threshold. ``n_links`` counts the other documents linked to this one, including exact
    duplicates, and ``class_id`` is the minimum id in its connected component. There are no false positives, and
    ``search`` controls the false negative rate. A large neighbourhood is verified across many tasks in blocks of about
    ``block_sets``, which affects only performance.

    A text shorter than a shingle is linked only to its exact duplicates; null and empty texts are treated as equal.
    Long texts are not truncated. Rows with a null id are dropped, and rows that share an id are deduplicated
    deterministically. Empty input produces empty output, and other columns are ignored.
    """
    search = search or PathSearch()
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    texts = texts.filter(col("doc_id").isNotNull())
    duplicate_totals = {
        "original": (F.min("doc_id"), F.min),
        "copies": (count("*"), F.sum),
    }

    with temporary_copy(
        _compute_sketches(texts, shingle_words), "sketches"
    ) as sketches:
        metadata = sketches.groupBy("doc_id").agg(
            F.min(struct("text_hash", "digest", "shingles")).alias("text")
        )
        metadata = with_group_totals(
            metadata.select("doc_id", "text.*"), "digest", "doc_id", duplicate_totals
        )
        metadata = materialize(metadata.drop("digest"), "copies")
        canonical = metadata.filter(col("doc_id") == col("original")).drop("original")
        sets = sketches.join(
            canonical, ["doc_id", "text_hash"], "left_semi"
        ).dropDuplicates(["doc_id", "text_hash"])
        with temporary_copy(sets.select("doc_id", "signature"), "sets") as sets:
            links = find_candidate_links(sets, search)

    neighbours = _connected_components(links, "neighbourhood").join(canonical, "doc_id")
    assignments = _assign_blocks(neighbours, "neighbourhood", block_sets)
    # Candidates grow with the corpus, so they are never broadcast.
    with_text = (
        assignments.hint("merge")
        .join(texts, ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash"])
    )
    with temporary_copy(with_text.drop("text_hash"), "neighbours") as members:
        small = members.filter(col("blocks") == 1).withColumn("partner", col("block"))
        clusters = _check_exactly(
            small, shingle_words, search.threshold
        ).withColumnRenamed("root", "class_id")
        if not (large := members.filter(col("blocks") > 1)).isEmpty():
            clusters = clusters.unionByName(
                _cluster_large_neighbourhoods(
                    large, links, shingle_words, search.threshold, block_sets
                )
            )
        clusters = materialize(
            clusters.withColumnRenamed("doc_id", "original"), "classes"
        )

    return salted_join(metadata, clusters, "original", "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "original").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's shingle count, a 128-bit digest of its shingles, and its MinHash signature."""

    def sketch_batches(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            shingles, offsets = hash_shingles(chunk["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "signature": pack_rows(minhash_signatures(shingles, offsets)),
                }
            )

    return map_batches(
        texts,
        sketch_batches,
        "doc_id LONG, text_hash LONG, shingles LONG, digest BINARY, signature BINARY",
    )


def _connected_components(links: DataFrame, name: str) -> DataFrame:
    """Label each ``doc_id`` in ``links`` with the minimum id in its connected component."""
    nodes = links.select(explode(array(*links.columns)))
    return connected_components(nodes, links).select(
        col("node").alias("doc_id"), col("component").alias(name)
    )


def _assign_blocks(sets: DataFrame, group_key: str, block_sets: int) -> DataFrame:
    """Compute the number of ``blocks`` each group needs and assign each set a ``block`` by hash."""
    weight = greatest(lit(1), col("shingles") / _BLOCK_SHINGLES_PER_SET).cast("long")
    with_totals = with_group_totals(
        sets, group_key, "doc_id", {"room": (F.sum(weight), F.sum)}
    )
    with_block_count = with_totals.withColumn(
        "blocks", ceil(col("room") / block_sets)
    ).drop("room")
    return with_block_count.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))


def _cluster_large_neighbourhoods(
    members: DataFrame,
    links: DataFrame,
    shingle_words: int,
    threshold: float,
    block_sets: int,
) -> DataFrame:
    """Compute ``class_id`` and ``links`` for sets in multi-block neighbourhoods, merged across cores and tiles."""
    with (
        temporary_copy(profile_members(members, shingle_words), "profiles") as profiles,
        temporary_copy(
            members.drop("text").join(
                assign_member_zones(profiles, threshold), "doc_id"
            ),
            "zones",
        ) as zoned,
    ):
        assignments = materialize(_assign_blocks_by_zone(zoned, block_sets), "blocks")
    with_text = _with_candidate_blocks(assignments, links).join(
        members.select("doc_id", "text"), "doc_id"
    )
    tile_links = _check_exactly(
        with_text.withColumn("partner", explode("partners")), shingle_words, threshold
    )
    verified_links = materialize(
        tile_links.unionByName(_core_links(assignments)), "checked"
    )
    link_counts = verified_links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return _connected_components(
        verified_links.select("doc_id", "root"), "class_id"
    ).join(link_counts, "doc_id")


def _assign_blocks_by_zone(sets: DataFrame, block_sets: int) -> DataFrame:
    """Reassign blocks in large neighbourhoods so that each block contains a single ``zone``."""
    assignments = _assign_blocks(
        sets.withColumn("part", struct("neighbourhood", "zone")), "part", block_sets
    )
    block = (len(ZONES) * col("block") + col("zone")).alias("block")
    return assignments.select("neighbourhood", "zone", block, "doc_id", "copies")


def _core_links(assignments: DataFrame) -> DataFrame:
    """Derive the result of ``_check_exactly`` within each core without comparing texts."""
    totals = {"root": (F.min("doc_id"), F.min), "docs": (F.sum("copies"), F.sum)}
    cores = with_group_totals(
        assignments.filter(col("zone") == CORE), "neighbourhood", "doc_id", totals
    )
    return cores.select("doc_id", "root", (col("docs") - col("copies")).alias("links"))


def _with_candidate_blocks(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Return the sets that need comparison, with the blocks containing their candidates as ``partners``.

    A set's candidates are among the sets that the search linked to the same hub. A long chain of near-duplicates is
    therefore verified only along its links, however many blocks it spans. Core-core and fringe-fringe block pairs are
    skipped.
    """
    edges = links.select(
        explode(array("doc_id", "other")).alias("doc_id"), col("other").alias("hub")
    ).distinct()
    edges = edges.join(assignments.select("doc_id", "zone", "block"), "doc_id")
    zone_pairs = edges.withColumnRenamed("zone", "block_zone").withColumn(
        "zone", explode(lit(list(ZONES)))
    )
    zone_pairs = zone_pairs.filter(
        (col("zone") != col("block_zone")) | (col("zone") == UNDECIDED)
    )
    join_key = struct("hub", "zone").alias("side")
    candidate_blocks = zone_pairs.groupBy(join_key).agg(
        array_sort(collect_set("block")).alias("blocks")
    )
    by_doc = salted_join(
        edges.select("doc_id", join_key), candidate_blocks, "side", "doc_id"
    ).groupBy("doc_id")
    return assignments.join(
        by_doc.agg(array_distinct(flatten(collect_set("blocks"))).alias("partners")),
        "doc_id",
    )


def _check_exactly(sets: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Compare texts by exact Jaccard similarity within each *tile*, a (``block``, ``partner``) pair of blocks.

    Returns, per set and tile, the number of linked documents (``links``) and the minimum connected id (``root``).
    """

    def verify_tile(tile: pa.RecordBatch) -> pa.Table:
        tile = tile.sort_by("doc_id")
        blocks = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        low, high = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        similarity = jaccard_matrix(
            *hash_shingles(tile["text"], shingle_words), low, high
        )
        is_linked = (similarity >= threshold) & (low[:, None] != high)
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[low], link_counts[high] = (
            is_linked @ copies[high],
            copies[low] @ is_linked,
        )
        low_indices, high_indices = np.nonzero(is_linked)
        roots = tile["doc_id"].take(
            union_roots(np.arange(len(tile)), low[low_indices], high[high_indices])
        )
        return pa.table(
            {"doc_id": tile["doc_id"], "root": roots, "links": link_counts}
        ).filter(link_counts > 0)

    block_pair = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    tiles = sets.select(
        "neighbourhood", *block_pair, "block", "doc_id", "copies", "text"
    )
    return map_groups(
        tiles,
        ["neighbourhood", "low", "high"],
        verify_tile,
        "doc_id LONG, root LONG, links LONG",
    )
