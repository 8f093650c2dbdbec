"""Benchmark contamination detection for training documents, tolerant of a few word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. A family of masks is
*lossless* if at least one mask matches in every window with the allowed substitutions (Kucherov et al.,
"Multiseed lossless filtration", 2005). Joining on seeds and verifying each hit's context is then an exact search.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from rowtrail.llm.arrays import (
    flatten_to_bytes,
    hash_delimited_words,
    mix64,
    pack_rows,
    hash_patterns,
    chunk_text_batches,
    unpack_rows,
)
from rowtrail.llm.groups import salted_join
from rowtrail.llm.tasks import Batches, aggregate_arrays, map_batches
from rowtrail.sources.scratch import materialize, temporary_copy

_IS_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
_WIDE_SEPARATOR = r"[^\pL\pM\pN\x00-\x7F]"
_FILTER_PROBES = 3
# The Bloom filter uses about 64 bits per benchmark seed, clamped to between 1 MB and 32 MB.
_FILTER_BITS = range(23, 29)


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks for matching ``window`` aligned words with at most ``substitutions`` mismatches."""

    masks: tuple[str, ...] = (
        "11111111",
        "1101110111",
        "11011011011",
        "11110001111",
        "110101101011",
    )
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(
            mask.strip("0") != mask or len(mask) > self.window for mask in self.masks
        ):
            raise ValueError("a mask starts and ends with 1 and fits in the window")
        if all("0" in mask for mask in self.masks):
            raise ValueError("one mask must have no gaps, to find short items")
        placements = [
            {pos + shift for pos in pattern}
            for pattern in self.positions
            for shift in range(self.window - pattern[-1])
        ]
        for swapped in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(swapped) for seed in placements):
                raise ValueError(
                    f"every mask misses a window with substitutions at {swapped}"
                )

    @property
    def positions(self) -> list[list[int]]:
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def shortest_item(self) -> int:
        return min(len(mask) for mask in self.masks if "0" not in mask)

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Find the spans where documents (``doc_id``, ``text``) overlap benchmark items (``item_id``, ``text``).

    Words are case-insensitive runs of letters and digits. By default an overlap requires 11 matching words in 13
    aligned positions; positions outside either text count as mismatches. Shorter items must match in full, and items
    under 8 words are ignored as too short to indicate contamination. Returns ``doc_id``, ``item_id`` and the merged
    spans [``first_word``, ``end_word``) as zero-based word positions in the document.

    Document seeds are prefiltered during the scan by a size-capped Bloom filter; the join itself supports a
    benchmark of any size.
    """
    family = family or SeedFamily()
    items = _extract_seeds(
        benchmark.select(col("item_id").cast("long").alias("id"), "text"), family
    )
    min_matches = least("n_words", lit(family.window - family.substitutions)).alias(
        "needed"
    )
    items = items.filter(col("n_words") >= family.shortest_item)
    items = items.select(
        "seed",
        col("id").alias("item_id"),
        col("context").alias("item_context"),
        min_matches,
    )

    with temporary_copy(items.distinct(), "item-seeds") as item_seeds:
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds.select("seed"))
        )
        texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
        doc_seeds = _extract_seeds(
            texts, family, lambda seeds: _probe_bloom_filter(bloom.value, seeds)
        )
        with temporary_copy(doc_seeds.drop("n_words"), "doc-seeds") as doc_seeds:
            hits = salted_join(doc_seeds, item_seeds, "seed", "id")
            overlaps = materialize(
                _merge_spans(_verify_hits(hits, family), ["doc_id", "item_id"]),
                "overlaps",
            )
    bloom.destroy()
    return overlaps


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count, lowest item id and overlap word count.

    See ``find_overlaps`` for the matching rules. Null and empty texts on either side never match, and long texts are
    not truncated. Rows with the same id, including null, get the same result; items with the same id count as one.
    An empty benchmark flags nothing, empty input gives empty output, and other columns are ignored.
    """
    overlaps = find_overlaps(docs, benchmark, family)
    item_stats = overlaps.select("doc_id", "item_id").distinct().groupBy("doc_id")
    item_stats = item_stats.agg(
        count("*").alias("n_items"), F.min("item_id").alias("first_item_id")
    )
    coverage = _merge_spans(overlaps, ["doc_id"]).groupBy("doc_id")
    coverage = coverage.agg(
        F.sum(col("end_word") - col("first_word")).alias("n_overlap_words")
    )

    result = docs.select(col("doc_id").cast("long"))
    for stats in (item_stats, coverage):
        stats = stats.withColumnRenamed("doc_id", "found_id")
        result = result.join(
            stats, col("doc_id").eqNullSafe(col("found_id")), "left"
        ).drop("found_id")
    result = result.fillna(0, ["n_items", "n_overlap_words"]).withColumn(
        "contaminated", col("n_items") > 0
    )
    return result.select(
        "doc_id", "contaminated", "n_items", "first_item_id", "n_overlap_words"
    )


def _extract_seeds(
    texts: DataFrame,
    family: SeedFamily,
    prefilter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract seeds and hashed context words from (``id``, ``text``). ``prefilter`` returns the positions to keep."""
    context_offsets = np.arange(-family.reach, family.window)

    def extract_partition(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(chunk["text"]), _WIDE_SEPARATOR, " "
            )
            data, byte_offsets = flatten_to_bytes(normalized)
            word_hashes, offsets = hash_delimited_words(
                data, byte_offsets, _IS_SEPARATOR.take(data)
            )
            for pattern in family.positions:
                seeds = hash_patterns(word_hashes, pattern)
                positions = (
                    np.arange(len(seeds)) if prefilter is None else prefilter(seeds)
                )
                row_ids = np.searchsorted(offsets, positions, "right") - 1
                in_bounds = positions + pattern[-1] < offsets[row_ids + 1]
                positions = positions[in_bounds]
                row_ids = row_ids[in_bounds]
                context_indices = positions[:, None] + context_offsets
                in_text = (context_indices >= offsets[row_ids, None]) & (
                    context_indices < offsets[row_ids + 1, None]
                )
                context = (
                    word_hashes.take(context_indices, mode="clip").astype(np.uint32) | 1
                ) * in_text
                yield pa.record_batch(
                    {
                        "id": chunk["id"].take(row_ids),
                        "n_words": np.diff(offsets)[row_ids],
                        "word": positions - offsets[row_ids],
                        "seed": seeds[positions].view(np.int64),
                        "context": pack_rows(context),
                    }
                )

    return map_batches(
        texts,
        extract_partition,
        "id LONG, n_words LONG, word LONG, seed LONG, context BINARY",
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    def insert_seeds(bloom: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            hashes = batch["seed"].to_numpy().view(np.uint64)
            for _ in range(_FILTER_PROBES):
                np.bitwise_or.at(bloom, *_bloom_bit_positions(bloom, hashes))
                hashes = mix64(hashes)

    log2_bits = np.clip(
        (64 * seeds.count()).bit_length(), _FILTER_BITS[0], _FILTER_BITS[-1]
    )
    return aggregate_arrays(
        seeds, insert_seeds, 1 << int(log2_bits) - 3, np.uint8, np.bitwise_or
    )


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    indices = np.arange(len(hashes))
    for _ in range(_FILTER_PROBES):
        byte_indices, bit_masks = _bloom_bit_positions(bloom, hashes)
        passed = np.flatnonzero(bloom.take(byte_indices) & bit_masks != 0)
        indices = indices[passed]
        hashes = mix64(hashes[passed])
    return indices


def _bloom_bit_positions(
    bloom: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 32).view(np.int64) & len(bloom) - 1, 1 << (hashes >> 61).astype(
        np.uint8
    )


def _verify_hits(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Keep hits inside a window with enough matching words, and return the span of the matches in those windows."""
    positions = np.arange(family.reach + family.window)
    starts = np.arange(family.reach + 1)[:, None]
    window_masks = (
        (positions >= starts) & (positions < starts + family.window)
    ).astype(np.float32)

    def verify_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            doc_context, item_context = (
                unpack_rows(batch[name], np.uint32)
                for name in ("context", "item_context")
            )
            word_matches = (doc_context == item_context) & (doc_context != 0)
            window_matches = (
                word_matches @ window_masks.T >= batch["needed"].to_numpy()[:, None]
            )
            word_matches &= window_matches @ window_masks > 0
            context_start = batch["word"].to_numpy() - family.reach
            spans = {
                "doc_id": batch["id"],
                "item_id": batch["item_id"],
                "first_word": context_start + word_matches.argmax(axis=1),
                "end_word": context_start
                + len(positions)
                - word_matches[:, ::-1].argmax(axis=1),
            }
            yield pa.record_batch(spans).filter(window_matches.any(axis=1))

    return map_batches(
        hits,
        verify_partition,
        "doc_id LONG, item_id LONG, first_word LONG, end_word LONG",
    )


def _merge_spans(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Each key has at most a few distinct spans per word."""
    window = Window.partitionBy(*key_cols).orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        spans.select(*key_cols, "first_word", "end_word")
        .distinct()
        .withColumn("apart", col("first_word") > prev_max_end)
    )
    with_span_ids = flagged.withColumn("span", count_if("apart").over(window))
    bounds = F.min("first_word").alias("first_word"), F.max("end_word").alias(
        "end_word"
    )
    return with_span_ids.groupBy(*key_cols, "span").agg(*bounds).drop("span")
