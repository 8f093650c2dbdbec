"""Task-local helpers for word shingling, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtrail.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    hash_patterns,
    concat_ranges,
    run_starts,
    hash_words,
)

SIGNATURE_TOKENS = 128
_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_INCIDENCE_CELLS = 1 << 22


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` lowercased words and return the hashes with per-text offsets.

    A shorter or empty text is padded to produce a single shingle.
    """
    word_hashes, word_offsets = hash_words(pc.utf8_lower(texts))
    n_words = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    n_shingles = np.diff(padded_offsets) - (width - 1)
    return mix64(
        hash_patterns(padded, range(width))[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ]
    ), lengths_to_offsets(n_shingles)


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature over ``SIGNATURE_TOKENS`` permutations, keeping 16 bits of each minimum.

    Two signatures match at a given position with a probability of at least the sets' Jaccard similarity.
    """
    hashes = shingles.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, offsets[:-1])
        for multiplier in _MULTIPLIERS
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint16)


def jaccard_matrix(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the sets indexed by ``left`` and ``right``."""
    n_sets = len(offsets) - 1
    shingle_ids, set_ids = _memberships(shingles, offsets)
    set_sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(shingle_ids) > 1
    set_ids = set_ids[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(left), len(right)))
    block_width = max(1, _INCIDENCE_CELLS // n_sets)
    for block_start in range(0, is_shared.sum(), block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        incidence = np.zeros((n_sets, columns[block][-1] - block_start + 1), np.float32)
        incidence[set_ids[block], columns[block] - block_start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    similarity = intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
    return np.where(left[:, None] == right, 1.0, similarity)


def similarity_lower_bounds(
    shingles: np.ndarray, offsets: np.ndarray, is_voter: np.ndarray
) -> np.ndarray:
    """Compute a bound per set such that the Jaccard similarity of any two sets is at least their smaller bound.

    The consensus set is the ``c`` shingles found in a majority of the sets flagged by ``is_voter``. A set with ``m``
    of them missing and ``e`` extra shingles has the bound ``(c - 2m) / (c + 2e)``. Two sets have an intersection of
    at least ``c - m - m'`` and a union of at most ``c + e + e'`` shingles, and that ratio lies between their bounds.
    """
    shingle_ids, set_ids = _memberships(shingles, offsets)
    in_consensus = 2 * np.bincount(shingle_ids, is_voter[set_ids]) > is_voter.sum()
    n_consensus = in_consensus.sum()
    n_missing = n_consensus - np.bincount(set_ids, in_consensus[shingle_ids])
    n_extra = np.bincount(set_ids, ~in_consensus[shingle_ids])
    return (n_consensus - 2 * n_missing) / (n_consensus + 2 * n_extra)


def split_exclusive_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles grouped into segments, the segment offsets, and the size of each set.

    Each set gets one segment with the shingles exclusive to it. A final segment holds all shared shingles.
    """
    n_sets = len(offsets) - 1
    sorted_shingles = np.sort(shingles)
    shingle_ids, set_ids = _memberships(shingles, offsets)
    segment_ids = np.where(
        np.bincount(shingle_ids) == 1, set_ids[run_starts(shingle_ids)], n_sets
    )
    grouped_shingles = sorted_shingles[run_starts(sorted_shingles)][
        np.argsort(segment_ids, kind="stable")
    ]
    return (
        grouped_shingles,
        lengths_to_offsets(np.bincount(segment_ids, minlength=n_sets + 1)),
        np.bincount(set_ids),
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return the updated roots (the smallest element of each component)."""
    roots, left, right = roots.copy(), roots[left], roots[right]
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def _memberships(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, set id) pairs in ascending order, as two parallel arrays."""
    n_sets = len(offsets) - 1
    pair_keys = np.sort(
        np.unique(shingles, return_inverse=True)[1] * n_sets
        + offsets_to_segment_ids(offsets)
    )
    return np.divmod(pair_keys[run_starts(pair_keys)], n_sets)
