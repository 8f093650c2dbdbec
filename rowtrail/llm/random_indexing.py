"""Learn word vectors by random indexing and mean-pool them into document features.

Based on Sahlgren, "An introduction to random indexing", 2005. Each word has a sparse *index vector* with a few +/-1
entries derived from its hash. A word's vector sums its neighbours' index vectors over the whole corpus, so words that
occur in similar contexts get similar vectors. Partial sums can be merged across tasks, and no vocabulary is needed.

Rare words have little context to learn from, so each word's vector has a second part: the sum of the index vectors
of its shape features (first-byte class, last-byte class and length class).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtrail.llm.arrays import (
    flatten_to_bytes,
    hash_spans,
    is_whitespace,
    mix64,
    offsets_to_segment_ids,
    run_starts,
    find_spans,
    chunk_text_batches,
)
from rowtrail.llm.tasks import Batches, aggregate_arrays

_SHAPE_DIMENSIONS = 32
# Features appended to the mean context vector: mean shape vector, mean adjacent-word similarity and log word count.
NUM_EXTRA_FEATURES = _SHAPE_DIMENSIONS + 2

# Each non-zero entry of an index vector takes its position and sign from a different bit range of the hash.
_SIGN_SHIFTS = (32, 48)
# A word's first byte, last byte and length each map to one of five classes. Bytes in no group use the fifth class.
_BYTE_GROUPS = (ascii_uppercase, digits, ".,;:'\"()-", punctuation)
_CLASS_OF_BYTE = np.array(
    [
        [*(chr(byte) in group for group in _BYTE_GROUPS), True].index(True)
        for byte in range(256)
    ]
)
_LENGTH_CLASSES = np.array([0, 0, 1, 1, 2, 2, 3, 3, 3, 3, 4])
_NUM_CLASSES = 5
_NUM_SHAPE_FEATURES = 3 * _NUM_CLASSES
_WORDS_PER_BATCH = 4096


def learn_word_vectors(
    docs: DataFrame, dimensions: int = 64, n_slots: int = 1 << 16
) -> np.ndarray:
    """Learn an L2-normalized context vector for each of ``n_slots`` hash slots, using every word of every ``text``.

    The first half of a vector sums the immediately preceding words and the second half the immediately following ones.
    Words that hash to the same slot share a vector, which is dominated by the most frequent of them.
    """
    half_dim = dimensions // 2

    def accumulate_contexts(sums: np.ndarray, batches: Batches) -> None:
        for chunk in chunk_text_batches(batches):
            word_hashes, _, offsets = _extract_word_features(chunk["text"])
            slot_offsets = _hash_to_slots(word_hashes, n_slots) * dimensions
            is_same_text = np.diff(offsets_to_segment_ids(offsets)) == 0
            for indices, signs in _index_vectors(word_hashes, half_dim):
                np.add.at(
                    sums, slot_offsets[1:] + indices[:-1], signs[:-1] * is_same_text
                )
                np.add.at(
                    sums,
                    slot_offsets[:-1] + half_dim + indices[1:],
                    signs[1:] * is_same_text,
                )

    sums = (
        aggregate_arrays(
            docs.select("text"), accumulate_contexts, n_slots * dimensions, np.int64
        )
        .reshape(n_slots, -1)
        .astype(np.float32)
    )
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row per text: its mean context vector, then the extra features. Texts with no words get zeros."""
    word_hashes, shape_ids, offsets = _extract_word_features(texts)
    slots = _hash_to_slots(word_hashes, len(vectors))
    row_ids = offsets_to_segment_ids(offsets)
    n_words = np.diff(offsets)
    context_sums = np.zeros((len(texts), vectors.shape[1]))
    similarities = np.zeros(len(word_hashes))
    for start in range(0, len(word_hashes), _WORDS_PER_BATCH):
        batch_slice = slice(start, start + _WORDS_PER_BATCH)
        batch_vectors = vectors.take(slots[start : batch_slice.stop + 1], axis=0)
        similarities[start : start + len(batch_vectors) - 1] = np.einsum(
            "ij,ij->i", batch_vectors[:-1], batch_vectors[1:]
        )
        row_starts = run_starts(row_ids[batch_slice])
        context_sums[row_ids[batch_slice][row_starts]] += np.add.reduceat(
            batch_vectors[:_WORDS_PER_BATCH], row_starts, dtype=np.float64
        )
    similarities[offsets[1:][n_words > 0] - 1] = 0

    shape_counts = np.bincount(
        (row_ids * _NUM_SHAPE_FEATURES + shape_ids).ravel(),
        minlength=_NUM_SHAPE_FEATURES * len(texts),
    )
    shape_sums = (
        shape_counts.reshape(-1, _NUM_SHAPE_FEATURES) @ _shape_feature_vectors()
    )
    means = (
        np.column_stack([context_sums, shape_sums]) / np.maximum(n_words, 1)[:, None]
    )
    mean_similarity = np.bincount(row_ids, similarities, len(texts)) / np.maximum(
        n_words - 1, 1
    )
    return np.column_stack([means, mean_similarity, np.log1p(n_words)]).astype(
        np.float32
    )


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the three shape feature ids per word, and the offsets delimiting each text's words."""
    data, offsets = flatten_to_bytes(texts)
    starts, lengths = find_spans(is_whitespace(data))
    first_class = _CLASS_OF_BYTE[data[starts]]
    last_class = _CLASS_OF_BYTE[data[starts + lengths - 1]]
    shape_ids = np.stack(
        [
            first_class,
            _NUM_CLASSES + last_class,
            2 * _NUM_CLASSES + _LENGTH_CLASSES.take(lengths, mode="clip"),
        ]
    )
    return (
        hash_spans(data, starts, lengths),
        shape_ids,
        np.searchsorted(starts, offsets),
    )


def _index_vectors(
    hashes: np.ndarray, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and signs of the non-zero entries in each hash's index vector."""
    for shift in _SIGN_SHIFTS:
        bits = (hashes >> shift).astype(np.uint16)
        yield (bits >> 1) % dimensions, 2 * (bits & 1).astype(np.int64) - 1


@cache
def _shape_feature_vectors() -> np.ndarray:
    vectors = np.zeros((_NUM_SHAPE_FEATURES, _SHAPE_DIMENSIONS))
    shape_ids = np.arange(_NUM_SHAPE_FEATURES, dtype=np.uint64)
    for indices, signs in _index_vectors(mix64(shape_ids + 1), _SHAPE_DIMENSIONS):
        vectors[shape_ids, indices] = signs
    return vectors


def _hash_to_slots(word_hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (word_hashes.astype(np.uint32) % n_slots).astype(np.intp)
