"""Executor-side helpers for processing Arrow text batches as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROW_BYTES = 64


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty chunks of roughly ``chunk_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        chunk_starts = run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_to_bytes(
    texts: pa.Array, suffix: bytes = b" "
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each text and return a flat byte array with offsets. Nulls are treated as empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    joined = pc.binary_join_element_wise(
        raw, pa.scalar(suffix, raw.type), pa.scalar(b"", raw.type)
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark transfers much faster than an array."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(packed: pa.Array, dtype: type) -> np.ndarray:
    """Unpack the output of ``pack_rows`` into a matrix. Requires at least one row."""
    return flatten_to_bytes(packed, b"")[0].view(dtype).reshape(len(packed), -1)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return 64-bit word hashes with per-text offsets into them."""
    data, offsets = flatten_to_bytes(texts)
    return hash_delimited_words(data, offsets, is_whitespace(data))


def hash_delimited_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash words like ``hash_words``, using a custom separator mask. Each text must end with a separator."""
    starts, lengths = find_spans(separators)
    return hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def find_spans(separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the spans between separators. The last element must be a separator."""
    boundaries = np.flatnonzero(np.diff(separators, prepend=True))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in eight-byte blocks."""
    windows = eight_byte_windows(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_block_counts)
    offsets = 8 * concat_ranges(np.ones_like(extra_block_counts), extra_block_counts)
    blocks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(blocks) + offsets.view(np.uint64)))
    return mix64(hashes)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_patterns(hashes: np.ndarray, positions: Iterable[int]) -> np.ndarray:
    """Hash the elements at the given relative ``positions`` (ascending) in every full sliding window."""
    positions = list(positions)
    combined = np.zeros(max(0, len(hashes) - positions[-1]), np.uint64)
    for position in positions:
        combined += hashes[position : position + len(combined)]
        combined *= 0x9E3779B97F4A7C15 + 2 * position
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment boundaries in ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)
