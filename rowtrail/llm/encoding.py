"""Turning texts into token ids with a ``tokenizers`` model, inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowtrail.llm.arrays import flatten_to_bytes, hash_spans, lengths_to_offsets
from rowtrail.llm.text import WHITESPACE

_CACHE_BYTES = 96 << 20
_WORDS_PER_CALL = 200
_SEPARATOR = "~"


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode`` without special tokens added.

    A tokenizer that drops white space encodes each word on its own. For such a tokenizer every distinct word is
    encoded once and its ids are reused, which is several times faster. Any other gets the whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache = _WordCache()
        self._divider = self._ids(_SEPARATOR)
        probe = ["It's", "12.5", "Über", "-", "words,", "x"]
        spaced = "".join(
            2 * space + word for space, word in zip(WHITESPACE, probe, strict=True)
        )
        by_word = np.concatenate([self._ids(word) for word in ["", *probe]])
        self._drops_white_space = len(self._divider) == 1 and np.array_equal(
            self._ids(spaced), by_word
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets that bound each text's ids. Null is empty."""
        texts = texts.fill_null("")
        if not self._drops_white_space:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        words = pc.ascii_split_whitespace(texts)
        distinct = pc.dictionary_encode(words.flatten())
        data, offsets = flatten_to_bytes(
            self._word_ids(distinct.dictionary.cast(pa.binary())).take(
                distinct.indices
            ),
            b"",
        )
        return data.view(np.uint32), offsets[words.offsets.to_numpy()] // 4

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word."""
        known = self._cache.find(words)
        new_words = words.filter(known.is_null())
        texts = (
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        )
        encoded = [
            ids
            for some in batched(texts, _WORDS_PER_CALL)
            for ids in self._ids_of_each(some)
        ]
        new_ids = pa.array(encoded, pa.binary())
        self._cache.add(new_words, new_ids)
        return pc.replace_with_mask(known, known.is_null(), new_ids)

    def _ids_of_each(self, words: Sequence[str]) -> list[bytes]:
        """Encode many words in one call with a divider between them, unless one of them holds the divider's id."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        dividers = np.flatnonzero(ids == self._divider[0]).tolist()
        if len(dividers) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        return [
            packed[4 * before + 4 : 4 * after]
            for before, after in pairwise([-1, *dividers, len(ids)])
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )


class _WordCache:
    """Words and their packed ids in Arrow arrays, which take a fraction of the memory of a dictionary.

    Frequent words turn up early, so a full cache just stays as it is.
    """

    def __init__(self) -> None:
        self._entries = pa.record_batch({"word": [b""], "ids": [b""]})
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def find(self, words: pa.Array) -> pa.Array:
        """The ids of each word; null if it is not known."""
        hashes, order = _sorted_hashes(words)
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        found = self._entries.take(rows)
        return pc.if_else(pc.equal(found["word"], words), found["ids"], None)

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        if (
            self._entries.nbytes + self._hashes.nbytes + self._rows.nbytes
            < _CACHE_BYTES
        ):
            hashes, order = _sorted_hashes(words)
            places = np.searchsorted(self._hashes, hashes)
            self._hashes = np.insert(self._hashes, places, hashes)
            self._rows = np.insert(self._rows, places, len(self._entries) + order)
            self._entries = pa.concat_batches(
                [self._entries, pa.record_batch({"word": words, "ids": ids})]
            )


def _sorted_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes in ascending order, and the word that each belongs to."""
    data, offsets = flatten_to_bytes(words)
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
    order = np.argsort(hashes)
    return hashes[order], order


@lru_cache(maxsize=1)
def get_shared_encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker, so that its words carry over from task to task."""
    return TextEncoder(definition)
