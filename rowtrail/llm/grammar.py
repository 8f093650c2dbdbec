"""Re-Pair grammar compression of one shard of token ids.

Based on Larsson and Moffat, "Off-line dictionary-based compression", 2000. Their algorithm replaces one pair at a time.
Here a pass replaces many of the most frequent pairs at once, preferring the more frequent pair where two overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtrail.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_starts

# Storing a rule (its two symbols and its length) costs as much as four symbols.
_MIN_PAIR_COUNT = 4
_PAIRS_PER_PASS = 8192
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """Maps terminal symbol ``s`` to id ``terminals[s]``, and a nonterminal to pair ``rules[s - len(terminals)]``."""

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of ids that each symbol expands to."""
        return np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand ``symbols`` into token ids. Each distinct symbol is expanded once and then copied."""
        lengths = self.lengths
        is_used = np.bincount(symbols, minlength=len(lengths)) > 0
        starts = lengths_to_offsets(lengths * is_used)
        ids = np.empty(starts[-1], np.uint32)
        pending = np.flatnonzero(is_used)
        positions = starts[:-1][is_used]
        while len(pending):
            is_terminal = pending < len(self.terminals)
            ids[positions[is_terminal]] = self.terminals[pending[is_terminal]]
            left, right = (
                self.rules[pending[~is_terminal] - len(self.terminals)]
                .astype(np.int64)
                .T
            )
            positions = positions[~is_terminal]
            pending = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[concat_ranges(starts[symbols], lengths[symbols])]


def re_pair(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress ``ids`` into a grammar and the symbol sequence that expands back to them.

    Symbols are 16-bit unless the distinct ids leave too few values for rules. Passes continue until the symbol space
    is exhausted or a pass shortens the sequence by less than ``_MIN_GAIN``.
    """
    encoded = pc.dictionary_encode(pa.array(ids, pa.uint32()))
    terminals = encoded.dictionary.to_numpy()
    symbol_type = (
        np.uint16 if len(terminals) + _PAIRS_PER_PASS <= 1 << 16 else np.uint32
    )
    symbols = encoded.indices.to_numpy().astype(symbol_type)
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(terminals), np.uint32)

    while len(symbols) > _MIN_PAIR_COUNT and (
        num_free_symbols := np.iinfo(symbol_type).max + 1 - len(lengths)
    ):
        prev_length = len(symbols)
        new_rules, symbols = _replace_pairs(
            symbols, len(lengths), min(num_free_symbols, _PAIRS_PER_PASS)
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
        if len(symbols) > (1 - _MIN_GAIN) * prev_length:
            break
    return Grammar(terminals, rules, lengths[len(terminals) :]), symbols


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the new rules and the sequence with their pairs replaced."""
    pairs = np.ndarray(
        len(symbols) - 1, f"u{2 * symbols.itemsize}", symbols, strides=symbols.strides
    ).copy()
    sorted_pairs = np.sort(pairs)
    first_indices = run_starts(sorted_pairs)
    counts = np.diff(first_indices, append=len(sorted_pairs))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    candidates = sorted_pairs[first_indices[frequent]]
    # Break ties by hash. With a regular ordering, each pair in a repeated passage could rank below the previous one.
    top_pairs = candidates[
        np.lexsort([mix64(candidates.astype(np.uint64)), -counts[frequent]])[:max_pairs]
    ]

    rank = pc.index_in(pairs, pa.array(top_pairs)).fill_null(len(top_pairs)).to_numpy()
    is_selected = rank < len(top_pairs)
    is_selected[1:] &= rank[1:] <= rank[:-1]
    is_selected[:-1] &= rank[:-1] <= rank[1:]
    positions = np.flatnonzero(is_selected)
    # Adjacent pairs tie only within a run of one symbol, where every second pair is replaced.
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    positions = positions[(positions - run_start) & 1 == 0]

    meets_min_count = (
        np.bincount(rank[positions], minlength=len(top_pairs)) >= _MIN_PAIR_COUNT
    )
    positions = positions[meets_min_count[rank[positions]]]
    replaced = symbols.copy()
    replaced[positions] = (next_symbol - 1 + np.cumsum(meets_min_count))[
        rank[positions]
    ]
    return top_pairs[meets_min_count].view(symbols.dtype).reshape(-1, 2), np.delete(
        replaced, positions + 1
    )
