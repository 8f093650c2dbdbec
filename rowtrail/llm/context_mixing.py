"""A PAQ-style bitwise language model: hashed-context predictors combined by a gated logistic mixer.

Based on Mahoney, "Adaptive weighing of context models for lossless data compression", 2005. Text is normalized to
lowercase words, each followed by a space, and terminated by a line feed. Each byte is eight binary decisions.

* One predictor per order looks up the counts of 0 and 1, given that many preceding bytes and the byte's earlier bits.
* A mixer takes a weighted sum of their log odds, gated by the bit position and the evidence in the longest contexts.
* An adaptive probability map then refines the mixed log odds, conditioned on the byte's earlier bits.

Each prediction depends only on a byte *n-gram*: the byte and its preceding context. Training therefore needs only the
corpus n-gram counts, and scoring evaluates each distinct n-gram once per batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from rowtrail.llm.arrays import (
    eight_byte_windows,
    flatten_to_bytes,
    is_whitespace,
    mix64,
)
from rowtrail.llm.tasks import Batches, aggregate_arrays, count_keys, map_groups
from rowtrail.sources.scratch import temporary_copy

_END_BYTE = ord("\n")
_PRIOR_COUNT = 0.2
# Log counts are quantized to 16-bit integers with this step size.
_LOG_STEP = np.float32(1 / 1000)
_EVIDENCE_LEVELS = 8
# The probability map has an interpolation knot at every integer log-odds value within this limit.
_LOG_ODDS_LIMIT = 12
_KNOTS = 2 * _LOG_ODDS_LIMIT + 2

_GRAMS_PER_STEP = 1024
_GRAMS_PER_LEARNER = 1 << 20
_MIN_STEPS = 200
_LEARNING_RATE = 0.05

# Lookup tables mapping each byte to its eight bits and the binary tree node for each bit.
_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1
_NODES = (np.arange(256, 512)[:, None]) >> np.arange(8, 0, -1)


@dataclass(frozen=True)
class Predictors:
    """Count table layout for predictors of orders 1 to ``order``: one hash table per order, stored contiguously."""

    order: int
    table_bits: int

    @property
    def table_sizes(self) -> list[int]:
        return [
            1 << min(self.table_bits, 15 + 2 * order)
            for order in range(1, self.order + 1)
        ]

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each byte of the normalized texts, and the start offset of each text."""
        data, offsets = flatten_to_bytes(pc.ascii_lower(texts), b"  ")
        is_space = is_whitespace(data)
        keep_mask = ~(is_space & np.roll(is_space, 1))
        stream = np.where(is_space, np.uint8(ord(" ")), data)
        keep_mask[offsets[1:] - 1], stream[offsets[1:] - 1] = True, _END_BYTE
        stream = stream[keep_mask]
        ends = np.flatnonzero(stream == _END_BYTE) + 1
        starts = np.concatenate([[0], ends[:-1]])

        padded = np.concatenate([np.zeros(self.order, np.uint8), stream])
        ngrams = (
            eight_byte_windows(padded)[: len(stream)] & (1 << 8 * self.order + 8) - 1
        )
        for pos in range(self.order):
            # Mask out context bytes that belong to the previous text.
            ngrams[(starts + pos)[starts + pos < ends]] &= ~np.uint64(
                (1 << 8 * (self.order - pos)) - 1
            )
        return ngrams, starts

    def decisions(
        self, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bits, tree nodes and count slots (one row per order) for each n-gram's eight decisions."""
        target_bytes = (ngrams >> 8 * self.order).astype(np.intp)
        nodes = _NODES[target_bytes]
        slots = []
        table_start = 0
        for order, size in enumerate(self.table_sizes, 1):
            context = (ngrams >> 8 * (self.order - order)) & (1 << 8 * order) - 1
            first_slot = table_start + (mix64(context + order) % (size - 256)).astype(
                np.intp
            )
            slots.append((first_slot[:, None] + nodes).ravel())
            table_start += size
        return _BITS[target_bytes].ravel(), nodes.ravel(), np.stack(slots)


@dataclass(frozen=True)
class ContextMixer:
    """A trained model. Its count tables are broadcast, so it is small enough to serialize with each task."""

    predictors: Predictors
    log_counts: Broadcast
    weights: np.ndarray
    refinements: np.ndarray

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's negative log-likelihood in bits and its normalized length in bytes."""
        ngrams, starts = self.predictors.grams(texts)
        codes, unique_ngrams = pd.factorize(ngrams)
        batches = np.array_split(
            unique_ngrams, math.ceil(len(unique_ngrams) / _GRAMS_PER_STEP)
        )
        costs = np.concatenate([self.costs(batch) for batch in batches])
        return np.add.reduceat(costs[codes], starts, dtype=np.float64), np.diff(
            starts, append=len(ngrams)
        )

    def learn(self, ngrams: np.ndarray, counts: np.ndarray) -> ContextMixer:
        """Return a copy of the model trained with online AdaGrad on the n-grams in pseudo-random order.

        Each n-gram's own occurrence is subtracted from the counts (leave-one-out), so that long contexts are
        weighted by how well they generalize to unseen text.
        """
        model = replace(
            self, weights=self.weights.copy(), refinements=self.refinements.copy()
        )
        parameters = [*model.weights, model.refinements]
        accumulators = [np.ones_like(values) for values in parameters]
        batches = np.array_split(
            np.argsort(mix64(ngrams)), math.ceil(len(ngrams) / _GRAMS_PER_STEP)
        )
        for batch_indices in batches * math.ceil(_MIN_STEPS / len(batches)):
            bits, nodes, slots = self.predictors.decisions(ngrams[batch_indices])
            adjusted_counts = (
                np.exp(self._lookup(slots))
                - np.stack([1 - bits, bits]).astype(np.float32)[:, None]
            )
            inputs, gates, mixed = model._mix(
                np.log(np.maximum(adjusted_counts, _PRIOR_COUNT))
            )
            knots, upper_weight, refined = model._refine(mixed, nodes)

            occurrences = np.repeat(counts[batch_indices], 8)
            mixer_error, final_error = (
                occurrences * (bits - 1 / (1 + np.exp(-logits)))
                for logits in (mixed, refined)
            )
            sum_by_knot = partial(np.bincount, minlength=len(model.refinements))
            gradients = [
                np.bincount(gates, mixer_error * values, model.weights.shape[1])
                for values in inputs
            ]
            upper_error = final_error * upper_weight
            gradients.append(
                sum_by_knot(knots, final_error - upper_error)
                + sum_by_knot(knots + 1, upper_error)
            )
            for values, accumulator, gradient in zip(
                parameters, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                values += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood in bits of each n-gram's last byte, given its context."""
        bits, nodes, slots = self.predictors.decisions(ngrams)
        _, _, mixed = self._mix(self._lookup(slots))
        _, _, refined = self._refine(mixed, nodes)
        return (
            np.log2(1 + np.exp(refined * (1 - 2 * bits).astype(np.float32)))
            .reshape(-1, 8)
            .sum(axis=1)
        )

    def _lookup(self, slots: np.ndarray) -> np.ndarray:
        """Look up the log counts of zeros and ones, indexed by order and decision."""
        quantized = np.moveaxis(self.log_counts.value.take(slots, axis=0), 2, 0)
        return np.multiply(quantized, _LOG_STEP, order="C")

    def _mix(self, log_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predictors' log odds, the gate indices that select their weights, and the mixed log odds."""
        inputs = log_counts[1] - log_counts[0]
        evidence = np.minimum(
            log_counts[:, -2:].max(axis=0) + 1.5, _EVIDENCE_LEVELS - 1
        ).astype(np.intp)
        gates = (evidence[0] * _EVIDENCE_LEVELS + evidence[-1]) * 8 + (
            np.arange(inputs.shape[1]) & 7
        )
        mixed = (self.weights.take(gates, axis=1) * inputs).sum(axis=0)
        return inputs, gates, mixed.clip(-_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT)

    def _refine(
        self, mixed: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lower knot indices, the upper knots' interpolation weights, and the refined log odds."""
        floored = np.floor(mixed)
        knots = nodes * _KNOTS + _LOG_ODDS_LIMIT + floored.astype(np.intp)
        upper_weight = mixed - floored
        lower = self.refinements.take(knots)
        upper = self.refinements.take(knots + 1)
        return knots, upper_weight, mixed + lower + (upper - lower) * upper_weight


def train_context_mixer(
    docs: DataFrame, order: int = 5, table_bits: int = 22
) -> ContextMixer:
    """Train a model on every byte of the ``text`` column. The result is deterministic regardless of partitioning.

    Contexts are up to ``order`` bytes long (at most 7). Each order has at most ``2 ** table_bits`` four-byte slots,
    which bounds the broadcast size; colliding contexts share counts. The mixer is trained online on disjoint
    partitions of the n-gram counts, one per task, and the parameters are averaged. Empty input gives a uniform model.
    """
    if not 1 <= order <= 7 or table_bits < 9:
        raise ValueError("the order must be from 1 to 7, and table_bits at least 9")
    ngram_counts = count_keys(
        docs, lambda texts: Predictors(order, table_bits).grams(texts)[0]
    )
    with temporary_copy(ngram_counts, "grams") as ngrams:
        num_ngrams = ngrams.count()
        predictors = Predictors(
            order, min(table_bits, max(16, (8 * num_ngrams).bit_length()))
        )
        log_counts = docs.sparkSession.sparkContext.broadcast(
            _compute_log_counts(ngrams, predictors)
        )
        weights = np.full((order, 8 * _EVIDENCE_LEVELS**2), 1 / order, np.float32)
        model = ContextMixer(
            predictors, log_counts, weights, np.zeros(256 * _KNOTS, np.float32)
        )
        return (
            _train_partitioned(
                model, ngrams, math.ceil(num_ngrams / _GRAMS_PER_LEARNER)
            )
            if num_ngrams
            else model
        )


def _compute_log_counts(ngrams: DataFrame, predictors: Predictors) -> np.ndarray:
    def accumulate_counts(counts: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            bits, _, slots = predictors.decisions(
                batch["key"].to_numpy().view(np.uint64)
            )
            occurrences = np.repeat(batch["count"].to_numpy(), 8).astype(np.float32)
            for table_slots in slots:
                np.add.at(counts, 2 * table_slots + bits, occurrences)

    counts = aggregate_arrays(
        ngrams, accumulate_counts, 2 * sum(predictors.table_sizes), np.float32
    )
    counts += _PRIOR_COUNT
    np.log(counts, out=counts)
    counts /= _LOG_STEP
    return counts.round(out=counts).astype(np.int16).reshape(-1, 2)


def _train_partitioned(
    model: ContextMixer, ngrams: DataFrame, num_partitions: int
) -> ContextMixer:
    def train_partition(partition: pa.RecordBatch) -> pa.Table:
        trained = model.learn(
            partition["key"].to_numpy().view(np.uint64), partition["count"].to_numpy()
        )
        values = np.concatenate([trained.weights.ravel(), trained.refinements])
        return pa.table({"parameter": np.arange(len(values)), "value": values})

    partitioned = ngrams.withColumn("part", pmod(xxhash64("key"), lit(num_partitions)))
    parameters = map_groups(
        partitioned, ["part"], train_partition, "parameter LONG, value FLOAT"
    )
    means = (
        parameters.groupBy("parameter")
        .agg(avg("value").cast("float").alias("value"))
        .toArrow()
    )
    weights, refinements = np.split(
        means.sort_by("parameter")["value"].to_numpy(), [model.weights.size]
    )
    return replace(
        model, weights=weights.reshape(model.weights.shape), refinements=refinements
    )
