"""Score documents by log-likelihood under a context-mixing model and a unigram baseline."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from rowtrail.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_text_batches,
    hash_words,
)
from rowtrail.llm.context_mixing import ContextMixer, train_context_mixer
from rowtrail.llm.groups import salted_join
from rowtrail.llm.tasks import Batches, count_keys, map_batches
from rowtrail.llm.text import held_out
from rowtrail.sources.scratch import materialize, temporary_copy

_SMOOTHING = 0.1
_END_TOKEN = 0
_DOC_STATS_SCHEMA = (
    "doc_id LONG, held_out BOOLEAN, bits DOUBLE, n_bytes LONG, n_tokens LONG, "
    "frequent_tokens LONG, frequent_logs DOUBLE, rare_tokens ARRAY<LONG>"
)


def score_documents(
    docs: DataFrame, folds: int = 10, order: int = 5, frequent_tokens: int = 500_000
) -> DataFrame:
    """Split documents into ``folds`` folds by ``doc_id``, train on all but one, and score every ``text``.

    Tokens are the words with A-Z lowercased, plus one end token. Returns one row per input row:

    * ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    * ``base_score``, the log10 probability under a unigram model with additive smoothing;
    * ``score``, the log10 probability under the context mixer, also expressed as ``bits_per_byte``.

    Counts for up to ``frequent_tokens`` of the most common tokens are broadcast and the rest are joined, so this
    setting only affects performance. Tokens are identified by 64-bit hashes.

    Null or empty text has only the end token; long text is not truncated. Rows with a null id are held out.
    Duplicate rows are each counted and scored. With no training rows, every token has base probability 1 and every
    byte costs 8 bits. Empty input gives empty output; extra columns are ignored.
    """
    input_df = docs.select(
        col("doc_id").cast("long"), held_out("doc_id", folds).alias("held_out"), "text"
    )
    train_df = input_df.where(~col("held_out"))
    model = train_context_mixer(train_df, order)

    with temporary_copy(
        count_keys(train_df, lambda texts: _hash_tokens(texts)[0]), "tokens"
    ) as counts_df:
        total_tokens, vocab_size = counts_df.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        log_counts_bc = docs.sparkSession.sparkContext.broadcast(
            _top_token_log_counts(counts_df, frequent_tokens)
        )
        stats_df = _compute_doc_stats(input_df, model, log_counts_bc).withColumn(
            "row", monotonically_increasing_id()
        )
        with temporary_copy(stats_df, "measured") as stats_df:
            joined_df = stats_df.drop("rare_tokens").join(
                _aggregate_rare_tokens(stats_df, counts_df), "row", "left"
            )
            log_total = math.log10(total_tokens + _SMOOTHING * (vocab_size + 1))
            scores_df = joined_df.fillna(0, ["rare_known", "rare_logs"]).select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("frequent_tokens") + col("rare_known")).alias("n_known"),
                lit(total_tokens).cast("long").alias("train_tokens"),
                (
                    col("frequent_logs")
                    + col("rare_logs")
                    - col("n_tokens") * log_total
                ).alias("base_score"),
                (col("bits") * -math.log10(2)).alias("score"),
                (col("bits") / col("n_bytes")).alias("bits_per_byte"),
            )
            scores_df = materialize(scores_df, "scores")
    log_counts_bc.destroy()
    model.log_counts.destroy()
    return scores_df


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets delimiting each text's tokens."""
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    return np.insert(word_hashes, offsets[1:], _END_TOKEN).view(
        np.int64
    ), offsets + np.arange(len(offsets))


def _top_token_log_counts(counts_df: DataFrame, max_tokens: int) -> pd.Series:
    """Return log10 smoothed counts for up to ``max_tokens`` top tokens. A histogram cutoff avoids a global sort."""
    count_bin = floor(4 * log2("count"))
    histogram = sorted(
        counts_df.groupBy(count_bin.alias("level")).count().collect(), reverse=True
    )
    n_top_bins = np.searchsorted(
        np.cumsum([size for _, size in histogram]), max_tokens, "right"
    )
    top_tokens = counts_df.where(
        count_bin >= histogram[n_top_bins - 1].level if n_top_bins else lit(False)
    ).toArrow()
    return pd.Series(
        np.log10(top_tokens["count"].to_numpy() + _SMOOTHING),
        top_tokens["key"].to_numpy(),
    )


def _compute_doc_stats(
    docs: DataFrame, model: ContextMixer, log_counts_bc: Broadcast
) -> DataFrame:
    """Compute each document's code length in bits, frequent-token totals and rare-token list in a single pass."""

    def compute_stats(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches, 3 << 20):
            bits, n_bytes = model.measure(chunk["text"])
            tokens, offsets = _hash_tokens(chunk["text"])
            lookup_indices = log_counts_bc.value.index.get_indexer(tokens)
            is_frequent = lookup_indices >= 0
            frequent_row_ids = offsets_to_segment_ids(offsets)[is_frequent]
            log_counts = log_counts_bc.value.to_numpy()[lookup_indices[is_frequent]]
            n_frequent = np.bincount(frequent_row_ids, minlength=len(chunk))
            rare_offsets = pa.array(
                lengths_to_offsets(np.diff(offsets) - n_frequent), pa.int32()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "bits": bits,
                    "n_bytes": n_bytes,
                    "n_tokens": np.diff(offsets),
                    "frequent_tokens": n_frequent,
                    "frequent_logs": np.bincount(
                        frequent_row_ids, log_counts, len(chunk)
                    ).astype(np.float64),
                    "rare_tokens": pa.ListArray.from_arrays(
                        rare_offsets, tokens[~is_frequent]
                    ),
                }
            )

    return map_batches(docs, compute_stats, _DOC_STATS_SCHEMA)


def _aggregate_rare_tokens(stats_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    tokens_df = stats_df.select("row", explode("rare_tokens").alias("key"))
    log_count = log10(coalesce("count", lit(0)) + _SMOOTHING)
    joined_df = salted_join(tokens_df, counts_df, "key", "row", "left")
    return joined_df.groupBy("row").agg(
        count("count").alias("rare_known"), F.sum(log_count).alias("rare_logs")
    )
