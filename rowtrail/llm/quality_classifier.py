"""Score document quality with a small neural network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rowtrail.llm.arrays import pack_rows, chunk_text_batches
from rowtrail.llm.network import Network, fit_network
from rowtrail.llm.random_indexing import (
    NUM_EXTRA_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)
from rowtrail.llm.tasks import Batches, map_batches


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size word vector table (16 MB by default) and the network that classifies the pooled vectors."""

    vectors: Broadcast
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the calibrated probability of label 1 given only its ``text``.

        Null and empty texts all get the same score; long text is not truncated. Ids are passed through, including
        nulls and duplicates. Empty input gives empty output; extra columns are ignored.
        """

        def score_batches(batches: Batches) -> Batches:
            for chunk in chunk_text_batches(batches):
                scores = self.network.probabilities(
                    pool_word_vectors(chunk["text"], self.vectors.value)
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        return map_batches(
            docs.select(col("doc_id").cast("long"), "text"),
            score_batches,
            "doc_id LONG, score DOUBLE",
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    seed: int = 0,
) -> QualityClassifier:
    """Learn word vectors from all of ``docs``, then train the network on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and the 0/1 column named by ``label_col``. Training examples are a deterministic
    pseudo-random sample; their pooled vectors are collected to the driver, but their texts are not.

    Labels are ignored if they are null, conflict, or have no id or matching document. Duplicate labels or documents
    count as one example. With no examples, every score is 0.5.
    """
    vectors = learn_word_vectors(docs)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
    sample_key = xxhash64("doc_id", lit(seed)).alias("draw")

    non_null_labels_df = labels.select(
        col("doc_id").cast("long"), (col(label_col) == 1).alias("label")
    ).dropna()
    doc_labels_df = non_null_labels_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    doc_labels_df = doc_labels_df.filter(col("label") == col("highest")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = (
        doc_labels_df.select("doc_id", "label", sample_key)
        .orderBy("draw")
        .limit(max_examples)
    )

    def extract_features(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            yield chunk.drop_columns("text").append_column(
                "pooled", pack_rows(pool_word_vectors(chunk["text"], vectors_bc.value))
            )

    texts_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .select("draw", "label", "text")
    )
    features_df = map_batches(
        texts_df, extract_features, "draw LONG, label BOOLEAN, pooled BINARY"
    )
    examples = (
        features_df.groupBy("draw", "label")
        .agg(F.min("pooled").alias("pooled"))
        .toArrow()
        .sort_by("draw")
    )
    features = np.frombuffer(b"".join(examples["pooled"].to_pylist()), np.float32)
    features = features.reshape(-1, vectors.shape[1] + NUM_EXTRA_FEATURES).astype(
        np.float64
    )
    return QualityClassifier(
        vectors_bc, fit_network(features, examples["label"].to_numpy(), seed)
    )
