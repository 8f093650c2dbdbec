"""Queries that run the corpus operators with their standard settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2

from rowtrail.llm.host_rules import evaluate_documents
from rowtrail.llm.jaccard_join import cluster_near_duplicates
from rowtrail.llm.licences import scan_licences
from rowtrail.llm.line_runs import remove_shared_lines
from rowtrail.llm.lm_scoring import score_documents
from rowtrail.llm.mixing import mix_sources
from rowtrail.llm.quality_classifier import train_quality_classifier
from rowtrail.llm.spaced_seeds import flag_contaminated
from rowtrail.llm.text import held_out
from rowtrail.llm.token_shards import read_documents, write_token_shards
from rowtrail.llm.warc_bundles import read_records, write_bundles
from rowtrail.sources.declared import Source
from rowtrail.sources.scratch import new_scratch_location

DOCUMENTS = Source(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
PAGES = Source("pages", "page_id BIGINT, url STRING, html STRING")
BENCHMARK = Source("benchmark", "item_id BIGINT, text STRING")
LABELS = Source("labels", "doc_id BIGINT, quality BIGINT")

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
LABEL_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to grammar-compressed token shards and summarize the stored tokens per document."""
    return store_tokens(
        DOCUMENTS.read(spark, data_dir), new_scratch_location(spark, "tokens")
    )


def store_tokens(
    docs: DataFrame, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, read them back, and return each document's start offset, token count and checksum."""
    write_token_shards(
        docs,
        location,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_TOKEN_ID,
    )
    n_tokens = (length("ids") / 4).cast("long").alias("n_tokens")
    stored_df = read_documents(docs.sparkSession, location)
    return stored_df.select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to seekable WARC bundles, read them back, and return each page's record metadata."""
    location = new_scratch_location(spark, "warc")
    write_bundles(PAGES.read(spark, data_dir), location)
    records_df = read_records(spark, location)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-mixing model trained on 90% of the documents."""
    return score_documents(DOCUMENTS.read(spark, data_dir))


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and its line-level licence notices."""
    matches_df = scan_licences(DOCUMENTS.read(spark, data_dir))
    return matches_df.withColumn("notices", array_join("notices", ", "))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and count the documents similar to it."""
    return cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and the aggregate results for its source."""
    return evaluate_documents(DOCUMENTS.read(spark, data_dir), host="source")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents, and return line counts and a hash of each remaining text."""
    deduplicated_df = remove_shared_lines(DOCUMENTS.read(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, verbatim or with a few words substituted."""
    return flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on the labels of 80% of the documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = held_out("doc_id", LABEL_FOLDS)
    classifier = train_quality_classifier(
        docs, LABELS.read(spark, data_dir).filter(~is_held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-weighted mix 1.5 times the corpus size."""
    return mix_sources(DOCUMENTS.read(spark, data_dir), SOURCE_WEIGHTS, MIX_SHARE)
