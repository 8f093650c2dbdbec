"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full output of
the previous stage. Every stage except the last returns rows of ``docs`` with all input columns, whatever their names.

Documents are keyed by ``doc_id``: the first four stages drop rows with a null ID and treat rows with the same ID as
one document. Null text is treated as empty, a null source is treated as a separate source, long texts are not
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtrail.llm.host_rules import evaluate_documents
from rowtrail.llm.jaccard_join import cluster_near_duplicates
from rowtrail.llm.mixing import mix_sources, resample_documents
from rowtrail.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    store_tokens,
)
from rowtrail.llm.spaced_seeds import find_overlaps
from rowtrail.sources.scratch import materialize, new_scratch_location, temporary_copy


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source."""
    return _exclude_rejected(docs, evaluate_documents(docs).filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ``doc_id`` in each cluster."""
    duplicates = cluster_near_duplicates(docs).filter(col("doc_id") != col("class_id"))
    return _exclude_rejected(docs, duplicates).dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    return _exclude_rejected(docs, find_overlaps(docs, BENCHMARK.read(spark, sf_dir)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears at most twice and keeps its ID."""
    return resample_documents(docs, mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows as token shards to shared scratch storage and return each row's location and checksum."""
    return store_tokens(docs, new_scratch_location(spark, "tokens"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage to read."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in upstream_stages:
            docs = stack.enter_context(temporary_copy(stage(spark, docs, sf_dir), name))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    accepted = docs.filter(col("doc_id").isNotNull()).join(
        rejected.select("doc_id").distinct(), "doc_id", "left_anti"
    )
    return accepted.select(docs["*"])
