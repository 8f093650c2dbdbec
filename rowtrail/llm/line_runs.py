"""Incremental line-level deduplication across documents, using only built-in Spark functions.

Each indexed line's hash is stored in exactly one *run*: a Parquet table bucketed and sorted by hash. A new batch is
anti-joined against each run with a sort-merge join, which shuffles the batch but never a run. The unmatched hashes
become a level-0 run, and the batch's other lines are recorded as duplicates. When a level reaches ``fan_in`` runs, they
are compacted into one run at the next level, so each batch is joined against a logarithmic number of runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from rowtrail.llm.groups import get_shuffle_partitions, with_group_totals
from rowtrail.llm.text import WHITESPACE, evaluate_once, split_lines, null_to_empty
from rowtrail.sources.folders import Folder
from rowtrail.sources.scratch import materialize, temporary_copy, temporary_location

_RUN_SCHEMA = "hash BINARY, doc_id LONG"
_REPEATED_LINES_SCHEMA = "hash BINARY, doc_id LONG, text_hash LONG, line INT"
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class LineIndex:
    """A folder-backed index of the lines in all batches added so far. Supports one writer at a time.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys shorter than ``min_length``
    code points are not indexed. A key is owned by the largest ``doc_id`` in the first batch that contains it.
    ``min_length`` and ``buckets`` are fixed by the first batch; each bucket is processed by one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_length: int = 20,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("a compaction merges at least two runs")
        self._spark = spark
        self._folder = Folder(spark, location)
        self._fan_in = fan_in
        buckets = buckets or get_shuffle_partitions(spark)
        self._state = {
            "batch": -1,
            "min_length": min_length,
            "buckets": buckets,
            "runs": {},
        }
        if state_files := [
            name for name in self._folder.names("states") if name.endswith(".json")
        ]:
            self._state = json.loads(
                self._folder.read_text(f"states/{state_files[-1]}")
            )

    @property
    def levels(self) -> list[int]:
        """The compaction level of each run, oldest first."""
        return list(self._state["runs"].values())

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Index a batch of (``doc_id``, ``text``) rows. Can be used as a ``foreachBatch`` callback.

        Batch ids must increase; already committed batches are skipped. A batch is committed at the end by writing
        one small state file, so a failed batch is safe to retry.
        """
        if batch_id <= self._state["batch"]:
            return
        run_levels, obsolete_runs = dict(self._state["runs"]), []
        with temporary_copy(
            _hash_lines(docs, self._state["min_length"]), "lines"
        ) as hashes_df, self._sorted_scans():
            new_hashes_df = self._bucketed(
                hashes_df.groupBy("hash").agg(F.max("doc_id").alias("doc_id"))
            )
            for existing_run in run_levels:
                new_hashes_df = new_hashes_df.join(
                    self._read_run(existing_run).hint("merge"), "hash", "left_anti"
                )
            run = self._write_run(new_hashes_df)
            duplicates_df = hashes_df.join(
                self._read_run(run), ["hash", "doc_id"], "left_anti"
            )
            duplicates_df.write.parquet(self._folder.path(f"{run}/repeats"))
        run_levels[run] = 0

        while (
            len(
                same_level_runs := [
                    name
                    for name, level in run_levels.items()
                    if level == run_levels[run]
                ]
            )
            >= self._fan_in
        ):
            level, run = run_levels[run], self._compact(same_level_runs)
            run_levels = {
                name: run_levels[name]
                for name in run_levels
                if name not in same_level_runs
            } | {run: level + 1}
            obsolete_runs += same_level_runs

        state = self._state | {"batch": batch_id, "runs": run_levels}
        self._folder.create_text(f"states/{batch_id:020}.json", json.dumps(state))
        self._state = state
        for name in obsolete_runs:
            self._folder.release(name)

    def strip(self, docs: DataFrame, min_docs: int = 3) -> DataFrame:
        """Drop lines whose key occurs in at least ``min_docs`` indexed documents, except from the key's owner.

        Returns ``doc_id``, the remaining ``text``, ``n_lines`` (before dropping) and ``n_dropped``.
        """
        if min_docs < 2:
            raise ValueError("a shared line is in at least two documents")
        # The duplicates exclude the document that owns the key, hence min_docs - 1.
        aggregations = {"others": (count_distinct("doc_id"), F.sum)}
        duplicates_df = self._read_repeats(list(self._state["runs"]))
        shared_lines_df = with_group_totals(
            duplicates_df,
            "hash",
            "doc_id",
            aggregations,
            having=col("others") >= min_docs - 1,
        )
        dropped_lines_df = shared_lines_df.groupBy("doc_id", "text_hash").agg(
            collect_set("line").alias("dropped")
        )

        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = array_except(
                sequence(lit(0), size(lines) - 1), "dropped"
            )
            return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

        joined_df = _with_text_hash(docs).join(
            materialize(dropped_lines_df, "drops"), ["doc_id", "text_hash"], "left"
        )
        n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
        text = when(col("dropped").isNull(), col("text")).otherwise(
            evaluate_once(split_lines("text"), join_remaining_lines)
        )
        return joined_df.select(
            "doc_id",
            text.alias("text"),
            (n_newlines + 1).cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        )

    def _compact(self, runs: list[str]) -> str:
        """Merge ``runs`` into a new run. Their hashes are disjoint, so a union is sufficient."""
        run = self._write_run(
            self._bucketed(reduce(DataFrame.union, map(self._read_run, runs)))
        )
        self._read_repeats(runs).write.parquet(self._folder.path(f"{run}/repeats"))
        return run

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._state["buckets"], "hash")

    def _write_run(self, df: DataFrame) -> str:
        run = self._folder.reserve("run")
        with self._table_name() as table:
            writer = df.write.bucketBy(self._state["buckets"], "hash").sortBy("hash")
            writer.saveAsTable(
                table, "parquet", path=self._folder.path(f"{run}/hashes")
            )
        return run

    def _read_run(self, run: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._state['buckets']} BUCKETS"
        location = self._folder.path(f"{run}/hashes").replace("'", r"\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self._spark.table(table)

    def _read_repeats(self, runs: list[str]) -> DataFrame:
        return self._spark.read.schema(_REPEATED_LINES_SCHEMA).parquet(
            *[self._folder.path(f"{run}/repeats") for run in runs]
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. The table is external, so DROP keeps its files."""
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    @contextmanager
    def _sorted_scans(self) -> Iterator[None]:
        """Temporarily enable bucketed scan ordering so sort-merge joins do not re-sort the runs."""
        previous_value = self._spark.conf.get(_BUCKET_ORDERING_CONF)
        self._spark.conf.set(_BUCKET_ORDERING_CONF, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_BUCKET_ORDERING_CONF, previous_value)


def remove_shared_lines(
    docs: DataFrame, min_docs: int = 3, min_length: int = 20, batches: int = 4
) -> DataFrame:
    """Remove lines shared by at least ``min_docs`` documents from all but the one with the largest ``doc_id``.

    Documents are added to a ``LineIndex`` in ``batches`` descending id ranges; the batch count does not affect the
    result. Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_dropped`` for each input row.

    Null or empty text counts as one empty line; long text is not truncated. A line's owner keeps every occurrence.
    Rows with the same id count as one document. Rows with a null id are not indexed and keep all their lines.
    Empty input gives empty output; extra columns are ignored.
    """
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = (
        docs.agg(percentile_approx(col("doc_id").cast("long"), quantiles)).first()[0]
        or []
    )
    split_points = sorted(set(upper_bounds[:-1]), reverse=True)
    with temporary_location(docs.sparkSession, "line-index") as location:
        index = LineIndex(docs.sparkSession, location, min_length)
        for batch_id, (upper, lower) in enumerate(
            pairwise([None, *split_points, None])
        ):
            batch_df = docs if upper is None else docs.filter(col("doc_id") <= upper)
            index.add(
                batch_df if lower is None else batch_df.filter(col("doc_id") > lower),
                batch_id,
            )
        return index.strip(docs, min_docs)


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` so that line numbers are not applied to a different text with the same id."""
    df = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return df.withColumn("text_hash", xxhash64("text"))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per indexable line, with its key's SHA-256 truncated to 128 bits."""
    df = _with_text_hash(docs).filter(col("doc_id").isNotNull())
    df = df.select(
        "doc_id", "text_hash", posexplode(split_lines("text")).alias("line", "key")
    )
    df = df.withColumn("key", btrim("key", lit(WHITESPACE))).filter(
        length("key") >= min_length
    )
    # ``lower`` is much faster than ``translate``, but it also changes non-ASCII letters.
    is_ascii = length("key") == octet_length("key")
    key = when(is_ascii, F.lower("key")).otherwise(
        translate("key", ascii_uppercase, ascii_lowercase)
    )
    return df.select(
        unhex(substring(sha2(key, 256), 1, 32)).alias("hash"),
        "doc_id",
        "text_hash",
        "line",
    )
