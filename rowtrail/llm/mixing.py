"""Resample a corpus to target sizes by computing balanced sampling rates and rounding them to integer copy counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    xxhash64,
)

from rowtrail.llm.entropy_balancing import compute_balancing_rates
from rowtrail.llm.text import split_words
from rowtrail.operators.skew import join_lookup
from rowtrail.sources.scratch import materialize, temporary_copy

# Column name -> column value -> target word count.
type Targets = Mapping[str, Mapping[str | None, float]]

# Each target is an optimization variable that takes a few hundred bytes on the driver.
_MAX_TARGETS = 1_000_000
_SLICE_DOCS = 256


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    share: float = 1.0,
    max_copies: int = 2,
) -> DataFrame:
    """Compute a copy count per document so that each ``source`` contributes its weighted share of the words.

    ``weights`` is either a mapping by source (missing sources get weight 0) or a sequence cycled over the sources in
    code point order, nulls last. The word budget is ``share`` times the corpus size. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed by weight. Returns ``doc_id``, ``size``
    (in words), ``source_size``, ``target``, ``taken`` (words sampled), ``copies``, ``rate`` and ``source`` per input row.

    Null or empty text has size 0; long text is not truncated. Null is treated as a source of its own. Rows with null
    or duplicate ids count as separate documents. Empty input gives empty output; extra columns are ignored.
    """
    sizes_df = docs.select(
        "doc_id",
        col("source").cast("string"),
        size(split_words("text")).cast("long").alias("size"),
    )
    sizes_df = materialize(sizes_df, "sizes")
    source_totals = dict(
        sizes_df.groupBy("source").agg(F.sum("size")).limit(_MAX_TARGETS + 1).collect()
    )
    if len(source_totals) > _MAX_TARGETS:
        raise ValueError(f"more than {_MAX_TARGETS} sources cannot each have a target")
    sources = sorted(source_totals, key=lambda source: (source is None, source))
    if isinstance(weights, Mapping):
        weights = [weights.get(source, 0) for source in sources]
    limits = [max_copies * source_totals[source] for source in sources]
    source_targets = allocate_capped_shares(
        share * sum(source_totals.values()),
        list(islice(cycle(weights), len(sources))),
        limits,
    )

    mix_df = mix_to_targets(
        sizes_df,
        {"source": dict(zip(sources, source_targets, strict=True))},
        max_copies,
    )
    source_size = col("cell_size").alias("source_size")
    target = col("targets")[0].alias("target")
    sampled_words = (col("size") * col("copies")).alias("taken")
    source = col("cell")[0].alias("source")
    return mix_df.select(
        "doc_id", "size", source_size, target, sampled_words, "copies", "rate", source
    )


def mix_to_targets(
    sizes_df: DataFrame, targets: Targets, max_copies: int = 2, seed: int = 0
) -> DataFrame:
    """Use entropy balancing to meet targets on several columns at once, such as source and language.

    ``sizes_df`` has ``doc_id``, ``size`` and the columns in ``targets``, and is scanned several times. Values without a
    target are unconstrained. Documents with equal values in those columns form a ``cell`` and share a sampling ``rate``,
    which is rounded up or down per document to give ``copies``. A cell's word count is within half a document of its
    expected value. Also returns ``cell_size`` and the cell's ``targets``. The result is deterministic.
    """
    cell_key = array(*[col(column).cast("string") for column in targets])
    keyed_df = sizes_df.select(
        "doc_id", coalesce("size", lit(0)).alias("size"), cell_key.alias("cell")
    )
    cells_df = keyed_df.groupBy("cell").agg(
        F.sum("size").alias("tokens"), count("*").alias("docs")
    )
    target_sizes = np.array(
        [
            *(
                target
                for column_targets in targets.values()
                for target in column_targets.values()
            ),
            math.nan,
        ]
    )
    if (target_sizes < 0).any():
        raise ValueError("a target cannot be negative")

    with temporary_copy(_with_constraints(cells_df, targets), "cells") as cells_df:
        rates_df = materialize(
            compute_balancing_rates(cells_df, target_sizes, max_copies).drop(
                "constraints"
            ),
            "rates",
        )
    rounded_df = _round_to_copies(
        join_lookup(keyed_df, rates_df, ["cell"], "inner"), seed
    )
    return rounded_df.select(
        "doc_id",
        "size",
        "cell",
        col("tokens").alias("cell_size"),
        "targets",
        "rate",
        "copies",
    )


def resample_documents(docs: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to the ``copies`` for its ``doc_id`` in ``mix_df``.

    Rows with a null id are dropped. Rows that share an id each use the minimum copy count for that id.
    """
    copies_df = mix_df.groupBy("doc_id").agg(
        F.min("copies").cast("int").alias("copies")
    )
    joined_df = docs.select("doc_id", struct("*").alias("row")).join(
        copies_df, "doc_id"
    )
    return joined_df.select(inline(array_repeat("row", "copies")))


def allocate_capped_shares(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, capping each share at its limit and redistributing the excess."""
    shares = [0.0] * len(weights)
    remaining_total = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(
        nonzero_indices, key=lambda i: Fraction(limits[i]) / Fraction(weights[i])
    ):
        share = min(
            Fraction(limits[i]),
            remaining_total * Fraction(weights[i]) / remaining_weight,
        )
        shares[i], remaining_total, remaining_weight = (
            float(share),
            remaining_total - share,
            remaining_weight - Fraction(weights[i]),
        )
    return shares


def _with_constraints(cells_df: DataFrame, targets: Targets) -> DataFrame:
    """Add each cell's ``targets`` and their indices as ``constraints``. One past the last index means unconstrained."""
    offset = 0
    unconstrained_index = sum(map(len, targets.values()))
    cells_df = cells_df.withColumns(
        {
            "constraints": array().cast("array<int>"),
            "targets": array().cast("array<double>"),
        }
    )
    for column_index, column_targets in enumerate(targets.values()):
        lookup_columns = {
            "value": pa.array(list(column_targets), pa.string()),
            "number": pa.array(range(offset, offset + len(column_targets)), pa.int32()),
            "target": pa.array(list(column_targets.values()), pa.float64()),
        }
        lookup_df = cells_df.sparkSession.createDataFrame(pa.table(lookup_columns))
        updated_columns = {
            "constraints": array_append(
                "constraints", coalesce("number", lit(unconstrained_index))
            ),
            "targets": array_append("targets", col("target")),
        }
        cells_df = cells_df.join(
            lookup_df, col("cell")[column_index].eqNullSafe(col("value")), "left"
        )
        cells_df = cells_df.withColumns(updated_columns).drop(*lookup_columns)
        offset = offset + len(column_targets)
    return cells_df


def _round_to_copies(df: DataFrame, seed: int) -> DataFrame:
    """Round rates down, then add one copy per document in pseudo-random order until the cell's word quota is met.

    A cell of n documents is split into at most ceil(sqrt(n)) slices, which keeps the running-sum windows small both
    across and within slices. Any remaining gap is filled by the document closest to it in size.
    """
    n_slices = ceil(least(col("docs") / _SLICE_DOCS, sqrt("docs")))
    sample_key = xxhash64(lit(seed), "doc_id", "size")
    quota = F.round((col("rate") - floor("rate")) * col("tokens") + 0.25)
    df = df.withColumns(
        {"draw": sample_key, "slice": pmod(sample_key, n_slices), "quota": quota}
    )

    slice_totals_df = df.groupBy("cell", "quota", "slice").agg(
        F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("cell").orderBy("slice")
    ) - col("words")
    df = df.join(
        slice_totals_df.select(
            "cell", "slice", (col("quota") - preceding_words).alias("room")
        ),
        ["cell", "slice"],
    )

    slice_window = Window.partitionBy("cell", "slice")
    running_total = F.sum("size").over(
        slice_window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumn("fits", (col("room") > 0) & (running_total <= col("room")))
    df = df.withColumn(
        "gap",
        col("room") - F.sum(col("size") * col("fits").cast("int")).over(slice_window),
    )
    abs_error = F.abs(col("gap") - col("size"))
    is_best_fit = (
        row_number().over(slice_window.orderBy("fits", abs_error, "draw")) == 1
    ) & (abs_error < col("gap"))
    return df.withColumn(
        "copies", floor("rate") + (col("fits") | is_best_fit).cast("long")
    )
