import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowtrail.llm import tasks
from rowtrail.llm.arrays import chunk_text_batches, hash_words
from rowtrail.llm.groups import salted_join, with_group_totals
from rowtrail.llm.text import WORD_PATTERN
from tests.samples import collect_multiset, table

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n\v", max_size=40) | st.text("ab", min_size=15),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words_per_text = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_chunks_contain_each_row_exactly_once(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = list(chunk_text_batches([batch.slice(0, 0), batch], 200))
    assert all(map(len, chunks)) and pa.concat_batches(chunks).equals(batch)


def test_tree_aggregation_merges_arrays_across_multiple_levels(spark, monkeypatch):
    def accumulate_counts(counts, batches):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() % 7 * 10_000, 1)

    monkeypatch.setattr(tasks, "_TREE_FAN_IN", 2)
    totals = tasks.aggregate_arrays(
        spark.range(70, numPartitions=5), accumulate_counts, 60_001, np.int64
    )
    assert totals[::10_000].tolist() == [10] * 7 and totals.sum() == 70


def test_salted_joins_match_unsalted_joins(spark):
    df = table("k INT, n INT", [(1 if n % 3 else n, n) for n in range(60)])
    totals_df = with_group_totals(
        df, "k", "n", {"total": (F.sum("n"), F.sum)}, col("total") > 30
    )
    assert collect_multiset(totals_df) == collect_multiset(
        df.join(df.groupBy("k").agg(F.sum("n").alias("total")), "k").filter(
            "total > 30"
        )
    )
    df = df.union(table("k INT, n INT", [(None, 0)]))
    lookup_df = table("k INT, v INT", [(1, 1), (1, 2), (99, 3)])
    assert collect_multiset(
        salted_join(df, lookup_df, "k", "n", "left")
    ) == collect_multiset(df.join(lookup_df, "k", "left"))
