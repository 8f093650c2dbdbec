import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    last,
    lead,
    length,
    lit,
    row_number,
    when,
)

from rowtrail.functions.times import timestamp_literal
from rowtrail.operators import ordering
from rowtrail.operators.ordering import SLICE, Ordering
from rowtrail.operators.skew import HOT_KEY_ROWS, find_hot_keys, join_lookup
from tests.samples import collect_multiset, override_spark_conf, table

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with few distinct timestamps where key 1 and the null key each hold about a third of the rows."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, None, rng.randrange(2, 60)]),
            datetime(2023, 1, 1) + timedelta(microseconds=rng.randrange(5) * 700),
            f"r{i}",
            rng.randrange(100) if rng.random() < 0.1 else None,
        )
        for i in range(900)
    ]
    return table("key INT, at TIMESTAMP_NTZ, name STRING, amount INT", rows)


def test_only_keys_exceeding_average_partition_size_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert set(collect_multiset(skewed.filter(hot_keys.contain_row()), "key")) == {
        (1,),
        (None,),
    }
    assert not find_hot_keys(skewed, ["name"])


def test_sliced_scans_match_native_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("at", "name")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected_df = skewed.select(
        "*",
        lag("amount").over(window),
        lead("amount").over(window),
        last("name").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        last("amount", ignorenulls=True).over(cumulative_window),
        F.max("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum(length("name")).over(cumulative_window),
        row_number().over(window),
    )
    key_ordering = Ordering(skewed, ["key"], ["at", "name"])
    assert key_ordering.hot
    actual_df = key_ordering.annotate(
        skewed,
        before=ordering.lag("amount"),
        after=ordering.lead("amount"),
        final=ordering.last_value("name"),
        known=ordering.last_non_null("amount"),
        greatest=ordering.preceding_max("amount"),
        total=ordering.running_sum(length("name")),
        place=ordering.row_number(),
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_sampling_splits_hot_key_evenly_with_tied_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    timestamp = timestamp_literal(datetime(2023, 4, 9, 6, 30, 5, 900431))
    df = spark.range(300_000).select(
        key.alias("key"), timestamp.alias("at"), F.hex("id").alias("name")
    )
    with override_spark_conf(spark, {HOT_KEY_ROWS: "10000"}):
        sliced_df = Ordering(df, ["key"], ["at", "name"]).sliced(df)
    (max_slice_rows,) = (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()
    )
    assert max_slice_rows < 10_000


def test_row_number_is_correct_across_thousands_of_slices(spark):
    df = spark.range(50_000).select(lit("hot").alias("key"), "id")
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1000"}):
        key_ordering = Ordering(df, ["key"], ["id"])
    numbered_df = key_ordering.annotate(
        key_ordering.sliced(df), place=ordering.row_number()
    )
    max_slice_id, mismatch_count = numbered_df.agg(
        F.max(SLICE), count_if(col("place") != col("id") + 1)
    ).first()
    assert max_slice_id > 5000 and mismatch_count == 0


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(skewed, how):
    lookup_df = table(
        "key BIGINT, label STRING",
        [(1, "hot"), (None, "null"), (2, "cold"), (99, "unmatched")],
    )
    joined_df = join_lookup(
        skewed, lookup_df, ["key"], how, find_hot_keys(skewed, ["key"])
    )
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )
