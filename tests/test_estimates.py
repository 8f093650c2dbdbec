"""Tests the approximate reports against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from rowtrail.marketplace import capacity, status_reports
from rowtrail.marketplace.project import LISTING_EXTRACTS
from rowtrail.operators.profile import find_frequent_values
from tests.comparing import run_sql
from tests.samples import T1, T2, T3, collect_multiset, table


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.1")


def test_extract_profile_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT extracted_at, count(*) AS n_rows, count(DISTINCT list_id) AS listings,
            count(DISTINCT seller_id) AS sellers,
            (SELECT count(DISTINCT list_id) FROM listing_extracts WHERE extracted_at <= e.extracted_at) AS so_far
        FROM listing_extracts e GROUP BY extracted_at ORDER BY extracted_at
    """
    estimates = sorted(capacity.approx_extract_profile(spark, data_dir).collect())
    for estimate, exact_row in zip(
        estimates, run_sql(exact_sql, data_dir).to_pylist(), strict=True
    ):
        expected = tuple(exact_row.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_extract_with_only_null_keys_has_zero_distinct_counts(spark, tmp_path):
    table(LISTING_EXTRACTS.schema, [(None, None, None, None, T1)]).write.parquet(
        LISTING_EXTRACTS.location(tmp_path)
    )
    assert collect_multiset(capacity.approx_extract_profile(spark, str(tmp_path))) == {
        (T1, 1, 0, 0, 0): 1
    }


def test_finds_flapping_keys_with_counts_within_tolerance(spark, data_dir):
    exact_result = run_sql(
        "SELECT id, count(*) AS n FROM status_feed WHERE id IS NOT NULL GROUP BY id",
        data_dir,
    )
    exact_counts = {row["id"]: row["n"] for row in exact_result.to_pylist()}
    total = sum(exact_counts.values())
    estimates = dict(capacity.approx_flapping_keys(spark, data_dir).collect())
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 100 == 0, -1)
        .when(id_col < 6000, -2)
        .when(id_col % 250 == 1, -3)
        .otherwise(id_col)
    )
    estimates = dict(
        find_frequent_values(
            spark.range(0, 400_000, 1, 5).select(value_col.alias("v")), "v", 0.01
        ).collect()
    )
    assert estimates == pytest.approx({-1: 4000, -2: 5940}, abs=1000)


def test_lifetime_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT status, list_sort(list(date_diff('microsecond', valid_from, valid_to) / 1e6)) AS seconds
        FROM status_history WHERE valid_to > valid_from AND valid_to <> '9999-12-31 23:59:59.999' GROUP BY status
    """
    lifetimes = {
        row["status"]: row["seconds"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    rows = status_reports.approx_version_lifetimes(spark, data_dir).collect()
    assert {row.status: row.versions for row in rows} == {
        status: len(durations) for status, durations in lifetimes.items()
    }
    for status, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(lifetimes[status], estimate) + 1,
                bisect_right(lifetimes[status], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_reprice_model_outperforms_seller_rate_baseline_on_holdout(spark, data_dir):
    labels_sql = """
        WITH accepted AS (
            SELECT *, dense_rank() OVER (ORDER BY extracted_at DESC) AS age
            FROM (SELECT DISTINCT * FROM listing_extracts)
            QUALIFY count(*) OVER (PARTITION BY extracted_at, list_id) = 1
        )
        SELECT a.list_id, a.seller_id, b.age = 1 AS held_out, a.total_price IS DISTINCT FROM b.total_price AS repriced
        FROM accepted a JOIN accepted b ON b.list_id = a.list_id AND b.age = a.age - 1
    """
    labels = run_sql(labels_sql, data_dir).to_pandas()
    train = labels[~labels.held_out]
    scores = capacity.listing_reprice_model(spark, data_dir).toPandas()
    holdout = labels[labels.held_out].merge(
        scores, on="list_id", how="left", validate="one_to_one"
    )
    baseline = holdout.seller_id.map(train.groupby("seller_id").repriced.mean()).fillna(
        train.repriced.mean()
    )

    assert holdout.probability.between(0, 1).all()
    assert holdout.probability.mean() == pytest.approx(
        holdout.repriced.mean(), abs=0.01
    )
    assert area_under_curve(holdout.probability, holdout.repriced) > area_under_curve(
        baseline, holdout.repriced
    )


def test_reprice_model_ignores_latest_extract_and_requires_three_extracts(
    spark, tmp_path
):
    train_rows = [
        (1, 5, 1, 10, T1),
        (2, None, 1, 10, T1),
        (1, 5, 1, None, T2),
        (2, None, 1, 10, T2),
        (3, 6, 1, 10, T2),
    ]

    def compute_scores(name, holdout_rows):
        table(LISTING_EXTRACTS.schema, train_rows + holdout_rows).write.parquet(
            LISTING_EXTRACTS.location(tmp_path / name)
        )
        return dict(
            capacity.listing_reprice_model(spark, str(tmp_path / name)).collect()
        )

    stable_scores = compute_scores("calm", [(2, None, 1, 10, T3)])
    volatile_scores = compute_scores("wild", [(1, 7, 1, 99, T3), (9, 5, 1, 1, T3)])
    assert stable_scores == volatile_scores and stable_scores.keys() == {1, 2, 3}
    assert all(0 <= probability <= 1 for probability in stable_scores.values())
    assert compute_scores("short", []) == {}
