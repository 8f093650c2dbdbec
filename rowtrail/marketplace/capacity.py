"""Input profiling and forecasting, used to size history tables and detect problems before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtrail.marketplace.project import LISTING, LISTING_EXTRACTS, STATUS_FEED
from rowtrail.operators import profile
from rowtrail.operators.forecast import OverwriteModel, compute_overwrite_stats
from rowtrail.operators.screening import get_accepted_states
from rowtrail.plans.states import Extracts
from rowtrail.sources.scratch import materialize


def extract_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile listing inserts, deletes, and Type 1 and Type 2 changes between consecutive extracts."""
    return profile.profile_changes(
        LISTING_EXTRACTS.read(spark, data_dir), "extracted_at", LISTING
    )


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and seller counts per extract, plus the cumulative distinct listing count."""
    distinct_columns = {"listings": "list_id", "sellers": "seller_id"}
    sizes = profile.estimate_state_sizes(
        LISTING_EXTRACTS.read(spark, data_dir), "extracted_at", distinct_columns
    )
    return sizes.drop("sellers_so_far")


def approx_flapping_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the orders that account for a large share of the change feed (heavy hitters)."""
    return profile.find_frequent_values(STATUS_FEED.read(spark, data_dir), "id", share)


def listing_reprice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each listing is repriced in the latest extract.

    Trains only on earlier extracts, holding out the latest for evaluation. Requires at least three extracts.
    """
    extracts = Extracts(LISTING_EXTRACTS.read(spark, data_dir))
    train_times = extracts.clocks[:-1]
    if len(train_times) < 2:
        return extracts.rows.select("list_id", lit(0.0).alias("probability")).filter(
            lit(False)
        )
    states = get_accepted_states(
        extracts.between(train_times[0], train_times[-1]).rows,
        LISTING.key,
        extracts.clock,
    )
    stats = materialize(
        compute_overwrite_stats(
            states, extracts.clock, train_times, LISTING, "seller_id"
        ),
        "overwrites",
    )
    return OverwriteModel.fit(stats, "seller_id").predict(stats, LISTING.key)
