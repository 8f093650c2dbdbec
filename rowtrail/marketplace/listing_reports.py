"""Reports on listings, sellers and sales, built from the listing history and dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from rowtrail.functions.validity import latest_version_value
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_DETAILS,
    LISTING_DIM,
    LISTING_EXTRACTS,
    LISTING_HISTORY,
    TICKET_PURCHASES,
)
from rowtrail.operators import holdings
from rowtrail.operators.as_of import as_of
from rowtrail.operators.lookup import VersionLookup
from rowtrail.operators.screening import get_accepted_states
from rowtrail.operators.skew import NO_HOT_KEYS
from rowtrail.operators.snapshot import get_open_versions
from rowtrail.operators.timeline import backfill, join_timelines
from rowtrail.sources.warehouse import MODEL, Warehouse


def listings_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2022, 11, 6, 6, 30)
) -> DataFrame:
    """Return the listings as recorded at the given UTC timestamp."""
    listings = as_of(
        LISTING_HISTORY.read(spark, data_dir).drop("listing_key", "t1_key"),
        LISTING.key,
        moment,
    )
    return listings.select(
        "list_id", "scd_id", "seller_id", "event_id", "total_price", "valid_from"
    )


def purchase_version_lookup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the purchase fact table, joining each purchase to the listing version valid at purchase time."""
    lookup_columns = ["scd_id", "listing_key", "seller_id", "event_id"]
    version_lookup = VersionLookup(
        LISTING_HISTORY.read(spark, data_dir), LISTING.key, lookup_columns
    )
    purchases = TICKET_PURCHASES.read(spark, data_dir).drop("received_at")
    joined = version_lookup.latest_at(purchases, "purchased_at")
    fact_table = (warehouse or Warehouse.scratch(spark)).table(MODEL, "fact_purchase")
    fact_table.overwrite(
        joined.select(
            *purchases.columns, *[f"version.{name}" for name in lookup_columns]
        )
    )
    return fact_table.read()


def seller_revenue_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by both the seller at purchase time (as-was) and the listing's current seller (as-is)."""
    history = LISTING_HISTORY.read(spark, data_dir)
    purchases = TICKET_PURCHASES.read(spark, data_dir).select(
        "purchase_id", "list_id", "price_paid", "purchased_at"
    )
    sales = (
        VersionLookup(history, LISTING.key, ["seller_id"])
        .latest_at(purchases, "purchased_at")
        .groupBy("list_id", col("version.seller_id").alias("as_was"))
        .agg(F.count("*").alias("purchases"), F.sum("price_paid").alias("revenue"))
    )
    current_sellers = (
        get_open_versions(history)
        .groupBy("list_id")
        .agg(latest_version_value("seller_id").alias("as_is"))
    )
    views = ["as_was", "as_is"]
    attributed = sales.join(current_sellers, "list_id", "left").unpivot(
        ["purchases", "revenue"], views, "view", "seller_id"
    )
    agg_exprs = [
        zeroifnull(F.sum(when(col("view") == view, col(metric))))
        .cast(data_type)
        .alias(f"{metric}_{view}")
        for view in views
        for metric, data_type in (("purchases", "bigint"), ("revenue", "decimal(22,2)"))
    ]
    return attributed.groupBy("seller_id").agg(*agg_exprs)


def listing_seller_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listing's seller tenures, with their time ranges and prices."""
    tenures = holdings.summarize_tenures(
        LISTING_DIM.read(spark, data_dir), LISTING, "seller_id", "total_price"
    )
    return tenures.withColumnsRenamed(
        {f"{stat}_value": f"{stat}_price" for stat in ("last", "lowest", "highest")}
    )


def dimension_previous_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension row with the listing's previous and latest values as additional columns."""
    return holdings.with_previous_and_latest(
        LISTING_DIM.read(spark, data_dir), LISTING
    ).select(
        "listing_key",
        "list_id",
        "version_no",
        "seller_id",
        "total_price",
        col("previous.seller_id").alias("previous_seller_id"),
        col("latest.seller_id").alias("latest_seller_id"),
        col("latest.total_price").alias("latest_price"),
        "is_current",
    )


def seller_peak_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's peak number of concurrent listings and when it was first reached."""
    peaks = holdings.compute_peak_holdings(
        LISTING_HISTORY.read(spark, data_dir), LISTING.key, "seller_id"
    )
    return peaks.withColumnsRenamed(
        {"peak_keys": "peak_listings", "open_keys": "open_listings"}
    )


def seller_handover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of sellers linked, directly or transitively, by listing transfers."""
    return holdings.find_linked_holder_groups(
        LISTING_HISTORY.read(spark, data_dir), LISTING.key, "seller_id"
    )


def most_versioned_listings(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the listings with the most versions in the history."""
    ranked = holdings.top_keys_by_version_count(
        LISTING_HISTORY.read(spark, data_dir), LISTING.key, "seller_id", count
    )
    return ranked.select(
        "list_id",
        "place",
        "versions",
        col("holders").alias("sellers"),
        "first_from",
        "last_from",
    )


def history_timeline_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the independently versioned seller and delivery histories into one timeline per listing."""
    seller_history = _build_column_history(
        "seller_id", LISTING_EXTRACTS.read(spark, data_dir)
    )
    delivery_history = _build_column_history(
        "delivery", LISTING_DETAILS.read(spark, data_dir)
    )
    # A listing has at most one version per extract, so there are no hot keys to skew the join.
    return join_timelines(seller_history, delivery_history, LISTING.key, NO_HOT_KEYS)


def _build_column_history(column: str, extracts: DataFrame) -> DataFrame:
    states = get_accepted_states(
        extracts.select("extracted_at", "list_id", column), LISTING.key, "extracted_at"
    )
    return backfill(states, LISTING.key, [column], "extracted_at").select(
        "list_id", column, "valid_from", "valid_to"
    )
