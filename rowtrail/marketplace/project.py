"""Marketplace project configuration: input tables, history specs and time settings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rowtrail.functions.compare import differs, normalize_text
from rowtrail.functions.times import FAR_FUTURE, format_timestamp
from rowtrail.plans.feed_job import FeedSpec
from rowtrail.sources.declared import Source
from rowtrail.specs import DimensionSpec, SnapshotSpec

LOCAL_ZONE = "America/Montreal"

# UTC capture time of the live source tables, also used as the default timestamp for a single run.
SOURCES_AS_OF = datetime(2023, 3, 1, 12)

_LISTING_SCHEMA = (
    "list_id BIGINT, seller_id BIGINT, event_id BIGINT, total_price BIGINT"
)
_TIMESTAMP_SCHEMA = (
    "row_updated_at TIMESTAMP_NTZ, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)
STATUS_SCHEMA = "id BIGINT, status STRING, updated_at TIMESTAMP_NTZ"
STATUS_CHANGE_SCHEMA = f"{STATUS_SCHEMA}, change_id BIGINT, deleted BOOLEAN"

LISTING_SOURCE = Source("listing_source", _LISTING_SCHEMA)
LISTING_EXTRACTS = Source(
    "listing_extracts", f"{_LISTING_SCHEMA}, extracted_at TIMESTAMP_NTZ"
)
LISTING_RECOVERED = Source("listing_recovered", LISTING_EXTRACTS.schema)
LISTING_HISTORY = Source(
    "listing_history",
    f"scd_id STRING, listing_key STRING, {_LISTING_SCHEMA}, t1_key STRING, {_TIMESTAMP_SCHEMA}",
)
LISTING_DIM = Source(
    "listing_dim", f"listing_key STRING, {_LISTING_SCHEMA}, {_TIMESTAMP_SCHEMA}"
)
LISTING_DETAILS = Source(
    "listing_details",
    "list_id BIGINT, delivery STRING, seat STRUCT<section: STRING, row_label: STRING>, seat_numbers ARRAY<INT>, "
    "num_tickets INT, unit_price DECIMAL(12,2), notes STRING, extracted_at TIMESTAMP_NTZ",
)
TICKET_PURCHASES = Source(
    "ticket_purchases",
    "purchase_id BIGINT, list_id BIGINT, quantity INT, price_paid DECIMAL(12,2), "
    "purchased_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
)
STATUS_SOURCE = Source("status_source", f"{STATUS_SCHEMA}, carrier STRING")
STATUS_EXTRACTS = Source(
    "status_extracts", f"{STATUS_SCHEMA}, extracted_at TIMESTAMP_NTZ"
)
STATUS_HISTORY = Source(
    "status_history", f"scd_id STRING, {STATUS_SCHEMA}, {_TIMESTAMP_SCHEMA}"
)
STATUS_STAGED = Source(
    "status_staged",
    f"scd_id STRING, change_type STRING, {STATUS_SCHEMA}, {_TIMESTAMP_SCHEMA}",
)
STATUS_FEED = Source(
    "status_feed",
    f"change_id BIGINT, op STRING, {STATUS_SCHEMA}, received_at TIMESTAMP_NTZ",
)
STATUS_INSERTS = Source(
    "status_inserts", "id_text STRING, status_text STRING, updated_text STRING"
)

# A seller or event change creates a new listing version (Type 2); a price change overwrites the current one (Type 1).
LISTING = DimensionSpec(
    name="listing",
    key=["list_id"],
    type2=["seller_id", "event_id"],
    type1=["total_price"],
    zone=LOCAL_ZONE,
)

# A status change creates a new order version. updated_at is a payload column and does not set valid_from.
STATUS = SnapshotSpec(key=["id"], tracked=["status"], open_end=FAR_FUTURE)
STATUS_CHANGES = FeedSpec(key=["id"], values=["status", "updated_at"])


def normalized_status_differs(old: Column, new: Column) -> Column:
    """Return whether the status changed, ignoring case and leading or trailing spaces."""
    return differs(normalize_text(old["status"]), normalize_text(new["status"]))


def format_valid_to(versions: DataFrame) -> DataFrame:
    """Format ``valid_to`` as a string so the far-future sentinel is preserved when converting to pandas."""
    return versions.withColumn("valid_to", format_timestamp(col("valid_to")))
