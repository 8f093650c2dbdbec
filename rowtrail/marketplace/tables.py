"""Jobs for unversioned tables and views: inserts, updates, upserts and models with data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rowtrail.functions.times import FAR_FUTURE, timestamp_literal
from rowtrail.marketplace.project import (
    LISTING,
    LISTING_EXTRACTS,
    LISTING_SOURCE,
    STATUS_SCHEMA,
    STATUS_HISTORY,
    STATUS_INSERTS,
    STATUS_SOURCE,
)
from rowtrail.operators.checks import KEY_CHECKS, check_tables
from rowtrail.plans.table_changes import insert_values, update_table, upsert_table
from rowtrail.sources.warehouse import MODEL, RAW, SNAPSHOT, Warehouse

# Orders in these statuses are still waiting for the seller.
_PENDING_STATUSES = ("placed", "paid", "on_hold")


def append_typed_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert the staged string values into the typed status table, quarantining rows that do not match its schema."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(RAW, "status_typed")
    if not table.exists:
        table.create(STATUS_SCHEMA)
        table.append(STATUS_SOURCE.read(spark, data_dir).drop("carrier"))
    insert_values(
        table,
        STATUS_INSERTS.read(spark, data_dir),
        warehouse.quarantine("status_typed"),
    )
    return table.read().withColumn("updated_at", col("updated_at").cast("string"))


def update_where(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    idle_before: datetime = datetime(2023, 2, 24),
    expired_at: datetime = datetime(2023, 3, 1),
) -> DataFrame:
    """Expire pending orders that were last updated before ``idle_before``."""
    table = (warehouse or Warehouse.scratch(spark)).table(RAW, "status_source")
    table.seed(STATUS_SOURCE.read(spark, data_dir))
    is_idle = col("status").isin(*_PENDING_STATUSES) & (
        col("updated_at") < timestamp_literal(idle_before)
    )
    update_table(
        table,
        is_idle,
        {"status": lit("expired"), "updated_at": timestamp_literal(expired_at)},
    )
    return table.read()


def upsert_by_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest extract into a stored copy of the listing table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(RAW, "listing_source")
    extracts = LISTING_EXTRACTS.read(spark, data_dir)
    table.seed(LISTING_SOURCE.read(spark, data_dir))
    (latest_extracted_at,) = extracts.agg(F.max("extracted_at")).first()
    batch = extracts.filter(
        col("extracted_at") == timestamp_literal(latest_extracted_at)
    ).drop("extracted_at")
    upsert_table(table, batch, LISTING.key, warehouse.quarantine("listing_source"))
    return table.read()


def current_versions_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the open versions of the status history as a view that reflects later changes to the history."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = warehouse.register(SNAPSHOT, STATUS_HISTORY, data_dir)
    query = f"""
        SELECT scd_id, id, status, updated_at, valid_from
        FROM {history}
        WHERE valid_to = TIMESTAMP_NTZ '{FAR_FUTURE}'
    """
    return warehouse.publish_view(MODEL, "current_status", query)


def starter_models_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a table model and a downstream view model, and run data quality checks on both.

    The table contains the order IDs and two constant rows, 1 and null. Its ``not_null`` check is therefore
    expected to fail, which confirms that the checks detect bad data.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table_model = warehouse.table(MODEL, "first_model")
    table_model.overwrite(
        STATUS_SOURCE.read(spark, data_dir)
        .select("id")
        .union(spark.sql("VALUES (1), (NULL)"))
    )
    view_model = warehouse.publish_view(
        MODEL, "second_model", f"SELECT id FROM {table_model.name} WHERE id = 1"
    )
    checks = {"id": KEY_CHECKS}
    report = check_tables(
        {
            "first": (spark.table(table_model.name), checks),
            "second": (view_model, checks),
        }
    )
    return report.drop("column_name").withColumnsRenamed(
        {"table_name": "model", "table_rows": "model_rows"}
    )
