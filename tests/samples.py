"""Small synthetic tables and shared test helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtrail import DimensionSpec, Extracts
from rowtrail.operators.skew import HOT_KEY_ROWS, SMALL_INPUT_BYTES

# Lower the thresholds so that keys with a few dozen rows trigger the skew handling meant for billions of rows.
LOW_SKEW_THRESHOLDS = {SMALL_INPUT_BYTES: "0", HOT_KEY_ROWS: "20"}

# Run timestamps in UTC, and the same instants in Montreal local time.
T1, T2, T3, T4 = CLOCKS = [datetime(2023, 3, day, 12) for day in (1, 2, 3, 4)]
L1, L2, L3, L4 = LOCAL_CLOCKS = [datetime(2023, 3, day, 7) for day in (1, 2, 3, 4)]

ORDER_SCHEMA = "id BIGINT, status STRING, updated_at TIMESTAMP_NTZ"
OFFER_SCHEMA = "id BIGINT, seller BIGINT, price BIGINT"
OFFER_SPEC = DimensionSpec(
    "offer", key=["id"], type2=["seller"], type1=["price"], zone="America/Montreal"
)


def table(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow so that tests do not wait for Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_extracts(
    schema: str, rows_by_timestamp: Mapping[datetime, Iterable[tuple]]
) -> Extracts:
    rows = [
        (*row, extracted_at)
        for extracted_at, extract_rows in rows_by_timestamp.items()
        for row in extract_rows
    ]
    return Extracts(table(f"{schema}, extracted_at TIMESTAMP_NTZ", rows))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def inject_failure(df: DataFrame) -> DataFrame:
    """Simulate a mid-write job failure: keep the schema, but raise when any row is evaluated."""
    return df.where(assert_true(rand() < 0, "stopped by the test").isNull())


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
