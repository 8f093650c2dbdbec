from __future__ import annotations

import os
from pathlib import Path

import pytest

from rowtrail import Warehouse
from rowtrail.operators.skew import SMALL_INPUT_BYTES
from rowtrail.session import create_local_session
from tests.samples import LOW_SKEW_THRESHOLDS, override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # Use a zone with daylight saving time to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # DataFrames built in tests have no size statistics and would otherwise all be sampled for hot keys.
            SMALL_INPUT_BYTES: str(1 << 80),
            # Limit JIT optimisation, which makes thousands of tiny jobs finish faster.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the marketplace tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def small_keys_are_hot(spark):
    with override_spark_conf(spark, LOW_SKEW_THRESHOLDS):
        yield
