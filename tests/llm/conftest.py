import os

import pytest

from tests.samples import override_spark_conf


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark):
    """Use few shuffle partitions for speed and small Arrow batches to exercise batch boundaries."""
    with override_spark_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        },
    ):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
