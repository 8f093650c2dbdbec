"""Input tables, declared by name and schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Source:
    """A source table stored at ``<data_dir>/<name>.<format>``, as a single file or a directory of files.

    The schema is a DDL string. Declaring it pins the columns that jobs see and avoids schema inference.
    """

    name: str
    schema: str
    format: str = "parquet"

    def location(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.{self.format}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return spark.read.load(self.location(data_dir), self.format, self.schema)

    def read_table(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the declared columns from a catalog table or view, keeping the catalog's data types."""
        return spark.table(table_name).select(*StructType.fromDDL(self.schema).names)

    def read_stream(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Stream the files that arrive in ``landing_dir`` or any of its subdirectories."""
        return spark.readStream.load(
            landing_dir, self.format, self.schema, recursiveFileLookup=True
        )
