"""Register files in the Spark catalog. All tables created here are external, so dropping one deletes no data."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rowtrail.sources.revisions import Buckets, Revision


class CatalogEntry:
    """The catalog view that exposes a stored table to SQL.

    Each data directory is a partition of an external table, and the view selects the published ones.
    Replacing the view switches all directories atomically, in any metastore.
    """

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self._spark = spark
        self._name = name
        self._location = location
        self._entered: dict[str, set[str]] = {}

    def point_at(self, revision: Revision) -> None:
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._name} AS {self._query(revision.folders(), revision)}"
        )

    def forget(self, folders: Sequence[str]) -> None:
        """Drop the catalog partitions of directories that are no longer read."""
        specs = ", ".join(
            f"PARTITION (_folder = {to_sql_literal(folder)})" for folder in folders
        )
        for table, registered_folders in self._entered.items():
            self._spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
            registered_folders.difference_update(folders)

    def drop(self) -> None:
        """Drop the view and the external tables it has used from the catalog."""
        self._spark.sql(f"DROP VIEW IF EXISTS {self._name}")
        while self._entered:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._entered.popitem()[0]}")

    def read_buckets(self, folders: Sequence[str], revision: Revision) -> DataFrame:
        """Read directories through the catalog, which is Spark's only source of bucketing metadata."""
        return self._spark.sql(self._query(folders, revision))

    def write_buckets(
        self, writer: DataFrameWriter, buckets: Buckets, folder: str
    ) -> None:
        """Write bucketed files through a staging table, since Spark only supports bucketed writes to tables."""
        staging_table = f"{self._name}__{uuid4().hex[:12]}"
        writer.bucketBy(buckets.number, *buckets.columns).saveAsTable(
            staging_table, "parquet", path=self._path(folder)
        )
        self._spark.sql(f"DROP TABLE {staging_table}")

    def _query(self, folders: Sequence[str], revision: Revision) -> str:
        table = self._external_table(revision)
        missing = [folder for folder in folders if folder not in self._entered[table]]
        if missing:
            specs = [
                f"PARTITION (_folder = {to_sql_literal(f)}) LOCATION {to_sql_literal(self._path(f))}"
                for f in missing
            ]
            self._spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")
            self._entered[table].update(missing)
        return f"SELECT * EXCEPT (_folder) FROM {table} WHERE _folder IN ({', '.join(map(to_sql_literal, folders or ['']))})"

    def _external_table(self, revision: Revision) -> str:
        """Get or create the external table, named by a hash of its DDL so schema changes never affect active readers."""
        ddl = f"({revision.schema.toDDL()}, _folder STRING) USING parquet PARTITIONED BY (_folder)"
        if buckets := revision.buckets:
            ddl += f" CLUSTERED BY (`{'`, `'.join(buckets.columns)}`) INTO {buckets.number} BUCKETS"
        ddl += f" LOCATION {to_sql_literal(self._location)}"
        table = f"{self._name}__{hashlib.sha256(ddl.encode()).hexdigest()[:12]}"
        if table not in self._entered:
            self._spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {ddl}")
            self._entered[table] = set()
        return table

    def _path(self, folder: str) -> str:
        return f"{self._location}/{folder}"


def register_files(
    spark: SparkSession, name: str, schema_ddl: str, location: str, file_format: str
) -> None:
    """Register files as an external table, replacing any existing external table with that name."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by a view or by a table that owns its files"
            )
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING {file_format} LOCATION {to_sql_literal(location)}"
    )


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
