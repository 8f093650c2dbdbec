"""Warehouse layout: a root directory and the catalog schemas its tables are registered in."""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowtrail.sources.catalog import register_files, to_sql_literal
from rowtrail.sources.declared import Source
from rowtrail.sources.folders import Folder
from rowtrail.sources.quarantine import Quarantine
from rowtrail.sources.revisions import Buckets
from rowtrail.sources.scratch import new_scratch_location
from rowtrail.sources.tables import StoredTable
from rowtrail.sources.versions import VersionTable

RAW = "raw"
SNAPSHOT = "snapshot"
MODEL = "model"
QUARANTINE = "quarantine"
STREAMS = "streams"


class Warehouse:
    """Tables organized in layers. Table ``t`` in layer ``l`` is stored at ``<root>/l/t`` and registered as
    ``<name>_l.t``. A qualified name such as ``schema.t`` is registered as given.

    All state is stored in files. Opening a table registers it in the catalog, so a new session with an empty
    catalog resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "warehouse") -> None:
        self.spark = spark
        self.name = _identifier(name)
        self.root = Folder(spark, root).location
        self._schemas: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(
            spark,
            new_scratch_location(spark, "warehouse"),
            f"scratch_{uuid4().hex[:12]}",
        )

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with no in-memory state, as after a job restart."""
        return Warehouse(self.spark, self.root, self.name)

    def qualified_name(self, layer: str, table: str) -> str:
        """Return a table's qualified catalog name, creating its schema on first use."""
        explicit_schema, _, table = table.rpartition(".")
        schema = _identifier(explicit_schema or f"{self.name}_{layer}")
        if schema not in self._schemas:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {to_sql_literal(self.location(layer))}"
            )
            self._schemas.add(schema)
        return f"{schema}.{_identifier(table)}"

    def location(self, *segments: str) -> str:
        return "/".join((self.root, *segments))

    def table(
        self, layer: str, name: str, sorted_by: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(*self._place(layer, name), sorted_by)

    def stream_state(
        self, stream: str, name: str, sorted_by: Sequence[str]
    ) -> StoredTable:
        """Open a stream's state table. Only that stream reads it, so it is not registered in the catalog."""
        return StoredTable(
            self.spark, self.location(STREAMS, stream, name), sorted_by=sorted_by
        )

    def history(self, name: str, buckets: Buckets | None = None) -> VersionTable:
        return VersionTable(*self._place(SNAPSHOT, name), buckets=buckets)

    def dimension(self, name: str, buckets: Buckets | None = None) -> VersionTable:
        return VersionTable(*self._place(MODEL, name), buckets=buckets)

    def quarantine(self, name: str) -> Quarantine:
        """Open the quarantine table for ``name``. It always uses the warehouse's own schema."""
        return Quarantine(*self._place(QUARANTINE, name.replace(".", "__")))

    def register(
        self, layer: str, source: Source, data_dir: str, name: str | None = None
    ) -> str:
        """Register a source's files in place as an external table in ``layer``, and return its qualified name."""
        name = self.qualified_name(layer, name or source.name)
        location = Folder(self.spark, source.location(data_dir)).location
        register_files(self.spark, name, source.schema, location, source.format)
        return name

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a view from a SQL query over catalog tables, and return it as a DataFrame."""
        view = self.qualified_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return self.spark.table(view)

    def _place(self, layer: str, name: str) -> tuple[SparkSession, str, str]:
        return self.spark, self.location(layer, name), self.qualified_name(layer, name)


def _identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name
