"""Merge-on-read state tables whose update cost scales with micro-batch size rather than table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit
from pyspark.sql.types import IntegralType, StringType

from rowtrail.sources.tables import StoredTable
from rowtrail.specs import exclude_fields

_FOLDERS_BEFORE_COMPACTION = 8
_KEY_BLOCKS = 4096
_KEY_RANGES = 32


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table: each batch appends deltas, which are aggregated by key at read time.

    Once the files have doubled in size, they are compacted to one row per key. On average each row is therefore
    rewritten at most a few times, and a read never aggregates much more than twice the compacted size.

    Attributes:
        table: Stores the deltas. It must already exist and should ideally be sorted by the key.
        key: The grouping columns.
        aggregates: The SQL aggregate for each non-key column. Each must be commutative and associative.
    """

    table: StoredTable
    key: Sequence[str]
    aggregates: Mapping[str, str]

    @classmethod
    def of_latest(
        cls, table: StoredTable, key: Sequence[str], sequence_col: str
    ) -> DeltaTable:
        """Build a table that keeps the row with the highest ``sequence_col`` for each key."""
        value_fields = exclude_fields(table.latest.schema, key)
        return cls(
            table,
            key,
            {
                field.name: f"max_by(`{field.name}`, `{sequence_col}`)"
                for field in value_fields
            },
        )

    @classmethod
    def of_sums(cls, table: StoredTable, key: Sequence[str]) -> DeltaTable:
        """Build a table that sums each non-key column by key."""
        types = {
            field.name: field.dataType.simpleString()
            for field in exclude_fields(table.latest.schema, key)
        }
        return cls(
            table,
            key,
            {
                name: f"CAST(sum(`{name}`) AS {data_type})"
                for name, data_type in types.items()
            },
        )

    def has_batch(self, batch_id: int) -> bool:
        return self.table.has_reached("batch", batch_id)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch by key and append it, skipping batches that are already committed."""
        if self.has_batch(batch_id):
            return
        table = self.table
        table.publish(
            table.draft(self.combined(df), replacing=()).with_progress(batch=batch_id)
        )
        has_many_folders = len(table.latest.folders()) >= _FOLDERS_BEFORE_COMPACTION
        if has_many_folders and table.size() >= 2 * table.progress.get(
            "folded_bytes", 0
        ):
            compacted = table.draft(
                self.combined(table.read().repartitionByRange(*self.key))
            )
            table.publish(compacted.with_progress(folded_bytes=table.size(compacted)))

    def read(self) -> DataFrame:
        """Read the table, merging the deltas into one row per key."""
        return self.combined(self.table.read())

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate a DataFrame with the table's schema to one row per key."""
        aggregates = [
            expr(aggregate).alias(name) for name, aggregate in self.aggregates.items()
        ]
        return df.groupBy(*self.key).agg(*aggregates).to(self.table.latest.schema)

    def query(self) -> str:
        """Return the SQL equivalent of ``read``, for use in a view."""
        columns = [
            f"{self.aggregates.get(name, f'`{name}`')} AS `{name}`"
            for name in self.table.latest.schema.names
        ]
        return f"SELECT {', '.join(columns)} FROM {self.table.name} GROUP BY ALL"


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter of a few ranges covering all values of ``column``, for data skipping on sorted Parquet files."""
    if not isinstance(df.select(column).schema[0].dataType, (IntegralType, StringType)):
        return lit(True)
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value == max_value or isinstance(min_value, str):
        return col(column).between(min_value, max_value)
    bucket = floor(col(column) / ((max_value - min_value) // _KEY_BLOCKS + 1))
    buckets_df = (
        df.dropna(subset=column).groupBy(bucket).agg(F.min(column), F.max(column))
    )
    bounds = sorted(min_max for _, *min_max in buckets_df.collect())
    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(widest_gaps[: _KEY_RANGES - 1]), len(bounds)]
    ranges = [
        f"`{column}` BETWEEN {bounds[start][0]} AND {bounds[end - 1][1]}"
        for start, end in pairwise(splits)
    ]
    return expr(" OR ".join(ranges))
