"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the query result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"columns {_column_types(actual)} instead of {_column_types(expected)}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *[map(_round_floats, column.to_pylist()) for column in table.columns],
            strict=True,
        )
    )


def _round_floats(value: object) -> object:
    """Round floats to 13 significant digits, because the engines may sum them in different orders."""
    return float(f"{value:.13g}") if isinstance(value, float) else value
