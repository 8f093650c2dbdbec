"""DuckDB reference queries for the marketplace's results, run against views named after the input tables.

The queries deliberately use simple per-key windows and range joins to stay independent of the implementation of
the jobs they test. Each file in ``shared`` defines a CTE that other queries reference by name.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Load the complete SQL statement for each result, keyed by the name of the corresponding Spark function."""
    shared_ctes = _read_sql_files(files(__name__) / "shared")
    return {
        name: _prepend_ctes(query, shared_ctes)
        for name, query in _read_sql_files(files(__name__)).items()
    }


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    entries = sorted(
        (entry for entry in directory.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def _prepend_ctes(query: str, shared_ctes: dict[str, str]) -> str:
    referenced_ctes = [
        f"{name} AS (\n{subquery})"
        for name, subquery in shared_ctes.items()
        if name in query
    ]
    return (
        f"WITH {', '.join(referenced_ctes)}\nSELECT * FROM (\n{query})"
        if referenced_ctes
        else query
    )
