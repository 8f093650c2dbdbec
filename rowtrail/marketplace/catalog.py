"""Registry of marketplace entry points, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowtrail.marketplace import (
    build,
    capacity,
    dimensions,
    listing_reports,
    listing_snapshots,
    quality,
    status_reports,
    status_snapshots,
    streams,
    tables,
    upkeep,
)

_MODULES = (
    build,
    status_snapshots,
    listing_snapshots,
    dimensions,
    tables,
    quality,
    upkeep,
    listing_reports,
    status_reports,
    capacity,
    streams,
)


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all public marketplace functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
