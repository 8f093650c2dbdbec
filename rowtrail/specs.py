"""Specifications for SCD Type 2 snapshots and hybrid dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from rowtrail.functions import keys
from rowtrail.functions.times import FAR_FUTURE

ALL_COLUMNS = ("*",)

# Metadata columns that a history table adds to the source columns.
TIMESTAMP_COLUMNS = ("row_updated_at", "valid_from", "valid_to")
VERSION_COLUMNS = ("scd_id", *TIMESTAMP_COLUMNS)


def select_fields(schema: StructType, names: Sequence[str]) -> list[StructField]:
    """Return the named fields of ``schema``. Matching is case-insensitive, as in Spark."""
    fields_by_name = {field.name.lower(): field for field in schema}
    missing = [name for name in names if name.lower() not in fields_by_name]
    if missing:
        raise ValueError(
            f"no column {', '.join(missing)} among {', '.join(schema.names)}"
        )
    return [fields_by_name[name.lower()] for name in names]


def exclude_fields(schema: StructType, names: Sequence[str]) -> list[StructField]:
    """Return the fields of ``schema`` that are not in ``names``, preserving schema order."""
    excluded = {name.lower() for name in names}
    return [field for field in schema if field.name.lower() not in excluded]


@dataclass(frozen=True)
class SnapshotSpec:
    """Configuration for the SCD Type 2 history of a source.

    Attributes:
        key: The columns that identify a source row.
        tracked: The columns whose changes create a new version, or ``ALL_COLUMNS`` for all non-key columns.
        event_time: A SQL expression over the source that gives a version's effective time as a UTC
            ``timestamp_ntz``. Defaults to the run timestamp.
        hard_deletes: Whether to close a version when its key is deleted from the source.
        open_end: The ``valid_to`` of open versions: ``None`` or ``FAR_FUTURE``.
        changed: A custom change detection predicate. Receives the open version and the source row as structs.
        version_id: Builds ``scd_id`` from the key columns and the start time. Must be unique per combination.
        captured: Takes the run timestamp and returns extra columns to compute once, when a version is created.
        key_expression: A SQL expression that computes the key for both source rows and stored versions. If set,
            ``key`` holds a single alias for the result, which must not be a source column and is not stored.
    """

    key: Sequence[str]
    tracked: Sequence[str]
    event_time: str | None = None
    hard_deletes: bool = False
    open_end: datetime | None = None
    changed: Callable[[Column, Column], Column] | None = None
    version_id: Callable[[Sequence[Column], Column], Column] = keys.version_id
    captured: Callable[[Column], Mapping[str, Column]] | None = None
    key_expression: str | None = None

    def __post_init__(self) -> None:
        _freeze_columns(self, "key", "tracked")
        _validate_open_marker(self.open_end)
        if self.key_expression and len(self.key) > 1:
            raise ValueError("a key expression takes one name in key")

    def key_values(self) -> list[Column]:
        """Return the key expressions for a source row or version, named according to ``key``."""
        return (
            [expr(self.key_expression).alias(*self.key)]
            if self.key_expression
            else list(map(col, self.key))
        )

    def with_key(self, df: DataFrame) -> DataFrame:
        """Add the computed key column to ``df`` if ``key_expression`` is set."""
        if not self.key_expression:
            return df
        if len(exclude_fields(df.schema, self.key)) < len(df.columns):
            raise ValueError(
                f"{self.key[0]} is a column already; choose another name for the key expression"
            )
        return df.select("*", *self.key_values())

    def tracked_fields(self, source_schema: StructType) -> list[StructField]:
        """Return the tracked fields of the source schema."""
        if tuple(self.tracked) == ALL_COLUMNS:
            return exclude_fields(source_schema, self.key)
        return select_fields(source_schema, self.tracked)


@dataclass(frozen=True)
class DimensionSpec:
    """Configuration for a hybrid dimension: Type 2 changes create a version, Type 1 changes overwrite the open one.

    Attributes:
        name: The prefix of the human-readable version key column, ``<name>_key``.
        key: The columns that identify a source row.
        type2: The columns whose changes create a new version.
        type1: The columns that are overwritten together and share one audit timestamp.
        zone: The time zone of the dimension's timestamps.
        hard_deletes: Whether to close a version when its key is deleted from the source.
        open_end: The ``valid_to`` of open versions. It is never converted to ``zone``.
        keyed_by_version_id: Key the table by ``scd_id`` instead of the human-readable key. Use this when
            two runs may share the same local second, as they can when daylight saving time ends.
        event_time: A version's effective time, as in ``SnapshotSpec``. A change rejected for its event time
            overwrites nothing. Human-readable keys and audit timestamps still use the run timestamp.
        changed: A custom change detection predicate, as in ``SnapshotSpec``.
        version_id: A custom version ID function, as in ``SnapshotSpec``.
    """

    name: str
    key: Sequence[str]
    type2: Sequence[str]
    type1: Sequence[str]
    zone: str = "UTC"
    hard_deletes: bool = False
    open_end: datetime | None = None
    keyed_by_version_id: bool = False
    event_time: str | None = None
    changed: Callable[[Column, Column], Column] | None = None
    version_id: Callable[[Sequence[Column], Column], Column] = keys.version_id

    def __post_init__(self) -> None:
        _freeze_columns(self, "key", "type2", "type1")
        _validate_open_marker(self.open_end)
        names = [name.lower() for name in (*self.key, *self.type2, *self.type1)]
        if len(set(names)) < len(names):
            raise ValueError("a column can be only one of key, type2 and type1")

    @property
    def version_key(self) -> str:
        """The name of the human-readable version key column."""
        return f"{self.name}_key"

    @property
    def row_key(self) -> str:
        """The name of the dimension's upsert key column."""
        return "scd_id" if self.keyed_by_version_id else self.version_key

    @property
    def snapshot(self) -> SnapshotSpec:
        """The spec of the underlying history, which also stores the version key and a Type 1 fingerprint."""
        return SnapshotSpec(
            key=self.key,
            tracked=self.type2,
            event_time=self.event_time,
            hard_deletes=self.hard_deletes,
            open_end=self.open_end,
            changed=self.changed,
            version_id=self.version_id,
            captured=self._captured,
        )

    def _captured(self, run_at: Column) -> dict[str, Column]:
        return {
            self.version_key: keys.version_key(self.key, run_at, self.zone),
            "t1_key": keys.fingerprint(self.type1),
        }


def _freeze_columns(spec: SnapshotSpec | DimensionSpec, *options: str) -> None:
    """Validate the column name lists and convert them to tuples so that the spec is hashable."""
    for option in options:
        names = getattr(spec, option)
        if isinstance(names, str) or not names:
            raise ValueError(
                f"{option} must be a non-empty list of column names, not {names!r}"
            )
        object.__setattr__(spec, option, tuple(names))


def _validate_open_marker(open_end: datetime | None) -> None:
    if open_end not in (None, FAR_FUTURE):
        raise ValueError(f"open_end must be None or FAR_FUTURE, not {open_end!r}")
