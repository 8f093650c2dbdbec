"""Revision metadata: the manifest of a stored table's schema, data directories and progress."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql.types import StructType


class Buckets(NamedTuple):
    """A Spark bucket spec: rows are hashed on ``columns`` into ``number`` buckets."""

    columns: Sequence[str]
    number: int


@dataclass(frozen=True)
class Revision:
    """The manifest for one state of a stored table. An unpublished revision is called a draft.

    Attributes:
        number: The sequential revision number, starting at 1.
        schema: The table schema.
        written: The directory written by this revision, per partition.
        kept: The directories carried over from earlier revisions, per partition.
        buckets: The bucket spec shared by all these directories, if any.
        progress: Cumulative processing state, such as the last run. Later revisions inherit it.
        summary: A summary of the changes made by this revision only.
        absorbed: The IDs of the runs or batches applied by this revision only.
        retired: Directories removed from the table but retained for readers, with their removal timestamps.
    """

    number: int = 1
    schema: StructType = field(default_factory=StructType)
    written: Mapping[str, str] = field(default_factory=dict)
    kept: Mapping[str, list[str]] = field(default_factory=dict)
    buckets: Buckets | None = None
    progress: Mapping[str, Any] = field(default_factory=dict)
    summary: Mapping[str, Any] = field(default_factory=dict)
    absorbed: Sequence[str] = ()
    retired: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Revision:
        data = json.loads(text)
        buckets = Buckets(*data["buckets"]) if data["buckets"] else None
        return cls(
            **data | {"schema": StructType.fromJson(data["schema"]), "buckets": buckets}
        )

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @property
    def parts(self) -> list[str]:
        return sorted({*self.kept, *self.written})

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the directories of the given partitions, or of the whole table by default."""
        inherited = [
            (part, folder) for part, folders in self.kept.items() for folder in folders
        ]
        return [
            folder
            for part, folder in (*inherited, *self.written.items())
            if parts is None or part in parts
        ]

    def successor(self) -> Revision:
        """Return a draft of the next revision that references the same data."""
        inherited = {part: self.folders([part]) for part in self.parts}
        return replace(
            self,
            number=self.number + 1,
            written={},
            kept=inherited,
            summary={},
            absorbed=(),
        )

    def without_written(self, part: str) -> Revision:
        return replace(
            self,
            written={
                name: folder for name, folder in self.written.items() if name != part
            },
        )

    def with_progress(self, **progress: Any) -> Revision:
        return replace(self, progress={**self.progress, **progress})

    def with_summary(self, **summary: Any) -> Revision:
        return replace(self, summary=summary)

    def absorbing(self, *batch_ids: str) -> Revision:
        return replace(self, absorbed=batch_ids)
