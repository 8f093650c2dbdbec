"""Parquet tables updated with the write-audit-publish pattern.

Spark cannot merge into Parquet, and overwriting a directory that the same job reads destroys its data. Instead,
a job writes to a new directory, validates the output, and then publishes a small manifest listing the table's
directories. Until then, readers and restarted jobs see the previous revision.

A table is split into named partitions (``parts``), such as ``open`` and ``closed``. A write overwrites some
partitions and appends to the others, so its cost scales with the partitions it touches rather than table size.

A directory removed from the table stays readable for ``spark.rowtrail.retentionHours``. The first publish after
that drops it from the catalog, and deletes it if the current run wrote it. ``expired_locations`` lists the rest.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rowtrail.errors import ConcurrentWrite
from rowtrail.functions.types import widen_schema
from rowtrail.sources.catalog import CatalogEntry
from rowtrail.sources.folders import Folder
from rowtrail.sources.revisions import Buckets, Revision
from rowtrail.specs import exclude_fields

# Partition column. Values are short labels of letters, digits and dashes. It is not stored in the data files.
PART = "_part"
RETENTION_HOURS = "spark.rowtrail.retentionHours"
# Once a partition has more directories than this, the smaller half of them are compacted into one.
MAX_FOLDERS = 16

_LOG = logging.getLogger(__name__)
_REVISIONS_DIR = "revisions"
_DEFAULT_PART = "all"
_WRITE_OPTIONS = {
    # The revision file makes _SUCCESS redundant, and unique version IDs gain nothing from dictionary encoding.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "parquet.enable.dictionary#scd_id": "false",
}


class StoredTable:
    """A single-writer table at a storage location. If given a name, it is also registered in the Spark catalog.

    ``sorted_by`` optionally sorts the data files, enabling Parquet data skipping for filters on those columns.
    ``buckets`` takes effect on the next full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        sorted_by: Sequence[str] = (),
        buckets: Buckets | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self._sorted_by = list(sorted_by)
        self._buckets = buckets
        self._folder = Folder(spark, location)
        self._entry = CatalogEntry(spark, name, self._folder.location) if name else None
        self._latest: Revision | None = None
        revision_files = [
            entry
            for entry in self._folder.names(_REVISIONS_DIR)
            if entry.endswith(".json")
        ]
        if revision_files:
            self._latest = self.revision(int(revision_files[-1].removesuffix(".json")))
            if self._entry:
                self._entry.point_at(self._latest)

    @property
    def latest(self) -> Revision | None:
        """The latest published revision, or ``None`` if nothing has been published."""
        while self._folder.exists(_revision_path(_next_revision_number(self._latest))):
            self._latest = self.revision(_next_revision_number(self._latest))
        return self._latest

    @property
    def exists(self) -> bool:
        return self.latest is not None

    @property
    def is_empty(self) -> bool:
        """Whether the table has no data files."""
        latest = self.latest
        return latest is None or not latest.folders()

    @property
    def progress(self) -> Mapping[str, Any]:
        latest = self.latest
        return latest.progress if latest else {}

    @property
    def buckets(self) -> Buckets | None:
        """The table's current bucket spec, or the one its first write will use."""
        return (
            self._buckets
            if self.is_empty and self._buckets
            else self.latest and self.latest.buckets
        )

    def is_bucketed_by(self, columns: Sequence[str]) -> bool:
        buckets = self.buckets
        return bool(buckets) and list(buckets.columns) == list(columns)

    def size(self, revision: Revision | None = None) -> int:
        """Return the size in bytes of a revision or draft, by default the latest published revision."""
        return sum(map(self._folder.size, (revision or self.latest).folders()))

    def has_reached(self, progress_key: str, position: int | str) -> bool:
        """Return whether the progress published under ``progress_key`` is at or past ``position``."""
        last_position = self.progress.get(progress_key)
        return last_position is not None and last_position >= position

    def revision(self, number: int) -> Revision:
        return Revision.from_json(self._folder.read_text(_revision_path(number)))

    def revisions(self, after: int = 0) -> list[Revision]:
        """Return the published revisions numbered higher than ``after``, oldest first."""
        return [
            self.revision(number)
            for number in range(after + 1, _next_revision_number(self.latest))
        ]

    def read(
        self, parts: Collection[str] | None = None, revision: Revision | None = None
    ) -> DataFrame:
        """Read some or all partitions of a revision or draft, by default the latest published revision."""
        revision = revision or self.latest
        if revision is None:
            raise FileNotFoundError(
                f"nothing has been published at {self._folder.location}"
            )
        return self._read_folders(revision.folders(parts), revision)

    def read_log(self, schema: str) -> DataFrame:
        """Return one row per published revision, with the ``Revision`` fields in the DDL string ``schema``."""
        return self.spark.read.json(
            self._folder.make(_REVISIONS_DIR), schema, pathGlobFilter="*.json"
        )

    def draft(
        self,
        df: DataFrame,
        replacing: Collection[str] | None = None,
        buckets: Buckets | None = None,
        in_buckets: bool = False,
    ) -> Revision:
        """Write the next revision without publishing it.

        Args:
            df: The rows to write, partitioned by the ``_part`` column if present. May include new columns.
            replacing: The partitions to overwrite. Defaults to all of them; pass ``()`` to append.
            buckets: A new bucket spec, applied only on a full overwrite. Defaults to the table's own spec.
            in_buckets: Whether ``df`` comes from a join on the table's bucket columns, so the shuffle can be skipped.
        """
        latest = self.latest
        base = latest.successor() if latest else Revision()
        kept = {
            part: folders
            for part, folders in base.kept.items()
            if replacing is not None and part not in replacing
        }
        if kept:
            df = _cast_to_stored_types(df, base.schema)
        schema = StructType(exclude_fields(df.schema, [PART])).toNullable()
        if replacing is not None:
            schema = StructType([*schema, *exclude_fields(base.schema, schema.names)])
        buckets = base.buckets if kept else buckets or self._buckets or base.buckets
        if buckets and not self._entry:
            raise ValueError("only a table with a name in the catalog can be bucketed")
        if buckets and not in_buckets:
            df = df.repartition(buckets.number, *buckets.columns)
        return self._write(df, replace(base, schema=schema, kept=kept, buckets=buckets))

    def publish(self, draft: Revision) -> None:
        """Commit a draft's data and progress together as the table's latest revision."""
        now, active = time.time(), set(draft.folders())
        removed = (
            [folder for folder in self._latest.folders() if folder not in active]
            if self._latest
            else []
        )
        retention_cutoff = now - 3600 * float(
            self.spark.conf.get(RETENTION_HOURS, "24")
        )
        expired = [
            folder
            for folder, retired_at in draft.retired.items()
            if retired_at < retention_cutoff
        ]
        retired = {
            folder: retired_at
            for folder, retired_at in draft.retired.items()
            if retired_at >= retention_cutoff
        }
        revision = replace(draft, retired=retired | dict.fromkeys(removed, now))
        try:
            self._folder.create_text(_revision_path(draft.number), revision.to_json())
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"{self._folder.location} already has revision {draft.number}"
            ) from error
        _LOG.info(
            "published revision %d of %s %s",
            draft.number,
            self.name or self._folder.location,
            draft.summary,
        )
        self._latest = revision
        if self._entry:
            self._entry.point_at(revision)
        self._expire(expired)
        self._merge_small_folders()

    def discard(self, draft: Revision) -> None:
        """Delete the files this instance wrote for a draft that will not be published."""
        self._expire(list(draft.written.values()))

    def unless_same(self, draft: Revision) -> Revision:
        """Replace a draft known to change no rows with one that reuses the published files, if the schemas match."""
        latest = self.latest
        if latest is None or latest.schema != draft.schema:
            return draft
        self.discard(draft)
        return replace(
            latest.successor(), progress=draft.progress, summary=draft.summary
        )

    def widen(self, incoming_schema: StructType) -> None:
        """Rewrite the table with wider types if rows with ``incoming_schema`` would otherwise lose precision."""
        latest = self.latest
        if (
            latest
            and (widened_schema := widen_schema(latest.schema, incoming_schema))
            != latest.schema
        ):
            self.publish(
                self.draft(self._divided(widened_schema)).with_progress(
                    **latest.progress
                )
            )

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist. The schema may be a DDL string."""
        if not self.exists:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self.publish(Revision(schema=parsed_schema.toNullable()))

    def seed(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists:
            self.overwrite(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        self.publish(self.draft(df))

    def append(self, df: DataFrame) -> None:
        self.publish(self.draft(df, replacing=()))

    def consolidate(self, buckets: Buckets | None = None) -> None:
        """Compact the table into one directory per partition.

        If ``buckets`` is given, the table stays bucketed from then on, so joins on those columns do not shuffle it.
        """
        self.publish(self.draft(self._divided(self.latest.schema), buckets=buckets))

    def expired_locations(self) -> list[str]:
        """List orphaned and expired paths left by failed writes and earlier runs. They are safe to delete."""
        latest = self.latest
        prefixes = {entry: entry.partition("-")[0] for entry in self._folder.names("")}
        finished = [
            entry
            for entry, prefix in prefixes.items()
            if prefix.isdigit() and int(prefix) <= latest.number
        ]
        folders = {
            folder
            for entry in finished
            for folder in self._part_folders(entry).values() or [entry]
        }
        return [
            self._folder.path(folder)
            for folder in sorted(folders.difference(latest.folders(), latest.retired))
        ]

    def leave_catalog(self) -> None:
        if self._entry:
            self._entry.drop()

    def _write(self, df: DataFrame, draft: Revision) -> Revision:
        """Write ``df`` to a new directory and record each partition's path in the draft."""
        folder = self._folder.reserve(str(draft.number))
        is_partitioned = PART in df.columns
        if self._sorted_by:
            df = df.sortWithinPartitions(*[PART] * is_partitioned, *self._sorted_by)
        writer = (df.write.partitionBy(PART) if is_partitioned else df.write).options(
            **_WRITE_OPTIONS
        )
        if draft.buckets:
            self._entry.write_buckets(writer, draft.buckets, folder)
        else:
            writer.parquet(self._folder.path(folder))
        return replace(
            draft,
            written=(
                self._part_folders(folder)
                if is_partitioned
                else {_DEFAULT_PART: folder}
            ),
        )

    def _divided(self, schema: StructType) -> DataFrame:
        """Read all rows, cast them to ``schema`` and add the partition column."""
        parts = self.latest.parts or [_DEFAULT_PART]
        return reduce(
            DataFrame.union,
            [
                self.read([part]).to(schema).withColumn(PART, lit(part))
                for part in parts
            ],
        )

    def _merge_small_folders(self) -> None:
        """Compact small directories so that appends do not accumulate them. Large ones are rarely rewritten."""
        base = self._latest.successor()
        target_part = next(
            (part for part, folders in base.kept.items() if len(folders) > MAX_FOLDERS),
            None,
        )
        if target_part:
            folders = sorted(
                base.kept[target_part], key=self._folder.size, reverse=True
            )
            df = self._read_folders(folders[MAX_FOLDERS // 2 :], base)
            if base.buckets:
                df = df.repartition(base.buckets.number, *base.buckets.columns)
            elif self._sorted_by:
                df = df.repartitionByRange(*self._sorted_by)
            draft = replace(
                base, kept={**base.kept, target_part: folders[: MAX_FOLDERS // 2]}
            )
            self.publish(
                self._write(df.withColumn(PART, lit(target_part)), draft).with_progress(
                    **base.progress
                )
            )

    def _part_folders(self, folder: str) -> dict[str, str]:
        entries = [
            entry
            for entry in self._folder.names(folder)
            if entry.startswith(f"{PART}=")
        ]
        return {
            entry.removeprefix(f"{PART}="): f"{folder}/{entry}" for entry in entries
        }

    def _read_folders(self, folders: Sequence[str], revision: Revision) -> DataFrame:
        """Read directories with the revision's schema. Columns added after a directory was written read as null."""
        if revision.buckets and self._entry:
            return self._entry.read_buckets(folders, revision)
        return self.spark.read.schema(revision.schema).parquet(
            *map(self._folder.path, folders)
        )

    def _expire(self, folders: Sequence[str]) -> None:
        if folders and self._entry:
            self._entry.forget(folders)
        for folder in folders:
            self._folder.release(folder)


def _cast_to_stored_types(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Cast columns as an INSERT would, so that old and new directories can be read with one schema."""
    incoming_schema = df.schema.toNullable()
    stored_fields = {field.name.lower(): field for field in stored_schema}
    target_schema = StructType(
        [stored_fields.get(field.name.lower(), field) for field in incoming_schema]
    )
    return df if target_schema == incoming_schema else df.to(target_schema)


def _next_revision_number(revision: Revision | None) -> int:
    return revision.number + 1 if revision else 1


def _revision_path(number: int) -> str:
    return f"{_REVISIONS_DIR}/{number:010d}.json"
