"""Storage for web pages as WARC records in seekable Zstandard bundles, with large payloads deduplicated.

An archive folder contains the ``.warc.zst`` files under ``bundles`` and a Parquet ``index`` that maps each record
id to its bundle, frame and offset within that frame.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, encode, length, sha1, when

from rowtrail.llm.files import create_file, open_file
from rowtrail.llm.groups import get_shuffle_partitions, with_group_totals
from rowtrail.llm.seekable import SeekableReader, SeekableWriter
from rowtrail.llm.tasks import map_rows
from rowtrail.llm.text import null_to_empty
from rowtrail.llm.warc_records import Record, format_record, parse_record
from rowtrail.sources.folders import Folder
from rowtrail.sources.scratch import temporary_copy

_INDEX_SCHEMA = "record_id STRING, page_id LONG, payload_record_id STRING, bundle STRING, frame INT, offset LONG, length LONG"
_RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, page_id LONG, url STRING, payload_digest STRING, payload_bytes LONG, "
    "refers_to LONG, payload BINARY"
)


def write_bundles(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 28,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for each (``page_id``, ``url``, ``html``) row and return the archive index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` gets the response
    record and the rest get revisit records. Records are compressed in frames of about ``frame_bytes``, and reading
    one record decompresses its whole frame. Bundles roll over at ``bundle_bytes`` on disk. The index is committed
    last so that a partially written archive cannot be read.

    Null HTML is stored as an empty payload, and an oversized payload gets its own frame. A null or empty URL is read
    back as null; spaces and control characters in URLs are percent-encoded. A page with a null id is always a
    response and is never referenced by a revisit. Duplicate rows are all written with the same record id. Empty input
    produces no bundles. Other columns are ignored.
    """
    folder = Folder(pages.sparkSession, location)
    bundles_dir = folder.path("bundles")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            bundle = f"{uuid4().hex}.warc.zst"
            with create_file(f"{bundles_dir}/{bundle}") as file:
                writer = SeekableWriter(file, frame_bytes)
                for row in chain([first_row], rows):
                    record = Record(**row)
                    content = format_record(record, warc_date)
                    frame_index, offset = writer.append(content)
                    record_location = {
                        "bundle": bundle,
                        "frame": frame_index,
                        "offset": offset,
                        "length": len(content),
                    }
                    yield _get_fields(
                        record, "record_id", "page_id", "payload_record_id"
                    ) | record_location
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()

    payload = encode(null_to_empty("html"), "UTF-8")
    payloads = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumns(
        {"payload_digest": sha1("payload"), "payload_bytes": length("payload")}
    )
    dedup_candidates = payloads.filter(
        col("payload_bytes") >= min_revisit_bytes
    ).select("page_id", "payload_digest")
    with temporary_copy(dedup_candidates, "digests") as digests, temporary_copy(
        _find_revisits(digests), "revisits"
    ) as revisits:
        records = payloads.join(revisits, ["page_id", "payload_digest"], "left")
        records = records.withColumn(
            "payload", when(col("refers_to").isNull(), col("payload"))
        )
        map_rows(records, write_partition, _INDEX_SCHEMA).write.parquet(
            folder.path("index")
        )
    return read_index(pages.sparkSession, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index of record locations. ``payload_record_id`` identifies the record that stores the payload."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        Folder(spark, location).path("index")
    )


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read all records frame by frame using each bundle's seek table, verifying payloads against their digests.

    Revisit records have a null ``payload`` but keep the digest and size of the original payload.
    """
    bundles_dir = Folder(spark, location).path("bundles")

    def scan_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_file(f"{bundles_dir}/{row['bundle']}") as file:
                reader = SeekableReader(file)
                for frame in map(reader.frame, range(reader.frames)):
                    offset = 0
                    while offset < len(frame):
                        record, offset = parse_record(frame, offset)
                        yield _record_to_row(record)

    bundle_names = read_index(spark, location).select("bundle").distinct()
    return map_rows(
        bundle_names.repartition(get_shuffle_partitions(spark)),
        scan_partition,
        _RECORD_SCHEMA,
    )


def fetch_records(location: str, record_ids: DataFrame) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``record_ids``. Only the required frames are read, once each."""
    bundles_dir = Folder(record_ids.sparkSession, location).path("bundles")

    def fetch_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for bundle, bundle_rows in groupby(rows, itemgetter("bundle")):
            with open_file(f"{bundles_dir}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_rows in groupby(
                    bundle_rows, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    yield from (
                        _record_to_row(parse_record(frame, row["offset"])[0])
                        for row in frame_rows
                    )

    entries = read_index(record_ids.sparkSession, location).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    entries = (
        entries.select("bundle", "frame", "offset")
        .repartition("bundle")
        .sortWithinPartitions("bundle", "frame")
    )
    return map_rows(entries, fetch_partition, _RECORD_SCHEMA)


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of a page with a higher id. ``refers_to`` is the highest such id."""
    aggregations = {
        "refers_to": (F.max("page_id"), F.max),
        "pages": (count("*"), F.sum),
    }
    duplicates = with_group_totals(
        digests, "payload_digest", "page_id", aggregations, having=col("pages") > 1
    )
    return duplicates.filter(col("page_id") < col("refers_to")).drop("pages").distinct()


def _record_to_row(record: Record) -> dict:
    return vars(record) | _get_fields(record, "record_id", "record_type")


def _get_fields(record: Record, *names: str) -> dict:
    return {name: getattr(record, name) for name in names}
