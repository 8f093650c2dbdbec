import hashlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from rowtrail.llm.files import open_file
from rowtrail.llm.queries import PAGES, warc_round_trip
from rowtrail.llm.seekable import SeekableReader
from rowtrail.llm.statements import WARC_RECORDS
from rowtrail.llm.warc_bundles import (
    fetch_records,
    read_index,
    read_records,
    write_bundles,
)
from rowtrail.llm.warc_records import Record, format_record, parse_record
from tests.comparing import assert_matches_sql
from tests.llm.corpora import make_documents, generate_text
from tests.samples import collect_multiset

URL = "https://example.org/"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic test data: a page body and a URL that mimic WARC header syntax.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS_WITH_IDS = [
    *[(page_id, URL, LARGE) for page_id in range(40)],
    *[
        (page_id, f"{URL}{page_id}", generate_text(page_id, 300))
        for page_id in range(40, 80)
    ],
    *[
        (80, URL, SMALL),
        (81, URL, SMALL),
        (82, None, None),
        (83, "", ""),
        (84, f"{URL}ü a\r\nPage-ID: 1", FAKE_WARC_HEADER),
    ],
    (85, URL, generate_text(0, 50_000)),
]
ROWS = [
    *ROWS_WITH_IDS,
    (None, URL, LARGE),
    (39, URL, LARGE),
    (3, URL, LARGE),
    (3, URL, "another"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    pages_df = make_documents(ROWS, PAGES.schema)
    captured_at = datetime(2024, 5, 6, 12, tzinfo=UTC)
    write_bundles(
        pages_df,
        archive_dir,
        frame_bytes=6000,
        bundle_bytes=5000,
        captured_at=captured_at,
    )
    return archive_dir


def test_pages_round_trip_as_responses_or_revisits_of_max_page_id(spark, archive):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id not in (39, None)
        record_fields = (
            ("revisit", 39, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    records_df = read_records(spark, archive)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_multiset(records_df, *columns) == Counter(expected)
    urls = dict(collect_multiset(records_df, "page_id", "url").keys())
    assert [urls[page_id] for page_id in (81, 82, 83, 84)] == [
        URL,
        None,
        None,
        f"{URL}ü%20a%0D%0APage-ID:%201",
    ]


def test_index_locates_each_record_and_standard_zstd_decoder_reads_bundles(
    spark, archive
):
    index_rows = (
        read_index(spark, archive).orderBy("bundle", "frame", "offset").collect()
    )
    assert len({row.bundle for row in index_rows}) > 4 and any(
        row.frame and row.offset for row in index_rows
    )
    for bundle in Path(archive, "bundles").iterdir():
        with open_file(str(bundle)) as file:
            bundle_rows = [row for row in index_rows if row.bundle == bundle.name]
            records = [
                SeekableReader(file).frame(row.frame)[row.offset :][: row.length]
                for row in bundle_rows
            ]
        assert all(
            f"WARC-Record-ID: <{row.record_id}>".encode() in record
            for row, record in zip(bundle_rows, records)
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        assert (
            decompressed == b"".join(records)
            and b"WARC-Date: 2024-05-06T12:00:00Z" in decompressed
        )


def test_fetches_revisit_payload_by_record_id(spark, archive):
    record_ids_df = (
        read_index(spark, archive)
        .filter("page_id IN (5, 50)")
        .selectExpr("payload_record_id AS record_id")
    )
    fetched = set(
        collect_multiset(fetch_records(archive, record_ids_df), "page_id", "payload")
    )
    assert fetched == {(39, LARGE.encode()), (50, generate_text(50, 300).encode())}


def test_detects_corrupt_payload_and_missing_seek_table(tmp_path):
    record = format_record(
        Record(1, URL, hashlib.sha1(b"abc").hexdigest(), 3, None, b"abc"),
        "2024-05-06T12:00:00Z",
    )
    # Deliberately corrupted inputs: a modified payload and a bundle with no seek table.
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"\nabc", b"\nabd"), 0)
    (tmp_path / "cut").write_bytes(zstandard.compress(record))
    with open_file(str(tmp_path / "cut")) as file, pytest.raises(
        ValueError, match="seek table"
    ):
        SeekableReader(file)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_bundles(make_documents([], PAGES.schema), str(tmp_path)).isEmpty()
    assert read_records(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, data_root, tmp_path):
    sample_df = PAGES.read(spark, str(data_root / "sf0.001")).selectExpr(
        "page_id + 100 AS page_id", "url", "html"
    )
    sample_df.union(
        make_documents(ROWS_WITH_IDS, PAGES.schema).select(*sample_df.columns)
    ).write.parquet(PAGES.location(tmp_path))
    assert_matches_sql(
        warc_round_trip(spark, str(tmp_path)), WARC_RECORDS, str(tmp_path)
    )
