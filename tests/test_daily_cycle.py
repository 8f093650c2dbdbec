"""Tests the daily cycle on the sample dataset against a row-by-row reference implementation."""

from collections import Counter, defaultdict
from datetime import UTC
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from rowtrail.marketplace import project
from rowtrail.marketplace.dimensions import listing_daily_cycle
from rowtrail.sources.versions import CLOSED
from tests.samples import collect_multiset

TIMESTAMP_COLUMNS = ("row_updated_at", "valid_from", "valid_to")
COLUMNS = (
    "listing_key",
    "list_id",
    "seller_id",
    "event_id",
    "total_price",
    *TIMESTAMP_COLUMNS,
)


def to_local_time(utc_time):
    return utc_time and utc_time.replace(tzinfo=UTC).astimezone(
        ZoneInfo(project.LOCAL_ZONE)
    ).replace(tzinfo=None)


def expected_accepted_rows(rows):
    rows_by_key = defaultdict(set)
    for row in rows:
        rows_by_key[row["list_id"]].add(tuple(row.items()))
    return {
        key: dict(*distinct_rows)
        for key, distinct_rows in rows_by_key.items()
        if key is not None and len(distinct_rows) == 1
    }


def snapshot(history, source, run_at):
    open_versions = defaultdict(list)
    for version in history:
        if version["valid_to"] is None:
            open_versions[version["list_id"]].append(version)
    for key, row in source.items():
        changed_versions = [
            old
            for old in open_versions[key]
            if any(old[name] != row[name] for name in project.LISTING.type2)
        ]
        for version in changed_versions:
            version["valid_to"] = run_at
        if changed_versions or not open_versions[key]:
            timestamps = dict(zip(TIMESTAMP_COLUMNS, (run_at, run_at, None)))
            history.append(
                row
                | timestamps
                | {"listing_key": f"{key}-{to_local_time(run_at):%Y%m%d%H%M%S}"}
            )


def build(dimension, history, source, run_at):
    key_counts = Counter(version["listing_key"] for version in history)
    for version in history:
        key = version["listing_key"]
        if key is None or key_counts[key] > 1:
            continue
        row = version | {
            name: to_local_time(version[name]) for name in TIMESTAMP_COLUMNS
        }
        if old_row := dimension.get(key):
            current_row = source.get(version["list_id"], old_row)
            price_changed = current_row["total_price"] != old_row["total_price"]
            row["total_price"] = (old_row if old_row["valid_to"] else current_row)[
                "total_price"
            ]
            row["row_updated_at"] = (
                to_local_time(run_at)
                if price_changed and not version["valid_to"]
                else old_row["row_updated_at"]
            )
        dimension[key] = row


def test_daily_cycle_matches_reference_and_rewrites_closed_rows_only_once(
    spark, warehouse, data_root
):
    data_dir = str(data_root / "sf0.01")

    def read_rows(source):
        return pq.read_table(source.location(data_dir)).to_pylist()

    source_states = defaultdict(
        list, {project.SOURCES_AS_OF: read_rows(project.LISTING_SOURCE)}
    )
    for row in read_rows(project.LISTING_EXTRACTS):
        source_states[row.pop("extracted_at")].append(row)
    history = read_rows(project.LISTING_HISTORY)
    dimension = {row["listing_key"]: row for row in read_rows(project.LISTING_DIM)}
    for run_at in sorted(source_states):
        source = expected_accepted_rows(source_states[run_at])
        snapshot(history, source, run_at)
        build(dimension, history, source, run_at)

    expected = Counter(
        tuple(row[name] for name in COLUMNS) for row in dimension.values()
    )
    assert collect_multiset(listing_daily_cycle(spark, data_dir, warehouse)) == expected
    _, first_build, *_, last_build = warehouse.dimension("dim_listing").revisions()
    assert first_build.summary["ambiguous"] and set(
        first_build.folders([CLOSED])
    ) < set(last_build.folders([CLOSED]))
