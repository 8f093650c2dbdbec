from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest

from rowtrail import ALL_COLUMNS, FAR_FUTURE, SnapshotJob, SnapshotSpec, SourceState
from rowtrail.operators.snapshot import (
    snapshot,
    compute_snapshot_changes,
    merge_snapshot_changes,
)
from rowtrail.sources.scratch import materialize
from tests.samples import (
    CLOCKS,
    ORDER_SCHEMA,
    T1,
    T2,
    T3,
    collect_multiset,
    make_extracts,
    table,
)

pytestmark = pytest.mark.usefixtures("spark")

STATUS = SnapshotSpec(key=["id"], tracked=["status"])
JAN = datetime(2023, 1, 31)
FEB = datetime(2023, 2, 1)
MAR = datetime(2023, 3, 1)
INTERVAL_COLUMNS = ("id", "status", "valid_from", "valid_to")


def build_history(spec, *states, schema=ORDER_SCHEMA):
    history_df = None
    for run_at, rows in zip(CLOCKS, states):
        history_df = materialize(
            snapshot(SourceState(table(schema, rows), run_at), history_df, spec),
            "history",
        )
    return history_df


def test_tracked_change_closes_old_version_at_new_valid_from():
    history_df = build_history(
        replace(STATUS, open_end=FAR_FUTURE),
        [(1, "pending", JAN)],
        [(1, "shipped", FEB)],
    )
    assert collect_multiset(history_df) == Counter(
        [
            (1, "pending", JAN, "680cc67e119960aed8ee569065778b32", T1, T1, T2),
            (1, "shipped", FEB, "b07243ba0f0fa1325697124a562dac10", T2, T2, FAR_FUTURE),
        ]
    )


def test_event_time_accepts_sql_expression():
    spec = replace(STATUS, event_time="updated_at + INTERVAL 1 DAY")
    history_df = build_history(
        spec, [(1, "pending", JAN)], [(1, "shipped", datetime(2023, 2, 28))]
    )
    assert collect_multiset(history_df, *INTERVAL_COLUMNS) == Counter(
        [(1, "pending", FEB, MAR), (1, "shipped", MAR, None)]
    )


def test_change_set_tags_change_types_and_merge_is_idempotent():
    spec = replace(STATUS, hard_deletes=True)
    history_df = build_history(spec, [(1, "a", JAN), (2, "a", JAN), (3, "a", JAN)])
    old_scd_ids = dict(history_df.select("id", "scd_id").collect())
    changes_df = compute_snapshot_changes(
        SourceState(table(ORDER_SCHEMA, [(1, "b", FEB), (3, "a", FEB)]), T2),
        history_df,
        spec,
    )
    assert collect_multiset(changes_df) == Counter(
        [
            ("insert", 1, "b", FEB, "b07243ba0f0fa1325697124a562dac10", T2, T2, None),
            ("update", 1, "b", FEB, old_scd_ids[1], T2, T2, T2),
            ("delete", 2, None, None, old_scd_ids[2], T2, T2, T2),
        ]
    )
    merged_df = merge_snapshot_changes(history_df, changes_df)
    assert collect_multiset(
        merge_snapshot_changes(merged_df, changes_df)
    ) == collect_multiset(merged_df)


def test_compares_all_open_versions_and_inserts_only_one():
    history_df = table(
        f"{ORDER_SCHEMA}, scd_id STRING, row_updated_at TIMESTAMP_NTZ, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
        [(1, status, JAN, status, T1, T1, None) for status in "abc"],
    )
    updated_df = snapshot(
        SourceState(table(ORDER_SCHEMA, [(1, "c", FEB)]), T2), history_df, STATUS
    )
    assert collect_multiset(updated_df, *INTERVAL_COLUMNS) == Counter(
        [(1, "a", T1, T2), (1, "b", T1, T2), (1, "c", T1, None), (1, "c", T2, None)]
    )


def test_nested_maps_are_compared_by_content(warehouse):
    schema = "id INT, tags ARRAY<STRUCT<pairs: MAP<STRING, INT>>>"
    job = SnapshotJob.open(
        warehouse, "tagged", SnapshotSpec(key=["id"], tracked=ALL_COLUMNS)
    )
    original = [("a", 1), ("b", 2)]
    reordered = [("b", 2), ("a", 1)]
    changed = [("a", 1), ("b", None)]
    states = {T1: [original, reordered], T2: [reordered], T3: [changed]}
    job.replay(
        make_extracts(
            schema,
            {
                run_at: [(1, [{"pairs": pairs}]) for pairs in maps]
                for run_at, maps in states.items()
            },
        )
    )
    assert collect_multiset(job.history.read(), "valid_from", "valid_to") == Counter(
        [(T1, T3), (T3, None)]
    )


def test_matches_columns_case_insensitively_and_widens_narrower_types():
    history_df = build_history(STATUS, [(1, "a", JAN), (2, "a", JAN)])
    source_df = table("ID INT, Status STRING", [(1, "a"), (2, "b")])
    updated_df = snapshot(
        SourceState(source_df, T2),
        history_df,
        SnapshotSpec(key=["Id"], tracked=["STATUS"]),
    )
    assert updated_df.dtypes == history_df.dtypes
    assert collect_multiset(updated_df, "id", "status", "updated_at") == Counter(
        [(1, "a", JAN), (2, "a", JAN), (2, "b", None)]
    )


def test_rejects_source_with_reserved_column_names():
    with pytest.raises(ValueError, match="valid_to"):
        build_history(
            STATUS,
            [(1, "a", JAN)],
            schema="id INT, status STRING, VALID_TO TIMESTAMP_NTZ",
        )


def compute_expected_versions(key, rows_by_run, spec):
    """Compute the expected SCD2 versions for one key by applying each run in order."""
    versions = []
    for run_at, rows in zip(CLOCKS, rows_by_run):
        latest = versions[-1] if versions else None
        is_open = latest is not None and latest["to"] == spec.open_end
        if not rows and is_open and spec.hard_deletes:
            latest["to"] = run_at
        if len(set(rows)) != 1 or (is_open and latest["status"] == rows[0][0]):
            continue
        status, updated_at = rows[0]
        valid_from = updated_at if spec.event_time else run_at
        if valid_from is None or (latest and valid_from <= latest["from"]):
            continue
        if is_open:
            latest["to"] = valid_from
        versions.append(
            {
                "status": status,
                "updated_at": updated_at,
                "from": valid_from,
                "to": spec.open_end,
            }
        )
    return [(key, *version.values()) for version in versions]


def run_with_change_sets(job, archive):
    job.create(archive.rows.drop(archive.clock))
    for state in job.pending(archive):
        job.history.overwrite(snapshot(state, job.history.read(), job.spec))


@pytest.mark.parametrize(
    "run", [SnapshotJob.catch_up, SnapshotJob.replay, run_with_change_sets]
)
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"hard_deletes": True, "open_end": FAR_FUTURE},
        {"event_time": "updated_at", "open_end": FAR_FUTURE},
        {"event_time": "updated_at", "hard_deletes": True},
    ],
    ids=lambda options: "+".join(options) or "plain",
)
def test_execution_modes_match_reference_for_all_four_run_sequences(
    warehouse, options, run
):
    spec = replace(STATUS, **options)
    absent = []
    duplicates = [("a", JAN)] * 2
    conflicting = [("a", JAN), ("a", None)]
    key_states = [
        absent,
        duplicates,
        conflicting,
        [("a", MAR)],
        [("b", FEB)],
        [(None, FEB)],
        [("b", None)],
    ]
    scenarios = list(enumerate(product(key_states, repeat=len(CLOCKS))))
    states = {
        run_at: [
            (key, *row) for key, rows_by_run in scenarios for row in rows_by_run[i]
        ]
        for i, run_at in enumerate(CLOCKS)
    }

    job = SnapshotJob.open(warehouse, "status", spec)
    run(job, make_extracts(ORDER_SCHEMA, states))

    expected = Counter(
        version
        for key, rows_by_run in scenarios
        for version in compute_expected_versions(key, rows_by_run, spec)
    )
    history_df = job.history.read()
    assert (
        collect_multiset(
            history_df, "id", "status", "updated_at", "valid_from", "valid_to"
        )
        == expected
    )
    assert len(collect_multiset(history_df, "scd_id")) == expected.total()
