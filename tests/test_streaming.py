import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from rowtrail.marketplace import sql, streams
from rowtrail.marketplace.project import (
    LISTING_EXTRACTS,
    LISTING_HISTORY,
    STATUS_FEED,
    TICKET_PURCHASES,
    format_valid_to,
)
from rowtrail.sources.warehouse import RAW, SNAPSHOT
from rowtrail.streaming.deltas import build_range_filter
from rowtrail.streaming.inbox import Inbox
from tests.comparing import assert_matches_sql
from tests.samples import T1, T2, T3, collect_multiset, table

STATEMENTS = sql.load_statements()
START = datetime(2023, 2, 27)


def make_edge_case_feed():
    """Generate synthetic CDC events with nulls, tied timestamps, widely spaced IDs and one hot key."""
    rng = random.Random(4)
    return [
        (
            change_id,
            rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            rng.choice([1, 1, None, 2**24 + 1, rng.randrange(2, 30)]),
            rng.choice(["paid", "packed", None]),
            rng.choice([None, *[START + timedelta(hours=rng.randrange(90))] * 9]),
            START + timedelta(hours=rng.randrange(90), minutes=rng.choice([0, 30])),
        )
        for change_id in range(300)
    ]


def simulate_crash(_):
    raise InterruptedError("stopped by the test")


def stream_with_a_crash(warehouse, source, rows, make_sink, get_last_table):
    """Stream shuffled, partly duplicated rows, failing the second micro-batch just before its last table is published."""
    rng = random.Random(5)
    shuffled_rows = rng.sample(rows + rows[::4], k=len(rows + rows[::4]))
    table(source.schema, shuffled_rows).write.parquet(source.location(warehouse.root))

    for batch_id in range(3):
        reopened_warehouse = warehouse.reopened()
        inbox = Inbox(reopened_warehouse, "trial", source)
        sink = make_sink(reopened_warehouse)
        inbox.deliver(table(source.schema, shuffled_rows[batch_id::3]))
        if batch_id == 1:
            get_last_table(sink).publish = simulate_crash
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                inbox.drain(sink)
        else:
            inbox.drain(sink)
    # Spark also replays a micro-batch if it fails after the sink write but before the checkpoint commit.
    sink(table(source.schema, shuffled_rows[2::3]), 2)
    return sink


def result(warehouse, layer, name):
    return warehouse.spark.table(warehouse.qualified_name(layer, name))


def local_folder(warehouse):
    return warehouse.root.removeprefix("file:")


def test_mirror_tolerates_reordering_duplicates_and_crashes(warehouse):
    feed = make_edge_case_feed()
    sink = stream_with_a_crash(
        warehouse,
        STATUS_FEED,
        feed,
        streams.status_mirror_sink,
        lambda s: s.mirror.table,
    )
    mirror_df = result(warehouse, RAW, "status_current")
    assert_matches_sql(
        mirror_df, STATEMENTS["stream_status_current"], local_folder(warehouse)
    )
    assert sink.quarantine.read().count() == sum(
        row[2] is None for row in feed + feed[::4]
    )


def test_event_history_tolerates_reordering_duplicates_and_crashes(
    warehouse, small_keys_are_hot
):
    stream_with_a_crash(
        warehouse,
        STATUS_FEED,
        make_edge_case_feed(),
        streams.status_history_sink,
        lambda s: s.history.table,
    )
    history_df = format_valid_to(result(warehouse, SNAPSHOT, "status_events"))
    assert_matches_sql(
        history_df, STATEMENTS["stream_status_history"], local_folder(warehouse)
    )


def test_feed_checks_tolerate_reordering_duplicates_and_crashes(warehouse):
    sink = stream_with_a_crash(
        warehouse,
        STATUS_FEED,
        make_edge_case_feed(),
        streams.feed_checks_sink,
        lambda s: s.ledger,
    )
    assert_matches_sql(
        sink.totals.read(), STATEMENTS["stream_feed_checks"], local_folder(warehouse)
    )


def test_revenue_tolerates_reordering_duplicates_and_crashes(warehouse):
    rng = random.Random(6)
    versions = [
        ("a", "a", 1, 1, 10, 0, "", T1, T1, T2),
        ("b", "b", 1, 1, 20, 0, "", T2, T2, None),
    ]
    history_df = table(LISTING_HISTORY.schema, versions)
    history_df.write.parquet(LISTING_HISTORY.location(warehouse.root))
    purchases = [
        (
            purchase_id,
            rng.choice([1, 1, 2, None]),
            rng.choice([2, None]),
            rng.choice([Decimal("9999999999.99"), Decimal("-0.01"), None]),
            rng.choice([None, *[START + timedelta(hours=rng.randrange(150))] * 9]),
            START,
        )
        for purchase_id in range(200)
    ]

    def make_sink(reopened_warehouse):
        return streams.event_revenue_sink(reopened_warehouse, history_df)

    sink = stream_with_a_crash(
        warehouse, TICKET_PURCHASES, purchases, make_sink, lambda s: s.ledger
    )
    assert_matches_sql(
        sink.totals.read(),
        STATEMENTS["stream_purchase_revenue"],
        local_folder(warehouse),
    )


def test_dimension_recovers_from_crash_between_history_and_dimension_writes(warehouse):
    batches = [
        [(1, 5, 1, 10, T1), (None, 5, 1, 10, T1)],
        [(1, 6, 1, 10, T2), (1, 6, 1, 20, T3), (2, 5, 1, 10, T3)],
    ]
    table(LISTING_EXTRACTS.schema, batches[0] + batches[1]).write.parquet(
        LISTING_EXTRACTS.location(warehouse.root)
    )
    inbox = Inbox(warehouse, "trial", LISTING_EXTRACTS)
    sink = streams.listing_dimension_sink(warehouse)
    inbox.deliver(table(LISTING_EXTRACTS.schema, batches[0]))
    inbox.drain(sink)
    inbox.deliver(table(LISTING_EXTRACTS.schema, batches[1]))
    sink.job.dimension.publish = simulate_crash
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        inbox.drain(sink)

    resumed_sink = streams.listing_dimension_sink(warehouse.reopened())
    inbox.drain(resumed_sink)
    dimension_df = resumed_sink.job.dimension.read().drop("scd_id")
    assert_matches_sql(
        dimension_df, STATEMENTS["listing_dimension_job"], local_folder(warehouse)
    )


def make_updates(change_ids, num_keys):
    timestamps = {
        change_id: START + timedelta(seconds=change_id) for change_id in change_ids
    }
    return table(
        STATUS_FEED.schema,
        [
            (i, "update", i % num_keys, f"status {i}", ts, ts)
            for i, ts in timestamps.items()
        ],
    )


@pytest.mark.parametrize(
    ("make_sink", "tables_of"),
    [
        (streams.status_mirror_sink, lambda sink: [sink.mirror.table]),
        (streams.status_history_sink, lambda sink: [sink.history.table, sink.log]),
        (streams.feed_checks_sink, lambda sink: [sink.totals.table, sink.ledger]),
    ],
)
def test_small_batch_appends_few_rows_without_rewriting_files(
    warehouse, make_sink, tables_of
):
    sink = make_sink(warehouse)
    sink(make_updates(range(3000), 1000), 0)
    baselines = [
        (set(sink_table.read().inputFiles()), sink_table.read().count())
        for sink_table in tables_of(sink)
    ]
    sink(make_updates(range(3000, 3010), 1000), 1)
    for sink_table, (files, row_count) in zip(tables_of(sink), baselines, strict=True):
        assert (
            files < set(sink_table.read().inputFiles())
            and row_count < sink_table.read().count() <= row_count + 20
        )


def test_delta_compaction_bounds_folder_and_row_counts(warehouse):
    sink = streams.status_mirror_sink(warehouse)
    for batch_id in range(10):
        sink(make_updates(range(5 * batch_id, 5 * batch_id + 5), 5), batch_id)
    assert (
        len(sink.mirror.table.latest.folders()) == 3
        and sink.mirror.table.read().count() == 15
    )
    assert collect_multiset(
        result(warehouse, RAW, "status_current"), "change_id"
    ).keys() == set(zip(range(45, 50)))


def test_range_filter_keeps_batch_values_and_prunes_distant_rows(spark):
    batch_df = table(
        "id BIGINT", zip([-5, 7, 500_000, *range(990_000, 990_400, 3), None])
    )
    filtered_df = spark.range(-1000, 1_000_000).filter(
        build_range_filter(batch_df, "id")
    )
    assert (
        collect_multiset(batch_df.dropna()) <= collect_multiset(filtered_df)
        and filtered_df.count() < 500
    )
    assert spark.range(9).filter(build_range_filter(batch_df.limit(0), "id")).isEmpty()
