import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from rowtrail import FAR_FUTURE
from rowtrail.operators.lookup import VersionLookup
from rowtrail.operators.timeline import join_timelines
from tests.samples import collect_multiset, table

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")

HISTORY_SCHEMA = (
    "id INT, scd_id STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)
FACTS_SCHEMA = "fact INT, id INT, at TIMESTAMP_NTZ"


def make_overlapping_versions_and_facts():
    """Generate versions around the Unix epoch, and facts on and between their interval boundaries.

    The versions include nested, overlapping, duplicate, empty and inverted intervals.
    """
    rng = random.Random(2)
    timestamps = sorted(
        datetime(1970, 1, 1) + timedelta(microseconds=rng.randrange(-(10**13), 10**13))
        for _ in range(150)
    )

    def sample_key():
        return rng.choice([1, 1, 2, None, rng.randrange(3, 20)])

    versions = [
        (2, "endless", timestamps[40], None),
        (1, "far", timestamps[120], FAR_FUTURE),
    ]
    for index in range(250):
        start = rng.randrange(5, 110)
        versions.append(
            (
                sample_key(),
                f"v{index}",
                timestamps[start],
                timestamps[start + rng.choice([-1, 0, 1, 1, 1, 2, 5, 30])],
            )
        )
    fact_timestamps = [
        None,
        *[
            ts + timedelta(microseconds=offset)
            for ts in timestamps
            for offset in (-1, 0, 1)
        ],
    ]
    return versions, [
        (fact_id, sample_key(), rng.choice(fact_timestamps)) for fact_id in range(900)
    ]


def find_valid_versions(versions, key, as_of):
    return [
        (start, scd_id)
        for history_key, scd_id, start, end in versions
        if key is not None
        and as_of is not None
        and history_key == key
        and start <= as_of
        and (end is None or as_of < end)
    ]


@pytest.mark.parametrize(
    "short_history", [0, 10, 1000], ids=["all long", "mixed", "all short"]
)
def test_point_in_time_lookups_match_brute_force_search(short_history):
    versions, facts = make_overlapping_versions_and_facts()
    lookup = VersionLookup(table(HISTORY_SCHEMA, versions), ["id"], [], short_history)

    latest_df = lookup.latest_at(table(FACTS_SCHEMA, facts + facts[:50]), "at")
    expected_latest = [
        (fact_id, max(find_valid_versions(versions, key, ts), default=(None, None))[1])
        for fact_id, key, ts in facts
    ]
    assert collect_multiset(latest_df, "fact", "version.scd_id") == Counter(
        expected_latest
    )

    expected_all = [
        (fact_id, scd_id)
        for fact_id, key, ts in facts
        for _, scd_id in find_valid_versions(versions, key, ts)
    ]
    assert collect_multiset(
        lookup.all_at(table(FACTS_SCHEMA, facts), "at"), "fact", "version.scd_id"
    ) == Counter(expected_all)


def test_join_timelines_returns_all_overlapping_pairs():
    rng = random.Random(3)

    def make_history_with_gaps():
        rows = []
        for key, size in [(1, 80), (2, 5), (3, 2), (rng.randrange(4, 99), 3)]:
            boundaries = [
                datetime(2023, 1, 1) + timedelta(days=day)
                for day in sorted(rng.sample(range(150), size))
            ]
            intervals = zip(boundaries, [*boundaries[1:], None])
            rows += [
                (key, rng.choice([None, 1, 2]), *interval)
                for interval in intervals
                if rng.random() < 0.8
            ]
        return rows

    left = make_history_with_gaps()
    right = make_history_with_gaps()
    pairs = [
        (
            a_key,
            a,
            b,
            max(a_from, b_from),
            min(filter(None, [a_to, b_to]), default=None),
        )
        for a_key, a, a_from, a_to in left
        for b_key, b, b_from, b_to in right
        if a_key == b_key
    ]
    schema = "id INT, {} INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    joined_df = join_timelines(
        table(schema.format("a"), left), table(schema.format("b"), right), ["id"]
    )
    assert collect_multiset(joined_df) == Counter(
        pair for pair in pairs if pair[4] is None or pair[3] < pair[4]
    )
