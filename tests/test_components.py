from collections import Counter
from itertools import pairwise

import pytest

from rowtrail.operators import components
from rowtrail.operators.components import connected_components
from tests.samples import collect_multiset, override_spark_conf, table


@pytest.fixture(autouse=True)
def edges_are_spread_over_many_tasks(spark):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(autouse=True)
def graphs_are_contracted_to_the_last_edge(monkeypatch):
    monkeypatch.setattr(components, "_LAST_PASS_EDGES", 0)


def assert_components_match(expected_groups, edges):
    nodes_df = table(
        "node BIGINT", [(node,) for group in expected_groups for node in group]
    )
    actual_df = connected_components(nodes_df, table("a BIGINT, b BIGINT", edges))
    assert collect_multiset(actual_df) == Counter(
        (node, min(group), len(group)) for group in expected_groups for node in group
    )


def test_handles_long_chain_cycle_and_isolated_nodes():
    chain = range(100, 300)
    cycle = [7, -(2**63), 2**63 - 1]
    assert_components_match(
        [chain, cycle, [1], [2]], [*pairwise(chain), *pairwise(cycle * 2), (1, 1)]
    )


def test_handles_high_degree_node(small_keys_are_hot):
    spokes = range(200)
    assert_components_match(
        [[*spokes, 500, 501]], [*[(spoke, 500) for spoke in spokes], (501, 3)]
    )


@pytest.mark.parametrize("last_pass_edges", [30, 1000])
def test_last_pass_merges_components_across_arrow_batches(
    spark, monkeypatch, last_pass_edges
):
    monkeypatch.setattr(components, "_LAST_PASS_EDGES", last_pass_edges)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        assert_components_match(
            [range(150), [200, 201], [300]], [*pairwise(range(150)), (201, 200)]
        )


def test_handles_graph_without_edges():
    assert_components_match([[1], [2]], [])
