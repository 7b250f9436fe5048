"""Tests for chain resolution and connected components against Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from claimyard.operators import networks


def _follow_links(links: dict[int, int], node: int) -> tuple[int, int] | None:
    seen = set()
    while node in links:
        if node in seen:
            return None
        seen.add(node)
        node = links[node]
    return node, len(seen)


def _assert_links_resolved(spark, links: dict[int, int]) -> None:
    links_df = spark.createDataFrame(list(links.items()), "node int, target int")
    chains = networks.resolve_link_chains(links_df).collect()
    actual = {row.node: (row.target, row.hops) if row.ends else None for row in chains}
    assert actual == {node: _follow_links(links, node) for node in links}


def test_long_chains_merges_and_cycles_are_resolved(spark):
    rng = random.Random(11)
    chain = {node: node + 1 for node in range(1500)}
    cycle = {2000 + node: 2000 + (node + 1) % 64 for node in range(64)}
    random_links = {node: rng.randrange(1900, 3600) for node in range(3000, 3600)}
    _assert_links_resolved(spark, chain | cycle | random_links)


@pytest.mark.parametrize("links", [{}, {1: 2, 2: 1}, {1: 2}])
def test_trivial_link_tables(spark, links):
    _assert_links_resolved(spark, links)


def _assert_components_found(
    spark, num_nodes: int, edges: list[tuple[int, int]]
) -> None:
    components = {node: {node} for node in range(num_nodes)}
    for a, b in edges:
        small, large = sorted((components[a], components[b]), key=len)
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))

    edges_df = spark.createDataFrame([*edges, (0, None)], "a bigint, b bigint")
    actual = defaultdict(set)
    for row in networks.with_connected_component(
        spark.range(num_nodes), "id", edges_df
    ).collect():
        actual[row.component].add(row.id)
    assert {min(component): component for component in actual.values()} == {
        min(component): component for component in components.values()
    }


def test_connected_components_with_long_path_hub_and_random_edges(spark):
    rng = random.Random(13)
    path = [(node, node + 1) for node in range(1499)]
    hub = [(1500, node) for node in range(1501, 2500)]
    random_edges = [tuple(rng.choices(range(2500, 3500), k=2)) for _ in range(500)]
    _assert_components_found(spark, 3500, [*path, *hub, *hub, *random_edges, (7, 7)])


def test_chain_of_100k_links_is_fully_resolved(spark):
    links = spark.range(100_000).selectExpr("id AS node", "id + 1 AS target")
    resolved = networks.resolve_link_chains(links).filter("ends AND target = 100000")
    assert resolved.filter("node + hops = target").count() == 100_000
    labelled = networks.with_connected_component(
        spark.range(100_001), "id", links.toDF("a", "b")
    )
    assert labelled.select("component").distinct().count() == 1


@pytest.mark.usefixtures("no_broadcast")
def test_graph_operators_work_with_broadcast_disabled(spark):
    _assert_components_found(spark, 8, [(0, 1), (1, 2), (4, 5)])
    _assert_links_resolved(spark, {1: 2, 2: 3})
