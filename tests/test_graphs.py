"""Tests that compare the graph jobs with pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, make_df, rows
from tillflow.operators.baskets import find_frequent_itemsets
from tillflow.operators.graphs import (
    connected_components,
    find_roots,
    find_nearest_sources,
)
from tillflow.operators.page_rank import page_rank
from tillflow.plans.abuse import abuse_link_distance, device_account_rings
from tillflow.plans.audience import page_importance
from tillflow.sources import folders


def build_adjacency(edges: list[tuple[str, str]]) -> dict[tuple, set[tuple]]:
    adjacency = defaultdict(set)
    for mid, uid in edges:
        if mid is not None and uid is not None:
            adjacency["device", mid].add(("account", uid))
            adjacency["account", uid].add(("device", mid))
    return adjacency


def shortest_distances(adjacency: dict, start: tuple) -> dict[tuple, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_pagerank(edges: list[tuple[str, str, int]]) -> list[tuple[str, float]]:
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / max(len(nodes), 1))
    for _ in range(200):
        contribs = Counter()
        for source, target, weight in edges:
            contribs[target] += 0.85 * ranks[source] * weight / out_weights[source]
        ranks = {
            node: contribs[node] + (1 - contribs.total()) / len(nodes) for node in nodes
        }
    return list(ranks.items())


@pytest.mark.parametrize("shop", ["sample_shop", "rough_shop"])
def test_device_account_rings_match_connected_components(request, spark, shop):
    shop = request.getfixturevalue(shop)
    adjacency = build_adjacency(
        shop.rows("SELECT mid, uid FROM event_logs WHERE evid = 'coupon'")
    )

    expected = {}
    for node in adjacency:
        if node not in expected:
            component = shortest_distances(adjacency, node)
            devices = [
                node_id for node_type, node_id in component if node_type == "device"
            ]
            summary = (min(devices), len(devices), len(component) - len(devices))
            expected.update({member: (*member, *summary) for member in component})
    assert_same_rows(rows(device_account_rings(spark, shop.folder)), expected.values())


def test_long_path_forms_a_single_component(spark):
    edges = [(n, n + 1) for n in range(120)] + [(500, 500), (600, 601), (601, 600)]
    components = defaultdict(list)
    for node, component in rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        components[component].append(node)
    assert sorted(components.values()) == [list(range(121)), [500], [600, 601]]


@pytest.mark.parametrize("shop", ["sample_shop", "rough_shop"])
def test_link_distance_picks_nearest_abuser_and_breaks_ties_by_lowest_id(
    request, spark, shop
):
    shop = request.getfixturevalue(shop)
    adjacency = build_adjacency(shop.rows("SELECT mid, uid FROM startup_logs"))

    candidates_by_device = defaultdict(list)
    for (source,) in shop.rows("SELECT mid FROM device_reviews WHERE is_abuse = 1"):
        for (node_type, node_id), hops in shortest_distances(
            adjacency, ("device", source)
        ).items():
            if node_type == "device":
                candidates_by_device[node_id].append((hops // 2, source))
    expected = [
        (mid, *min(candidates)) for mid, candidates in candidates_by_device.items()
    ]
    assert_same_rows(rows(abuse_link_distance(spark, shop.folder)), expected)


def test_find_nearest_sources_terminates_on_cycles(spark):
    edges = [(node, via % 9) for node in range(9) for via in (node, node + 1)]
    sources_df = make_df(spark, "node int", [(0,)])
    result_df = find_nearest_sources(
        make_df(spark, "node int, via int", edges), sources_df
    )
    assert rows(result_df) == [(node, min(node, 9 - node), 0) for node in range(9)]


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(0, None)] + [(n, n - 1) for n in range(1, 70)]
    cycle_and_tail = [(100, 101), (101, 102), (102, 100), (103, 100)]
    result_df = find_roots(
        make_df(spark, "node int, parent int", chain + cycle_and_tail)
    )
    unresolved = [(node, None, None) for node, _ in cycle_and_tail]
    assert rows(result_df) == [(node, 0, node) for node, _ in chain] + unresolved


@pytest.mark.parametrize("shop", ["sample_shop", "rough_shop", "empty_shop"])
def test_page_importance_matches_reference_pagerank(request, spark, shop):
    shop = request.getfixturevalue(shop)
    transitions = shop.rows("""
        SELECT pgid, npgid, count(DISTINCT log_id) FROM event_logs
        WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY ALL""")
    assert_same_rows(
        rows(page_importance(spark, shop.folder)), reference_pagerank(transitions)
    )


def test_page_rank_handles_self_loops_dangling_and_unreachable_nodes(spark):
    edges = [
        ("a", "b", 3),
        ("a", "a", 2),
        ("b", "a", 1),
        ("b", "end", 1),
        ("start", "a", 5),
    ]
    edges_df = make_df(spark, "source string, target string, weight bigint", edges)
    assert_same_rows(rows(page_rank(edges_df)), reference_pagerank(edges))


ITERATIVE_ALGORITHMS = {
    "components": connected_components,
    "roots": lambda df: find_roots(
        df.selectExpr("a AS node", "nullif(b, '4') AS parent")
    ),
    "search": lambda df: find_nearest_sources(
        df.toDF("node", "via"), df.selectExpr("min(a) AS node")
    ),
    "walk": lambda df: page_rank(
        df.selectExpr("a AS source", "b AS target", "1 AS weight")
    ),
    "sets": lambda df: find_frequent_itemsets(
        df.selectExpr("1 AS basket", "a AS item"), 1
    ),
}


@pytest.mark.parametrize("name", ITERATIVE_ALGORITHMS)
def test_iterative_algorithms_clean_up_intermediate_output(
    spark, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(folders, "shared_root", lambda _: str(tmp_path))
    edges_df = make_df(
        spark, "a string, b string", [(str(n), str(n + 1)) for n in range(4)]
    )
    result_df = ITERATIVE_ALGORITHMS[name](edges_df)
    assert len(list(tmp_path.iterdir())) == 1
    assert rows(result_df)
