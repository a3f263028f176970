from collections import Counter

import pytest

from edgewarden.algorithms import communities
from edgewarden.algorithms.communities import maximize_modularity
from edgewarden.algorithms.components import (
    connected_components,
    strongly_connected_components,
)
from edgewarden.jobs.clusters import minimum_spanning_forest, modularity_communities
from edgewarden.jobs.inputs import open_members
from edgewarden.plans.adjacency import Adjacency
from tests.support import brute_force
from tests.support.compare import assert_same_rows, make_graph, query_duckdb
from tests.support.scale import generate_random_edges, shuffle_meter


def test_connected_components_converges_in_few_supersteps_on_long_chain(
    spark, monkeypatch
):
    supersteps, scatter = [], Adjacency.scatter
    monkeypatch.setattr(
        Adjacency, "scatter", lambda *args: supersteps.append(1) or scatter(*args)
    )
    chain = make_graph(spark, [(n, n + 1) for n in range(1999)], ids=[-1])
    expected = [(-1, -1, 1)] + [(n, 0, 2000) for n in range(2000)]
    assert_same_rows(connected_components(chain), expected)
    assert len(supersteps) <= 24


def test_chained_cycles_are_separate_strongly_connected_components(spark):
    cycles = [
        (3 * cycle + n, 3 * cycle + (n + 1) % 3) for cycle in range(4) for n in range(3)
    ]
    graph = make_graph(spark, [*cycles, (0, 3), (3, 50), (50, 6), (6, 9)])
    expected = [(n, n - n % 3, 3) for n in range(12)] + [(50, 50, 1)]
    assert_same_rows(strongly_connected_components(graph), expected)


def test_reported_modularity_matches_brute_force(spark, medium_dir):
    ids, edges = brute_force.read_member_graph(medium_dir)
    result = maximize_modularity(open_members(spark, medium_dir))
    rows = result.members.collect()
    community = {row.id: row.community for row in rows}
    degrees = Counter(
        v for pair in {frozenset(e) for e in edges if e[0] != e[1]} for v in pair
    )
    assert_same_rows(
        [(row.id, row.degree) for row in rows], [(id, degrees[id]) for id in ids]
    )
    assert all(community[label] == label <= id for id, label in community.items())
    assert result.modularity == pytest.approx(brute_force.modularity(edges, community))
    assert result.modularity > 0.765


def test_communities_stay_within_components_on_edge_case_data(spark, odd_dir):
    component = dict(
        query_duckdb(odd_dir, "SELECT id, component FROM member_components")
    )
    rows = modularity_communities(spark, odd_dir).collect()
    assert_same_rows(
        [(row.id, component[row.community]) for row in rows], component.items()
    )


def test_cliques_joined_by_bridges_are_separate_communities(spark, as_if_large):
    cliques = [(a, b) for a in range(18) for b in range(a) if a // 6 == b // 6]
    graph = make_graph(spark, [*cliques, (0, 6), (7, 12), (30, 31), (40, 40)], ids=[50])
    assert_same_rows(
        maximize_modularity(graph).members.select("id", "community"),
        [(n, n - n % 6) for n in range(18)] + [(30, 30), (31, 30), (40, 40), (50, 50)],
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_minimum_spanning_forest_matches_kruskal(spark, request, tables):
    data_dir, roots, forest_edges = request.getfixturevalue(tables), {}, []
    edges_sql = (
        "SELECT length::BIGINT, least(src, dst), greatest(src, dst) FROM routable_links"
    )
    for length, low, high in sorted(query_duckdb(data_dir, edges_sql)):
        new_root, old_root = sorted(
            [roots.setdefault(low, low), roots.setdefault(high, high)]
        )
        if new_root != old_root:
            forest_edges.append((low, high, length))
            roots = {
                id: new_root if root == old_root else root for id, root in roots.items()
            }
    totals = Counter()
    for low, _, length in forest_edges:
        totals[roots[low]] += length
    expected = [
        (*edge, roots[edge[0]], totals[roots[edge[0]]]) for edge in forest_edges
    ]
    assert_same_rows(minimum_spanning_forest(spark, data_dir), expected)


def test_block_sweeps_match_edge_sweeps_with_less_shuffle(spark, monkeypatch):
    edges = [
        (a, b)
        for a, b in generate_random_edges(200, 20_000)
        if a // 20 == b // 20 or a * b % 97 == 1
    ]
    graph = make_graph(spark, edges)
    with shuffle_meter(spark) as block_shuffle:
        actual = maximize_modularity(graph)
    monkeypatch.setattr(communities, "BLOCK_ROWS", 0)
    with shuffle_meter(spark) as edge_shuffle:
        expected = maximize_modularity(graph)
    assert_same_rows(actual.members, expected.members)
    assert actual.modularity == expected.modularity
    assert block_shuffle.rows < edge_shuffle.rows
