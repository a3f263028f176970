import math
import random
from itertools import pairwise
from statistics import NormalDist

import pytest

from edgewarden import NotConverged
from edgewarden.algorithms import hops, paths
from edgewarden.jobs import traversals
from edgewarden.plans import adjacency
from edgewarden.plans.settings import scoped_settings
from edgewarden.sources.generators import generate_lognormal_graph
from tests.support import brute_force
from tests.support.compare import assert_same_rows, make_graph, query_duckdb
from tests.support.scale import NO_BROADCASTS, generate_random_edges, shuffle_meter


def parse_ids(text):
    return [int(id) for id in text.split(",") if id]


def assert_shortest_paths(rows, lengths, source):
    expected = brute_force.distances(lengths, source)
    for row in rows:
        path = parse_ids(row.path)
        assert row.dist == expected.get(row.id, math.inf)
        if row.id in expected:
            assert (path[0], path[-1]) == (source, row.id) and len(set(path)) == len(
                path
            )
            assert sum(lengths[edge] for edge in pairwise(path)) == row.dist
        else:
            assert path == []


def test_shortest_paths_handle_zero_and_very_large_edge_lengths(
    spark, odd_dir, as_if_large
):
    rows = traversals.sssp_paths(spark, odd_dir).collect()
    lengths = {
        (s, d): n for s, d, n in query_duckdb(odd_dir, "SELECT * FROM routable_links")
    }
    assert sorted(row.id for row in rows) == sorted(
        brute_force.read_member_graph(odd_dir)[0]
    )
    assert_shortest_paths(rows, lengths, 0)


def test_shortest_paths_follow_long_chain_or_raise_at_max_steps(spark):
    chain = make_graph(
        spark, [(n, n + 1, 1.0) for n in range(18)] + [(0, 18, 99.0)], "length DOUBLE"
    )
    last_vertex = paths.shortest_paths(chain, 0).filter("id = 18").first()
    assert (last_vertex.dist, last_vertex.path) == (18, list(range(19)))
    with pytest.raises(NotConverged):
        paths.shortest_paths(chain, 0, max_steps=3)


def test_all_vertices_are_unreachable_from_unknown_source(spark):
    graph = make_graph(spark, [(1, 2, 1.0)], "length DOUBLE")
    assert_same_rows(
        paths.shortest_paths(graph, 0), [(1, math.inf, []), (2, math.inf, [])]
    )
    assert_same_rows(hops.hops_to_landmark(graph, 0).vertices, [(1, None), (2, None)])


def test_shortest_paths_reject_negative_edge_lengths(spark):
    with pytest.raises(ValueError):
        paths.shortest_paths(make_graph(spark, [(0, 1, -1.0)], "length DOUBLE"), 0)


def test_generated_graph_has_expected_distributions_and_shortest_paths(
    spark, small_dir
):
    n = 600
    rows = traversals.lognormal_graph_sssp(
        spark, small_dir, n_vertices=n, source=5
    ).collect()
    targets = {row.id: parse_ids(row.targets) for row in rows}
    assert sorted(targets) == list(range(n))
    assert all(len(targets[row.id]) == row.out_degree < n for row in rows)
    assert_shortest_paths(rows, {(s, d): 1 for s in targets for d in targets[s]}, 5)

    log_degree_dist = NormalDist(4, 1.3)
    dst_ids = [d for neighbors in targets.values() for d in neighbors]
    for bound in range(1, n, 7):
        expected = log_degree_dist.cdf(math.log(bound)) / log_degree_dist.cdf(
            math.log(n)
        )
        assert abs(
            sum(row.out_degree < bound for row in rows) / n - expected
        ) < 2 / math.sqrt(n)
        assert (
            abs(sum(target < bound for target in dst_ids) / len(dst_ids) - bound / n)
            < 0.01
        )


def test_generated_graph_has_one_vertex_per_distinct_member(spark, odd_dir):
    [(n,)] = query_duckdb(odd_dir, "SELECT count(DISTINCT member_id) FROM members")
    rows = traversals.lognormal_graph_sssp(spark, odd_dir).collect()
    assert sorted(row.id for row in rows) == list(range(n))
    assert_shortest_paths(
        rows, {(r.id, dst): 1 for r in rows for dst in parse_ids(r.targets)}, 0
    )


def test_generated_graph_is_deterministic_per_seed(spark):
    first, same_seed, other_seed = (
        generate_lognormal_graph(spark, 40, seed).edges.collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert_same_rows(generate_lognormal_graph(spark, 1, 1).vertices, [(0, 0, [])])
    assert generate_lognormal_graph(spark, 0, 1).vertices.isEmpty()


def test_hops_to_landmark_returns_graph_with_triplets(spark):
    result = hops.hops_to_landmark(
        make_graph(spark, [(3, 7), (5, 3), (2, 5), (5, 7)]), 3
    )
    assert_same_rows(
        result.triplets().select("src", "dst", "src_hops", "dst_hops"),
        [(3, 7, 0, None), (5, 3, 1, 0), (2, 5, 2, 1), (5, 7, 1, None)],
    )


def test_supports_more_landmarks_than_fit_in_one_bitmask(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(90), rng.randrange(80)) for _ in range(400)]
    successors = brute_force.successors(edges)
    landmarks = [*range(70), 999]
    result = hops.with_landmark_maps(make_graph(spark, edges, ids=[500]), landmarks)
    for id, landmark_hops in result.vertices.collect():
        distances = brute_force.breadth_first(successors, id)[0]
        assert landmark_hops == {
            target: distances[target] for target in landmarks if target in distances
        }


def test_vertex_join_does_not_shuffle_generated_targets(spark):
    with scoped_settings(spark, NO_BROADCASTS), shuffle_meter(spark) as shuffle_metrics:
        attrs = spark.range(2000).selectExpr("id", "-id AS mark")
        rows = (
            generate_lognormal_graph(spark, 2000, 1)
            .join_vertices(attrs)
            .vertices.collect()
        )
    assert 0 < shuffle_metrics.bytes < sum(len(row.targets) for row in rows)


@pytest.mark.parametrize("list_links", [25, 10_000])
def test_shortest_paths_are_unchanged_when_edges_are_bucketed_by_receiver(
    spark, monkeypatch, list_links
):
    edges = [(a, b, float(a * b % 17)) for a, b in generate_random_edges(60, 3000)]
    graph = make_graph(spark, edges, "length DOUBLE")
    expected = paths.shortest_paths(graph, 1).collect()
    calls = []
    original_deal = adjacency.ReceiverBuckets.deal
    monkeypatch.setattr(
        adjacency.ReceiverBuckets,
        "deal",
        lambda *args: calls.append(1) or original_deal(*args),
    )
    monkeypatch.setattr(adjacency, "MAX_TASK_ROWS", 500)
    monkeypatch.setattr(adjacency, "LIST_LINKS", list_links)
    assert sorted(paths.shortest_paths(graph, 1).collect()) == sorted(expected)
    assert calls
