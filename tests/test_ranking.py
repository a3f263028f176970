import pytest

from edgewarden import NotConverged, read_store
from edgewarden.algorithms.betweenness import betweenness
from edgewarden.algorithms.pagerank import pagerank, personalized_pagerank
from edgewarden.jobs import estimates, ranking
from edgewarden.search.index import SearchIndex
from tests.support import brute_force
from tests.support.compare import assert_same_rows, make_graph, query_duckdb
from tests.support.scale import generate_random_edges, shuffle_meter


def test_pagerank_on_small_acyclic_graph(spark):
    ranks = dict(
        pagerank(make_graph(spark, [(3, 7), (5, 3), (2, 5), (5, 7)])).collect()
    )
    assert ranks == pytest.approx(
        {2: 0.50372679, 3: 0.89978198, 5: 0.93189456, 7: 1.66459666}
    )


def test_pagerank_handles_loops_parallel_edges_and_dangling_vertices(
    spark, odd_dir, as_if_large
):
    expected = brute_force.pagerank(*brute_force.read_member_graph(odd_dir), reset=0.3)
    ranks = dict(ranking.pagerank(spark, odd_dir, reset=0.3).collect())
    assert ranks == pytest.approx(expected, rel=0.002)


def test_pagerank_raises_on_non_convergence_and_invalid_arguments(spark, odd_dir):
    with pytest.raises(NotConverged):
        ranking.pagerank(spark, odd_dir, max_steps=2)
    for options in ({"reset": 0}, {"tolerance": 0}):
        with pytest.raises(ValueError):
            ranking.pagerank(spark, odd_dir, **options)


def test_personalized_pagerank_is_zero_for_unknown_source(spark):
    scores = personalized_pagerank(make_graph(spark, [(1, 2)]), source=0, steps=2)
    assert_same_rows(scores, [(1, 0.0), (2, 0.0)])


def test_pagerank_write_back_upserts_ranks_into_store_and_index(
    spark, odd_dir, tmp_path
):
    output = str(tmp_path)
    ranking.pagerank_write_back(spark, odd_dir, tolerance=0.5, output=output)
    rows = ranking.pagerank_write_back(spark, odd_dir, output=output).collect()

    vertices = query_duckdb(
        odd_dir, "SELECT row_key, id, n_properties + 1 FROM root_vertices"
    )
    edges = query_duckdb(odd_dir, "SELECT src, dst FROM root_edges")
    expected = brute_force.pagerank([id for _, id, _ in vertices], edges)
    stored_vertices = [vertex for vertex in vertices if vertex[0] is not None]
    assert_same_rows([(r.row_key, r.id, r.n_properties) for r in rows], stored_vertices)
    assert all(row.rank == pytest.approx(expected[row.id], rel=0.002) for row in rows)

    fields = (
        SearchIndex(spark, f"{output}/index")
        .read()
        .selectExpr("row_key", "inline(fields)")
    )
    assert_same_rows(
        fields.filter("name = 'pagerank'").selectExpr(
            "row_key", "double(value_text)", "visibility"
        ),
        [(row.row_key, row.rank, "") for row in rows],
    )
    properties = read_store(spark, output).vertices.selectExpr(
        "row_key", "inline(properties)"
    )
    assert_same_rows(
        properties.filter("name != 'pagerank'").select(
            "row_key", "name", "value_text", "visibility"
        ),
        query_duckdb(
            odd_dir,
            "SELECT row_key, name, value_text, stored_visibility FROM root_entries "
            "SEMI JOIN root_vertices USING (kind, row_key) WHERE wins",
        ),
    )


def assert_close_betweenness(estimated, exact):
    assert estimated == pytest.approx(exact, abs=0.03)
    assert all(estimated[id] == 0 for id in exact if exact[id] == 0)
    assert sum(estimated.values()) == pytest.approx(sum(exact.values()), rel=0.15)


def test_betweenness_is_exact_on_small_graph(spark, odd_dir, as_if_large):
    exact = brute_force.betweenness(*brute_force.read_member_graph(odd_dir))
    assert dict(
        estimates.approx_betweenness(spark, odd_dir).collect()
    ) == pytest.approx(exact)


def test_sampled_betweenness_is_within_tolerance(spark, small_dir):
    exact = brute_force.betweenness(*brute_force.read_member_graph(small_dir))
    assert_close_betweenness(
        dict(estimates.approx_betweenness(spark, small_dir).collect()), exact
    )


def test_betweenness_samples_more_pairs_when_few_are_connected(spark):
    edges = [(n, n + 1) for n in range(900) if n % 3 < 2]
    exact = brute_force.betweenness(range(900), edges)
    assert_close_betweenness(
        dict(betweenness(make_graph(spark, edges)).collect()), exact
    )


@pytest.mark.parametrize("both_ways", [False, True])
def test_betweenness_detects_rare_two_hop_paths_among_disjoint_edges(spark, both_ways):
    edges = [(3 * n, 3 * n + 1) for n in range(20_000)]
    edges += [(3 * n + 1, 3 * n + 2) for n in range(20)]
    edges += [(b, a) for a, b in edges if both_ways]
    total = (
        betweenness(make_graph(spark, edges)).groupBy().sum("betweenness").first()[0]
    )
    assert total == pytest.approx(20 * (1 + both_ways) / (40_020 * 40_019), rel=0.25)


def test_pagerank_does_not_reshuffle_converged_vertices(spark):
    edges = [(0, 1), (1, 2), (2, 3), (3, 1), *((n, n + 1) for n in range(4, 20_000, 2))]
    with shuffle_meter(spark) as metrics:
        ranks = dict(pagerank(make_graph(spark, edges), tolerance=1e-5).collect())
    assert ranks == pytest.approx(brute_force.pagerank(range(20_000), edges), rel=0.002)
    assert metrics.rows < 10 * len(ranks)


def test_pagerank_packs_messages_to_reduce_shuffle_size(spark):
    edges = generate_random_edges(5_000, 20_000)
    graph, run_metrics = make_graph(spark, edges), []
    for steps in (2, 8):
        with shuffle_meter(spark) as metrics, pytest.raises(NotConverged):
            pagerank(graph, tolerance=1e-12, max_steps=steps)
        run_metrics.append(metrics)
    assert run_metrics[1].rows - run_metrics[0].rows < 100
    assert 0 < run_metrics[1].bytes - run_metrics[0].bytes < 6 * 8 * len(edges)


def test_pagerank_shuffles_few_bytes_for_small_deltas(spark):
    edges = generate_random_edges(5_000, 20_000)
    graph = make_graph(spark, edges)
    shuffle_bytes = []
    for steps in (9, 12):
        with shuffle_meter(spark) as metrics, pytest.raises(NotConverged):
            pagerank(graph, max_steps=steps)
        shuffle_bytes.append(metrics.bytes)
    assert 0 < shuffle_bytes[1] - shuffle_bytes[0] < 3 * 4 * len(edges)


def test_pagerank_precision_meets_tight_tolerance(spark):
    graph = make_graph(spark, [(0, 1), (0, 2), (0, 3), (1, 2)])
    child_rank = 0.15 + 0.85 * 0.15 / 3
    exact = [0.15, child_rank, child_rank * 1.85, child_rank]
    expected = {id: 4 * rank / sum(exact) for id, rank in enumerate(exact)}
    assert dict(pagerank(graph, tolerance=1e-13).collect()) == pytest.approx(
        expected, rel=1e-12
    )
