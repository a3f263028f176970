"""Tests for message passing and vertex activation in vertex programs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgewarden import VertexProgram, run_supersteps
from edgewarden.jobs.traversals import superstep_load_diffusion
from edgewarden.plans.settings import scoped_settings
from tests.support import brute_force
from tests.support.compare import assert_same_rows, make_graph
from tests.support.odd_tables import write_parquet_tables
from tests.support.scale import (
    NO_BROADCASTS,
    generate_random_edges,
    read_meter,
    shuffle_meter,
)


def test_program_reads_both_endpoints_and_halts_without_messages(spark, as_if_large):
    max_propagation = VertexProgram(
        start="id",
        first_message=F.lit(2),
        to_dst="if(src_value > dst_value, src_value, NULL)",
        merge=F.max("message"),
        update=F.greatest("value", "message"),
    )
    graph = make_graph(spark, [(9, 1), (1, 4), (4, 1), (4, 20)], ids=[0])
    result = run_supersteps(graph, max_propagation).vertices
    assert_same_rows(result, [(0, 2), (1, 9), (4, 9), (9, 9), (20, 20)])


@pytest.mark.parametrize(
    ("direction", "expected"), [("out", [1, 4]), ("changed", [1, 2])]
)
def test_message_keeps_unchanged_receiver_active_except_in_changed_mode(
    spark, direction, expected
):
    program = VertexProgram(
        start="1L", to_dst="src_value", merge="sum(message)", update="message"
    )
    result = run_supersteps(
        make_graph(spark, [(0, 0), (0, 1), (1, 1)]), program, direction, 3
    )
    assert_same_rows(result.vertices, enumerate(expected))


@pytest.mark.parametrize(
    ("rules", "supersteps", "expected"),
    [
        ({"to_dst": "amount"}, 0, [0, 0, 0, 0]),
        ({"to_dst": "amount"}, 1, [0, 10, 1, 1]),
        ({"to_src": "-amount"}, 1, [-10, -1, -1, 0]),
        ({"to_dst": "amount", "to_src": "-amount"}, 2, [-20, 18, 0, 2]),
    ],
)
def test_sends_message_along_each_parallel_edge(spark, rules, supersteps, expected):
    program = VertexProgram(
        start="0L", merge="sum(message)", update="value + message", **rules
    )
    graph = make_graph(
        spark, [(0, 1, 5), (0, 1, 5), (1, 2, 1), (2, 3, 1)], "amount INT"
    )
    result = run_supersteps(graph, program, max_supersteps=supersteps)
    assert_same_rows(result.vertices, enumerate(expected))


def test_program_computes_fixed_iteration_pagerank(spark):
    pairs = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 1), (3, 3), (0, 1)]
    out_degrees, ranks = Counter(src for src, _ in pairs), [1.0] * 4
    edges = [(src, dst, 1 / out_degrees[src]) for src, dst in pairs]
    for _ in range(5):
        ranks = [
            0.15 + 0.85 * sum(ranks[a] * w for a, b, w in edges if b == id)
            for id in range(4)
        ]
    program = VertexProgram(
        start="1D",
        to_dst="src_value * share",
        merge="sum(message)",
        update="0.15 + 0.85 * message",
    )
    result = run_supersteps(make_graph(spark, edges, "share DOUBLE"), program, "out", 5)
    assert_same_rows(result.vertices, enumerate(ranks))


def compute_expected_diffusion(ids, edges, is_active):
    degree = Counter(endpoint for edge in edges for endpoint in edge)
    load, n_active, messages = {id: 10 * degree[id] for id in ids}, Counter(), set(ids)
    for _ in range(5):
        active_edges, messages = [
            (a, b) for a, b in edges if is_active(a in messages, b in messages)
        ], Counter()
        for edge in active_edges:
            receiver, sender = sorted(edge, key=load.get)
            if transfer := (load[sender] - load[receiver]) // (
                1 + max(degree[receiver], degree[sender])
            ):
                messages[receiver] += transfer
                messages[sender] -= transfer
        load = {id: load[id] + messages[id] for id in ids}
        n_active.update(messages.keys())
    return [(id, load[id], n_active[id]) for id in ids]


def test_load_diffusion_matches_reference_for_each_active_direction(
    spark, odd_dir, as_if_large
):
    rules = {
        "out": lambda src, dst: src,
        "in": lambda src, dst: dst,
        "either": max,
        "both": min,
    }
    graph = brute_force.read_member_graph(odd_dir)
    expected = [
        (name, *row)
        for name, rule in rules.items()
        for row in compute_expected_diffusion(*graph, rule)
    ]
    assert_same_rows(superstep_load_diffusion(spark, odd_dir), expected)


def test_edges_are_not_reshuffled_every_superstep(spark):
    edges = generate_random_edges(100, 10_000)
    graph = make_graph(spark, edges).checkpoint()
    program = VertexProgram(
        start="0L",
        to_dst="src_value + dst_value",
        merge="count(message)",
        update="value + message",
    )
    with scoped_settings(spark, NO_BROADCASTS), shuffle_meter(spark) as shuffle_metrics:
        result = run_supersteps(graph, program, "either", 3).vertices.collect()
    assert dict(result) == Counter(dst for _, dst in edges * 3)
    assert 0 < shuffle_metrics.rows < 2 * len(edges)


def write_member_tables(folder, ids, edges):
    members = [{"member_id": id} for id in ids]
    links = [{"src": src, "dst": dst} for src, dst in edges]
    return write_parquet_tables(folder, {"members": members, "member_links": links})


def test_additional_directions_do_not_rescan_graph(spark, tmp_path):
    folder = write_member_tables(
        tmp_path, range(500), generate_random_edges(500, 3_000)
    )
    with read_meter(spark) as single_direction_metrics:
        superstep_load_diffusion(
            spark, folder, max_supersteps=2, directions=["out"]
        ).collect()
    with read_meter(spark) as all_directions_metrics:
        superstep_load_diffusion(spark, folder, max_supersteps=2).collect()
    assert 0 < all_directions_metrics.rows < 1.1 * single_direction_metrics.rows


def test_directions_run_independently_with_null_endpoints_self_loops_and_parallel_edges(
    spark,
):
    edges = [(0, 1), (0, 1), (1, 2), (3, 3), (2, None), (None, 2)]
    graph = make_graph(spark, edges, ids=[7]).checkpoint()
    program = VertexProgram(
        start="1L",
        to_dst="if(src = dst AND src_value > 1, NULL, src_value)",
        merge=F.sum("message"),
        update="value + message",
    )
    result = run_supersteps(
        graph, program, ["both", "changed", "out", "in"], 4
    ).vertices
    assert_same_rows(
        result.select("id", "value_both", "value_changed", "value_out", "value_in"),
        [
            (0, 1, 1, 1, 1),
            (1, 3, 3, 3, 9),
            (2, 5, 6, 5, 17),
            (3, 2, 2, 2, 2),
            (7, 1, 1, 1, 1),
            (None, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("ids", [[], [4, 4]])
def test_load_diffusion_without_edges_returns_each_member_per_requested_direction(
    spark, tmp_path, ids
):
    directions = ("in", "out", "in")
    loads = superstep_load_diffusion(
        spark, write_member_tables(tmp_path, ids, []), directions=directions
    )
    assert_same_rows(
        loads, [(name, id, 0, 0) for name in directions for id in set(ids)]
    )
