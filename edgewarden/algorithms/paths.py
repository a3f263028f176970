"""Shortest paths over edges with a non-negative ``length``."""

from pyspark.sql import DataFrame

from edgewarden.algorithms.spreading import propagate_minimum
from edgewarden.algorithms.supersteps import VertexProgram, run_supersteps
from edgewarden.functions.sql import Sql
from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import adjacency_of
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch
from edgewarden.plans.joins import salted_join

_INFINITY = "double('Infinity')"


def _compute_min_costs(
    graph: PropertyGraph, seeds: DataFrame, message_expr: Sql, max_steps: int | None
) -> DataFrame:
    """Return ``(id, best)`` for vertices reachable from ``seeds``, using the shortest parallel edges."""
    shortest_edges = graph.group_edges(length="double(min(length))").edges.filter(
        "src != dst"
    )
    invalid_count = "count_if(length IS NULL OR length < 0 OR isnan(length))"
    with Checkpoint(
        shortest_edges, invalid=invalid_count, senders="approx_count_distinct(src)"
    ) as edges:
        if edges.metrics["invalid"]:
            raise ValueError("shortest paths need edge lengths of at least 0")
        mean_degree = edges.count / max(edges.metrics["senders"], 1)
        # Struct messages force sort-based aggregation, so a task holds all of them at once.
        with adjacency_of(edges, load=2, mean_degree=mean_degree) as adjacency:
            return propagate_minimum(
                adjacency, seeds, {"best": message_expr}, max_steps
            )


def _reconstruct_paths(tree: DataFrame) -> DataFrame:
    """Build full paths from ``(id, dist, parent)``, doubling incomplete paths' length on each join."""
    paths = latest = tree.selectExpr("id", "dist", "parent", "array(id) AS path")
    while True:
        prefixes = paths.selectExpr(
            "id AS parent", "parent AS further", "path AS start"
        )
        joined = salted_join(
            latest.filter("parent IS NOT NULL"), prefixes, "parent", spread="id"
        )
        extended = joined.selectExpr(
            "id", "dist", "further AS parent", "concat(start, path) AS path"
        )
        checkpoint = Checkpoint(extended, unfinished="count(parent)")
        paths = paths.filter("parent IS NULL").union(checkpoint.rows)
        latest = checkpoint.rows
        if not checkpoint.metrics["unfinished"]:
            return paths


@frees_scratch
def shortest_paths(
    graph: PropertyGraph, source: int, max_steps: int | None = None
) -> DataFrame:
    """Return ``(id, dist, path)`` from ``source``, with infinity and an empty path if unreachable.

    Ties are broken by fewest hops and then smallest predecessor, so zero-length edges cannot create
    a cycle. Messages carry a single predecessor and paths are reconstructed at the end. Raises
    ``NotConverged`` if more than ``max_steps`` supersteps are needed.
    """
    seeds = graph.vertices.filter(f"id = {int(source)}").selectExpr(
        "id", "struct(0D AS dist, 0 AS hops, bigint(NULL) AS parent) AS best"
    )
    message_expr = (
        "struct(best.dist + link.length AS dist, best.hops + 1 AS hops, id AS parent)"
    )
    tree = _compute_min_costs(graph, seeds, message_expr, max_steps).selectExpr(
        "id", "best.dist", "best.parent"
    )
    return (
        graph.vertices.selectExpr("id")
        .join(_reconstruct_paths(tree), "id", "left")
        .selectExpr(
            "id",
            f"coalesce(dist, {_INFINITY}) AS dist",
            "coalesce(path, array()) AS path",
        )
    )


def find_nearest_sources(
    graph: PropertyGraph, sources: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return ``(id, dist, source_id)`` for each vertex's nearest source; ties go to the smallest id."""
    seeds = sources.selectExpr("id").distinct()
    seeds = seeds.selectExpr("id", "struct(0D AS dist, id AS source_id) AS best")
    message_expr = (
        "struct(best.dist + link.length AS dist, best.source_id AS source_id)"
    )
    return (
        graph.vertices.selectExpr("id")
        .join(_compute_min_costs(graph, seeds, message_expr, max_steps), "id", "left")
        .selectExpr("id", f"coalesce(best.dist, {_INFINITY}) AS dist", "best.source_id")
    )


def find_hop_limited_distances(
    graph: PropertyGraph, source: int, max_hops: int, direction: str
) -> DataFrame:
    """Return ``(id, dist, hops)`` for each vertex's shortest path of at most ``max_hops`` edges.

    Paths follow edges forwards (``'out'``), backwards (``'in'``) or in ``'either'`` direction.
    """
    if direction not in ("out", "in", "either"):
        raise ValueError(f"the direction is 'out', 'in' or 'either', not {direction!r}")
    message_template = (
        "nvl2({0}, struct({0}.dist + length AS dist, {0}.hops + 1 AS hops), NULL)"
    )
    program = VertexProgram(
        start=f"if(id = {int(source)}, struct(0D AS dist, 0 AS hops), NULL)",
        to_dst=None if direction == "in" else message_template.format("src_value"),
        to_src=None if direction == "out" else message_template.format("dst_value"),
        merge="min(message)",
        update="least(value, message)",
    )
    result = run_supersteps(
        graph.group_edges(length="min(length)"), program, "changed", max_hops
    )
    return result.vertices.filter("value IS NOT NULL").selectExpr(
        "id", "value.dist", "value.hops"
    )
