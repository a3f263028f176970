"""Cohesion metrics: triangle counts, neighbourhood overlap and k-cores. Direction is ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.simple_graphs import linked_pairs, undirected_links
from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import RECEIVER, adjacency_of, own
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.iteration import run_until_converged
from edgewarden.plans.joins import join_endpoints


def _find_triangle_apexes(edges: DataFrame) -> DataFrame:
    """Return adjacent pairs with their degree sum and ``apexes``, listing each triangle once.

    Edges are oriented from lower to higher degree. With m edges, out-degree is then at most
    sqrt(2m) and very small for hubs, which bounds the adjacency lists being intersected
    (Schank and Wagner, "Finding, Counting and Listing all Triangles in Large Graphs", 2005).
    """
    pairs = linked_pairs(edges)
    degrees = pairs.selectExpr("explode(array(src, dst)) AS id").groupBy("id").count()
    oriented = materialize(
        join_endpoints(pairs, degrees).selectExpr(
            "if(src_count <= dst_count, src, dst) AS src",
            "if(src_count <= dst_count, dst, src) AS dst",
            "src_count + dst_count AS degree_sum",
        )
    )
    successors = oriented.groupBy(F.expr("src AS id")).agg(
        F.expr("collect_list(dst) AS higher")
    )
    return join_endpoints(oriented, successors, "left").selectExpr(
        *oriented.columns,
        "coalesce(array_intersect(src_higher, dst_higher), array()) AS apexes",
    )


def triangle_counts(graph: PropertyGraph) -> DataFrame:
    """Return ``(id, degree, n_triangles, clustering)`` for every vertex."""
    corners = _find_triangle_apexes(graph.edges).selectExpr(
        "size(apexes) AS closed",
        "posexplode(concat(array(src, dst), apexes)) AS (corner, id)",
    )
    return (
        corners.selectExpr(
            "id", "int(corner < 2) AS pairs", "if(corner < 2, closed, 1) AS closed"
        )
        .union(graph.vertices.selectExpr("id", "0", "0"))
        .groupBy("id")
        .agg(F.expr("sum(pairs) AS degree"), F.expr("sum(closed) AS n_triangles"))
        .selectExpr(
            "*",
            "if(degree < 2, 0D, n_triangles / (degree * (degree - 1D) / 2)) AS clustering",
        )
    )


def neighbourhood_overlap(edges: DataFrame) -> DataFrame:
    """Count each adjacent pair's common neighbours as ``(low_id, high_id, n_common, overlap)``."""
    triangle_edges = """inline(concat(
        array(struct(src AS a, dst AS b, size(apexes) AS closed, degree_sum)),
        transform(apexes, apex -> struct(src AS a, apex AS b, 1 AS closed, 0L AS degree_sum)),
        transform(apexes, apex -> struct(dst AS a, apex AS b, 1 AS closed, 0L AS degree_sum))))"""
    return (
        _find_triangle_apexes(edges)
        .selectExpr(triangle_edges)
        .groupBy(F.expr("least(a, b) AS low_id"), F.expr("greatest(a, b) AS high_id"))
        .agg(F.expr("sum(closed) AS n_common"), F.expr("max(degree_sum) AS degree_sum"))
        .selectExpr(
            "low_id",
            "high_id",
            "n_common",
            "coalesce(try_divide(n_common, degree_sum - 2 - n_common), 0D) AS overlap",
        )
    )


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return ``(id, degree, core_degree)`` for the maximal subgraph with all degrees >= ``k``.

    A vertex whose degree drops below ``k`` notifies its neighbours once and is then removed.
    """
    if k < 1:
        raise ValueError(f"k is at least 1, not {k}")
    below_k = f"core_degree < {int(k)}"
    receiver = F.expr(f"{RECEIVER} AS id")
    aggs = (
        F.expr(f"max({own(f'if({below_k}, NULL, degree)')}) AS degree"),
        F.expr("sum(if(link IS NULL, core_degree, -1)) AS core_degree"),
    )
    with adjacency_of(undirected_links(edges)) as adjacency:

        def prune_vertices(state: DataFrame) -> DataFrame:
            updated = adjacency.scatter(state, below_k).groupBy(receiver).agg(*aggs)
            return updated.filter("degree IS NOT NULL")

        initial_state = adjacency.senders().selectExpr("*", "degree AS core_degree")
        return run_until_converged(initial_state, prune_vertices, active=below_k)
