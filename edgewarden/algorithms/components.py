"""Connected and strongly connected components.

Both algorithms propagate the minimum hashed id rather than the minimum raw id. ``xxhash64`` is a
permutation on a single bigint, so labels stay unique, and their random order shrinks a long chain
by a constant factor per pass regardless of how its ids are ordered.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.simple_graphs import directed_links, undirected_links
from edgewarden.algorithms.spreading import make_relaxation_step, propagate_minimum
from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import adjacency_of
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch
from edgewarden.plans.iteration import run_steps
from edgewarden.plans.joins import join_endpoints, salted_join
from edgewarden.plans.sizes import with_known_size

STEPS_PER_CONTRACTION = 4


def assign_group_ids(labels: DataFrame, group_col: str = "component") -> DataFrame:
    """Map ``(id, label)`` to ``(id, <group_col>, <group_col>_size)`` using each group's min id."""
    groups = labels.groupBy("label").agg(
        F.expr(f"min(id) AS {group_col}"), F.expr(f"count(*) AS {group_col}_size")
    )
    joined = salted_join(labels, groups, "label", spread="id")
    return joined.selectExpr("id", group_col, f"{group_col}_size")


def _with_singletons(graph: PropertyGraph, components: DataFrame) -> DataFrame:
    return (
        graph.vertices.selectExpr("id")
        .join(components, "id", "left")
        .selectExpr(
            "id",
            "coalesce(component, id) AS component",
            "coalesce(component_size, 1L) AS component_size",
        )
    )


def _label_by_contraction(links: Checkpoint, level: int = 0) -> DataFrame:
    """Label components as ``(id, label)`` by alternating label propagation and contraction."""
    with adjacency_of(links) as adjacency:
        singletons = adjacency.senders().selectExpr(
            "id", "xxhash64(id) AS low", "true AS changed"
        )
        step = make_relaxation_step(adjacency, {"low": "low"})
        groups = run_steps(singletons, step, STEPS_PER_CONTRACTION).drop("changed")
    edges = join_endpoints(links.rows.filter("src < dst"), groups)
    final_label = f"struct({level} AS level, low)"
    with Checkpoint(
        undirected_links(edges.selectExpr("src_low src", "dst_low dst"))
    ) as contracted:
        if not contracted.count:
            return groups.selectExpr("id", f"{final_label} AS label")
        parent_labels = _label_by_contraction(contracted, level + 1).withColumnRenamed(
            "id", "low"
        )
    labelled = salted_join(groups, parent_labels, "low", "left", spread="id")
    return with_known_size(
        labelled.selectExpr("id", f"coalesce(label, {final_label}) AS label")
    )


@frees_scratch
def linked_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` for vertices adjacent to another vertex."""
    with Checkpoint(undirected_links(edges)) as links:
        return assign_group_ids(_label_by_contraction(links))


def connected_components(graph: PropertyGraph) -> DataFrame:
    """Return weakly connected components as ``(id, component, component_size)``.

    Each component is identified by its minimum vertex id.
    """
    return _with_singletons(graph, linked_components(graph.edges))


def _trim_and_mirror_links(links: DataFrame) -> DataFrame:
    """Keep links whose endpoints both have nonzero in- and out-degree, and add reversed copies."""
    internal_vertices = (
        links.selectExpr("stack(2, src, 1, dst, 2) AS (id, side)")
        .groupBy("id")
        .agg(F.expr("bit_or(side) AS sides"))
        .filter("sides = 3")
    )
    return join_endpoints(links, internal_vertices).selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )


def _propagate_min_labels_bidirectionally(links: Checkpoint, seed: int) -> DataFrame:
    """Return ``(id, upstream, downstream)``: the minimum label reachable in each direction."""
    messages = {
        "upstream": "if(link.forward, upstream, NULL)",
        "downstream": "if(link.forward, NULL, downstream)",
    }
    with adjacency_of(links) as adjacency:
        labels = (f"xxhash64({seed}, id) AS {name}" for name in messages)
        return propagate_minimum(
            adjacency, adjacency.senders().selectExpr("id", *labels), messages
        )


@frees_scratch
def strongly_connected_components(graph: PropertyGraph) -> DataFrame:
    """Return strongly connected components as ``(id, component, component_size)``.

    Each pass computes every vertex's minimum upstream and downstream label. If they match, the
    vertex belongs to that label's component. A link whose endpoints differ in either label cannot
    be part of a cycle, so it is dropped before the next pass.
    """
    result = graph.vertices.selectExpr(
        "id", "struct(0 AS pass, 0L AS upstream) AS label"
    ).limit(0)
    remaining = Checkpoint(directed_links(graph.edges))
    for pass_idx in count():
        with remaining, Checkpoint(_trim_and_mirror_links(remaining.rows)) as links:
            if not links.count:
                break
            labels = _propagate_min_labels_bidirectionally(links, seed=pass_idx)
            assigned = labels.filter("upstream = downstream")
            result = result.union(
                assigned.selectExpr("id", f"struct({pass_idx} AS pass, upstream)")
            )
            remaining = Checkpoint(
                join_endpoints(
                    links.rows.filter("forward"),
                    labels.filter("upstream != downstream"),
                )
                .filter(
                    "src_upstream = dst_upstream AND src_downstream = dst_downstream"
                )
                .selectExpr("src", "dst")
            )
    return _with_singletons(graph, assign_group_ids(result))
