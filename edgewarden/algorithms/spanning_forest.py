"""Minimum spanning forest using Boruvka's algorithm."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.components import linked_components
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch, materialize
from edgewarden.plans.joins import join_endpoints, salted_join


def _min_edges_between_groups(
    edges: DataFrame, src_col: str, dst_col: str
) -> Checkpoint:
    """Return ``(src, dst, pair)`` with the minimum ``pair`` between any two adjacent components."""
    endpoints = F.least(src_col, dst_col).alias("src"), F.greatest(
        src_col, dst_col
    ).alias("dst")
    crossing_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    return Checkpoint(
        crossing_edges.groupBy(*endpoints).agg(F.min("pair").alias("pair"))
    )


def _select_min_edge_per_group(edges: DataFrame) -> DataFrame:
    """Return the minimum incident edge of each component, deduplicated."""
    incident_edges = edges.selectExpr(
        "explode(array(src, dst)) AS id", "struct(pair, src, dst) AS edge"
    )
    return (
        incident_edges.groupBy("id")
        .agg(F.min("edge").alias("edge"))
        .select("edge.*")
        .distinct()
    )


@frees_scratch
def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest as ``(low_id, high_id, length, tree_id, tree_length)``.

    Edges are weighted by ``length``, with ties going to the smaller ids. Direction and self-loops
    are ignored, and ``tree_id`` is the smallest vertex id in the tree. In each round every component
    selects its shortest edge to another component, which at least halves the number of components.
    """
    pair_expr = "struct(length, least(src, dst) AS low_id, greatest(src, dst) AS high_id) AS pair"
    remaining = _min_edges_between_groups(
        edges.selectExpr("src", "dst", pair_expr), "src", "dst"
    )
    empty_forest = materialize(
        remaining.rows.selectExpr("pair", "src AS tree_id").limit(0)
    )
    rounds = []
    while remaining.count:
        min_edges = materialize(_select_min_edge_per_group(remaining.rows))
        components = materialize(linked_components(min_edges).select("id", "component"))
        rounds.append((min_edges, components))
        with remaining:
            labelled_edges = join_endpoints(remaining.rows, components)
            remaining = _min_edges_between_groups(
                labelled_edges, "src_component", "dst_component"
            )

    # Process the rounds in reverse so each component inherits the tree id of the one it merged into.
    edge_dfs = [empty_forest]
    tree_ids = empty_forest.selectExpr("tree_id AS id", "tree_id")
    for min_edges, components in reversed(rounds):
        parent_tree_ids = tree_ids.withColumnRenamed("id", "component")
        joined = salted_join(
            components, parent_tree_ids, "component", "left", spread="id"
        )
        tree_ids = materialize(
            joined.selectExpr("id", "coalesce(tree_id, component) AS tree_id")
        )
        edge_dfs.append(
            min_edges.join(tree_ids, F.expr("src = id")).select("pair", "tree_id")
        )
    forest = materialize(reduce(DataFrame.union, edge_dfs).select("pair.*", "tree_id"))
    totals = forest.groupBy("tree_id").agg(F.sum("length").alias("tree_length"))
    with_totals = salted_join(forest, totals, "tree_id", spread="low_id, high_id")
    return with_totals.select("low_id", "high_id", "length", "tree_id", "tree_length")
