"""Transitive closure of a hierarchy, with support for multiple parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.iteration import run_until_converged
from edgewarden.plans.joins import salted_join


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return ``(id, ancestor, depth, is_top)`` for all ancestors reachable in one or more hops.

    Uses path doubling: given all pairs up to depth ``span``, those at exactly that depth are joined
    with every known pair. The span doubles each step, so the join count is logarithmic in depth.
    """
    parents = materialize(edges.selectExpr("src AS id", "dst AS ancestor").distinct())

    def double_span(paths: DataFrame) -> DataFrame:
        frontier = paths.filter("depth = span").selectExpr("id", "ancestor AS via")
        suffixes = paths.selectExpr(
            "id AS via", "ancestor", "depth + span AS depth", "span"
        )
        extended = salted_join(
            frontier, suffixes, "via", spread="id", other_spread="ancestor"
        )
        return (
            paths.unionByName(extended.drop("via"))
            .groupBy("id", "ancestor")
            .agg(F.expr("min(depth) AS depth"), F.expr("2 * max(span) AS span"))
        )

    seeds = parents.selectExpr("*", "1 AS depth", "1 AS span")
    closure = run_until_converged(
        seeds, double_span, active="depth = span", steps_per_checkpoint=1
    )
    non_roots = parents.selectExpr("id AS ancestor", "true AS has_parent").distinct()
    return salted_join(closure, non_roots, "ancestor", "left", spread="id").selectExpr(
        "id", "ancestor", "depth", "has_parent IS NULL AS is_top"
    )
