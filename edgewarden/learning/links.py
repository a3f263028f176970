"""Link prediction for future collaborations, evaluated by recall."""

from pyspark.sql import DataFrame

from edgewarden.algorithms.similarity import top_partners
from edgewarden.algorithms.simple_graphs import undirected_links
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import join_endpoints

# Scores are summed as fixed-point integers so that ties are exact.
_FIXED_POINT_SCALE = 10**9


def suggest_links(edges: DataFrame, limit: int = 10) -> DataFrame:
    """Return ``(id, place, candidate, score)`` for each vertex's top-scoring non-neighbours.

    Uses the Adamic-Adar index: each common neighbour contributes ``1 / ln(degree)``, so low-degree
    neighbours weigh more than hubs (Adamic and Adar, "Friends and Neighbors on the Web", 2003).
    Hubs are still included, without approximation.
    """
    links = materialize(undirected_links(edges))
    top_candidates = top_partners(
        links.selectExpr("src AS item", "dst AS grp"),
        limit,
        weight=f"{_FIXED_POINT_SCALE} / ln(size)",
        excluded=links.selectExpr("src AS item", "dst AS partner"),
    )
    score = f"score / {_FIXED_POINT_SCALE} AS score"
    return top_candidates.selectExpr(
        "item AS id", "place", "partner AS candidate", score
    )


def link_recall(
    suggestions: DataFrame, train_edges: DataFrame, test_edges: DataFrame
) -> float | None:
    """Compute recall over new links between training vertices, counting both directions."""
    train_links = undirected_links(train_edges)
    new_links = undirected_links(test_edges).join(
        train_links, ["src", "dst"], "left_anti"
    )
    eligible_links = join_endpoints(
        new_links, train_links.selectExpr("src AS id").distinct()
    )
    suggested_links = suggestions.selectExpr(
        "id AS src", "candidate AS dst", "1 AS hit"
    )
    outcomes = eligible_links.join(suggested_links, ["src", "dst"], "left")
    return outcomes.selectExpr("avg(coalesce(hit, 0))").first()[0]
