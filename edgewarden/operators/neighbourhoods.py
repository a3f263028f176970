"""One-hop neighbourhood operators: degrees, weights, followers and incoming edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import property_value
from edgewarden.functions.sql import let
from edgewarden.functions.values import as_numeric, as_whole
from edgewarden.graph import PropertyGraph
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import join_endpoints, salted_join

AGE = as_whole(property_value("age"))
# The edge's weight property if it is a positive number, otherwise null.
STATED_WEIGHT = let("w", as_numeric(property_value("weight")), "if(w > 0, w, NULL)")


def compute_out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_degree)`` for each vertex with outgoing edges."""
    return edges.groupBy(F.expr("src AS id")).agg(F.expr("count(*) AS out_degree"))


def get_top_ids_by_in_degree(edges: DataFrame, count: int) -> list[int]:
    """Return the top ``count`` ids by in-degree, breaking ties by smallest id."""
    top_rows = edges.groupBy("dst").count().orderBy(F.desc("count"), "dst").take(count)
    return [row.dst for row in top_rows]


def compute_degree_profile(graph: PropertyGraph) -> DataFrame:
    """Compute degrees and distinct and mutual neighbour counts for each vertex or edge endpoint."""
    pairs = (
        graph.edges.groupBy(
            F.expr("least(src, dst) AS low"), F.expr("greatest(src, dst) AS high")
        )
        .agg(
            F.expr("count_if(src <= dst) AS up"), F.expr("count_if(src > dst) AS down")
        )
        .selectExpr(
            "stack(2, low, up, down, high, down, up) AS (id, sent, got)",
            "low != high AS other",
        )
    )
    return (
        pairs.union(graph.vertices.selectExpr("id", "0L", "0L", "false"))
        .groupBy("id")
        .agg(
            F.expr("sum(sent) AS out_degree"),
            F.expr("sum(got) AS in_degree"),
            F.expr("count_if(other) AS n_neighbors"),
            F.expr("count_if(other AND sent > 0 AND got > 0) AS n_mutual"),
        )
    )


def compute_weight_shares(edges: DataFrame) -> DataFrame:
    """Compute each edge's weight (default 1) and its share of the source's total outgoing weight."""
    weighted = edges.selectExpr(
        "row_key", "src", "dst", f"{STATED_WEIGHT} AS stated"
    ).selectExpr(
        "row_key",
        "src",
        "dst",
        "coalesce(stated, 1D) AS weight",
        "stated IS NULL AS is_default",
    )
    totals = weighted.groupBy("src").agg(F.expr("sum(weight) AS total"))
    return salted_join(weighted, totals, "src", spread="row_key").selectExpr(
        *weighted.columns, "weight / total AS share"
    )


def summarize_follower_ages(vertices: DataFrame, follows: DataFrame) -> DataFrame:
    """Aggregate followers per followee: count, mean age, oldest, and count older than the followee."""
    graph = PropertyGraph(
        vertices.selectExpr("id", f"{AGE} AS age"), follows.filter("src != dst")
    )
    return graph.group_edges().aggregate_messages(
        n_followers="count(*)",
        mean_age="avg(src_age)",
        oldest_id="min_by(src, struct(-src_age, src)) FILTER (WHERE src_age IS NOT NULL)",
        n_older="if(count(dst_age) > 0, count_if(src_age > dst_age), NULL)",
    )


def extract_incoming_subgraph(
    graph: PropertyGraph, target: int | None, extra_vertex: int | None
) -> PropertyGraph:
    """Return edges into ``target``, their endpoints and ``extra_vertex``, with all attributes."""
    in_edges = materialize(
        graph.edges.filter(F.col("dst") == F.lit(target)).select("src", "dst")
    )
    extra_df = in_edges.sparkSession.range(1).select(
        F.lit(extra_vertex).cast("long").alias("id")
    )
    return graph.filter(lambda _: PropertyGraph.build(extra_df, in_edges))


def coarsen_by_membership(edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count ``edges`` between organizations, assigning each vertex by its latest membership."""
    orgs = memberships.groupBy(F.expr("src AS id")).agg(
        F.expr("max_by(dst, struct(written_at, row_key)) AS org")
    )
    flows = (
        join_endpoints(edges, orgs)
        .groupBy("src_org", "dst_org")
        .agg(
            F.expr("count(*) AS n_edges"), F.expr("count(DISTINCT src) AS n_followers")
        )
    )
    flows = materialize(flows)
    totals = flows.groupBy("src_org").agg(F.expr("sum(n_edges) AS total"))
    return salted_join(flows, totals, "src_org", spread="dst_org").selectExpr(
        *flows.columns, "n_edges / total AS share"
    )
