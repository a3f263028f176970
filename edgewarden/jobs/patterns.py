"""Jobs that measure local patterns: degrees, followers, purchases and triangles."""

from pyspark.sql import DataFrame, SparkSession

from edgewarden.algorithms import cohesion
from edgewarden.algorithms.similarity import similar_items, top_partners
from edgewarden.jobs.inputs import JOB_USER, MAIN_GRAPH, open_members, open_store
from edgewarden.operators import neighbourhoods, purchases
from edgewarden.operators.loading import load_edges, load_graph, load_vertices
from edgewarden.sources.tables import read_table


def _load_products_by_buyer(
    spark: SparkSession, data_dir: str, graph: str, user: str
) -> DataFrame:
    purchase_edges = load_edges(
        *open_store(spark, data_dir, graph, user), label="bought"
    )
    return purchase_edges.selectExpr("dst AS item", "src AS grp").distinct()


def vertex_degrees(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Compute each vertex's degrees and its distinct and mutual neighbour counts."""
    loaded_graph = load_graph(
        *open_store(spark, data_dir, graph, user), (), dangling="keep"
    )
    return neighbourhoods.compute_degree_profile(loaded_graph)


def follower_age_aggregate(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Aggregate follower ages for each followed vertex."""
    store, reader = open_store(spark, data_dir, graph, user)
    return neighbourhoods.summarize_follower_ages(
        load_vertices(store, reader, ["age"]),
        load_edges(store, reader, label="follows"),
    )


def org_follow_graph(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Coarsen the follower graph to the organisation level using membership edges."""
    store, reader = open_store(spark, data_dir, graph, user)
    return neighbourhoods.coarsen_by_membership(
        load_edges(store, reader, label="follows"),
        load_edges(store, reader, label="member_of"),
    )


def typed_user_product_graph(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Return purchase totals for users with a name and products with a price."""
    store, reader = open_store(spark, data_dir, graph, user)
    user_product_graph = purchases.build_user_product_graph(
        load_vertices(store, reader, ("type", "name", "price")),
        load_edges(store, reader, ["quantity"], label="bought"),
    )
    return purchases.with_purchase_totals(user_product_graph)


def follower_purchase_motif(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Count, per product, the people who bought it after someone they follow did."""
    store, reader = open_store(spark, data_dir, graph, user)
    return purchases.count_influenced_purchases(
        load_edges(store, reader, label="follows"),
        load_edges(store, reader, label="bought"),
    )


def co_purchase_top(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    limit: int = 5,
) -> DataFrame:
    """Return the top co-purchased products for each product, ranked by shared buyer count."""
    top_co_purchases = top_partners(
        _load_products_by_buyer(spark, data_dir, graph, user), limit
    )
    return top_co_purchases.selectExpr(
        "item AS product_id", "place", "partner AS other_id", "score AS n_buyers"
    )


def approx_similar_products(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    min_jaccard: float = 0.4,
    min_shared: int = 2,
) -> DataFrame:
    """Find product pairs by Jaccard similarity of their buyer sets, with no false negatives."""
    return similar_items(
        _load_products_by_buyer(spark, data_dir, graph, user), min_jaccard, min_shared
    )


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's triangle count and local clustering coefficient."""
    return cohesion.triangle_counts(open_members(spark, data_dir))


def link_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's neighbourhood overlap; links with no overlap are local bridges."""
    return cohesion.neighbourhood_overlap(read_table(spark, data_dir, "member_links"))
