"""The bipartite graph of users and the products they bought."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import property_value
from edgewarden.functions.values import as_numeric, as_whole
from edgewarden.graph import PropertyGraph
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import join_endpoints, salted_join
from edgewarden.plans.sizes import with_known_size


def build_user_product_graph(
    vertices: DataFrame, purchase_edges: DataFrame
) -> PropertyGraph:
    """Build a graph of ``(id, vertex_type, name, price)`` vertices and user-to-product purchases.

    Other edges are dropped. Purchases have ``units`` and ``amount``, which is null without a price.
    """
    vertex_type = property_value("type")
    typed_vertices = materialize(
        vertices.selectExpr(
            "id",
            f"{vertex_type} AS vertex_type",
            f"{property_value('name')} AS name",
            f"if({vertex_type} = 'product', {as_numeric(property_value('price'))}, NULL) AS price",
        ).filter("vertex_type IN ('user', 'product')")
    )
    units = f"greatest({as_whole(property_value('quantity'))}, 1) AS units"
    purchases = (
        join_endpoints(
            purchase_edges.selectExpr("src", "dst", "row_key", units), typed_vertices
        )
        .filter("src_vertex_type = 'user' AND dst_vertex_type = 'product'")
        .selectExpr("src", "dst", "row_key", "units", "units * dst_price AS amount")
    )
    return PropertyGraph(typed_vertices, purchases)


def with_purchase_totals(graph: PropertyGraph) -> DataFrame:
    """Return ``build_user_product_graph`` vertices with ``n_purchases`` and total ``amount``."""
    totals = (
        graph.edges.selectExpr("explode(array(src, dst)) AS id", "amount")
        .groupBy("id")
        .agg(F.expr("count(*) AS n_purchases"), F.expr("sum(amount) AS amount"))
    )
    return graph.join_vertices(totals).vertices.fillna(0, ["n_purchases", "amount"])


def count_influenced_purchases(
    follows: DataFrame, purchase_edges: DataFrame
) -> DataFrame:
    """Count, per product, the follow pairs and distinct followers where the followee bought first.

    Only each buyer's first purchase of a product counts. Each pair expands the smaller basket and
    joins it to the larger, so a high-volume buyer's basket is not replicated for every follower.
    """
    purchases = materialize(
        purchase_edges.groupBy(F.expr("src AS buyer"), F.expr("dst AS product_id")).agg(
            F.expr("min(written_at) AS bought_at")
        )
    )
    basket_sizes = purchases.groupBy(F.expr("buyer AS id")).count()
    pairs = follows.filter("src != dst").selectExpr("src", "dst").distinct()
    oriented = join_endpoints(pairs, basket_sizes).selectExpr(
        "src AS follower",
        "if(src_count <= dst_count, src, dst) AS buyer",
        "if(src_count <= dst_count, dst, src) AS partner",
    )
    candidates = salted_join(
        with_known_size(oriented),
        purchases,
        "buyer",
        spread="partner",
        other_spread="product_id",
    )
    partner_purchases = purchases.selectExpr(
        "buyer AS partner", "product_id", "bought_at AS partner_at"
    )
    matches = (
        salted_join(
            candidates, partner_purchases, ["partner", "product_id"], spread="buyer"
        )
        .filter("if(follower = buyer, partner_at < bought_at, bought_at < partner_at)")
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS n_matches"),
            F.expr("count(DISTINCT follower) AS n_influenced"),
        )
    )
    products = purchases.groupBy("product_id").agg(F.expr("count(*) AS n_buyers"))
    return products.join(matches, "product_id", "left").fillna(
        0, ["n_matches", "n_influenced"]
    )
