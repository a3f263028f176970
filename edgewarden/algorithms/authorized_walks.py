"""Authorization-aware traversal of the stored graph, batched across users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.hops import multi_source_bfs
from edgewarden.functions.sql import quote
from edgewarden.functions.visibility import is_public
from edgewarden.operators.audience import Audience, in_mask
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import join_endpoints
from edgewarden.sources.store import Store


def find_max_out_degree_public_vertex(store: Store) -> str | None:
    """Return the row key of the public vertex with the highest out-degree (lowest key on ties)."""
    degrees = store.edges.groupBy(F.expr("out_key AS row_key")).count()
    public = store.vertices.filter(is_public()).selectExpr("row_key")
    top_row = (
        public.join(degrees, "row_key", "left")
        .orderBy(F.desc("count"), "row_key")
        .first()
    )
    return top_row.row_key if top_row else None


def count_reachable_by_user(
    store: Store, users: DataFrame, start_key: str | None
) -> DataFrame:
    """Count the vertices reachable from ``start_key`` as ``(user_name, hops, n_vertices)``.

    Runs one BFS for all users. A user can traverse an edge only if both the edge and its
    destination vertex are visible to them.
    """
    audience = Audience(users, store.elements())
    # Numeric surrogate keys keep messages small and isolate each cohort's traversal.
    vertices = materialize(
        audience.attach(
            store.vertices, "visibility", "lanes", spread="row_key"
        ).selectExpr(
            "struct(cohort, row_key) AS vertex",
            "monotonically_increasing_id() AS id",
            "lanes",
        )
    )
    edges = audience.attach(
        store.edges, "visibility", "readers", spread="row_key"
    ).selectExpr(
        "struct(cohort, out_key AS row_key) AS src",
        "struct(cohort, in_key AS row_key) AS dst",
        "row_key",
        "readers",
    )
    authorized_edges = (
        join_endpoints(edges, vertices, key="vertex")
        .groupBy(F.expr("src_id AS src"), F.expr("dst_id AS dst"))
        .agg(F.expr("bit_or(readers & dst_lanes) AS readers"))
        .filter("readers != 0")
    )
    seeds = vertices.filter(f"vertex.row_key = {quote(start_key)}")
    grouped_by_mask = (
        multi_source_bfs(authorized_edges, seeds, "link.readers")
        .join(vertices.selectExpr("id", "vertex.cohort"), "id")
        .groupBy("cohort", "hops", "lanes")
    )
    return (
        audience.unpack(grouped_by_mask.count(), spread="hops, lanes")
        .filter(in_mask("lanes"))
        .groupBy("user_name", "hops")
        .agg(F.expr("sum(count) AS n_vertices"))
    )
