"""Authorization-filtered reads and access audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import (
    entry_labels,
    mark_duplicates,
    visible_entries,
)
from edgewarden.functions.sql import let
from edgewarden.functions.visibility import Reader, RowReader, is_public
from edgewarden.operators.audience import Audience, in_mask
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import join_endpoints, salted_join
from edgewarden.plans.sizes import with_known_size
from edgewarden.sources.store import ELEMENT_KEY, Store


def flatten_visible_entries(store: Store, reader: Reader) -> DataFrame:
    """Return one row per property entry visible to ``reader``.

    ``place`` is the position in the stored array, and ``wins`` is true unless a later visible
    duplicate overrides the entry.
    """
    is_readable = f"e.name IS NOT NULL AND {reader.sees('e.visibility')}"
    masked_entries = f"transform(properties, e -> if({is_readable}, e, NULL))"
    return (
        store.visible_to(reader)
        .elements()
        .selectExpr(*ELEMENT_KEY, f"inline({mark_duplicates(masked_entries)})")
        .filter("entry IS NOT NULL")
        .selectExpr(
            *ELEMENT_KEY,
            "place",
            "entry.name",
            "entry.prop_key",
            "entry.value_type",
            "entry.value_text",
            "coalesce(entry.visibility, '') AS visibility",
            "is_last AS wins",
        )
    )


def fetch_requested_elements(
    store: Store, users: DataFrame, requests: DataFrame
) -> DataFrame:
    """Look up each distinct request using the requesting user's authorizations.

    Hidden elements are indistinguishable from missing ones.
    """
    distinct_requests = requests.selectExpr(
        "request_id", "user_name", *ELEMENT_KEY
    ).distinct()
    requested_elements = with_known_size(
        store.elements()
        .selectExpr(*ELEMENT_KEY, "true AS stored", "label", "visibility", "properties")
        .join(requests.selectExpr(*ELEMENT_KEY).distinct(), ELEMENT_KEY, "left_semi")
    )
    user_requests = salted_join(
        distinct_requests, users, "user_name", "left", spread="request_id"
    )
    joined = salted_join(
        user_requests,
        requested_elements,
        ELEMENT_KEY,
        "left",
        spread="request_id",
        profile=distinct_requests,
    )
    reader = RowReader()
    details_expr = let(
        "seen",
        visible_entries(reader),
        "named_struct('label', label, 'n_properties', size(array_distinct(seen.name)), "
        "'name', try_element_at(filter(seen, e -> e.name = 'name'), -1).value_text)",
    )
    return joined.selectExpr(
        "request_id", f"if(stored AND {reader.sees()}, {details_expr}, NULL) AS answer"
    ).selectExpr("request_id", "answer IS NOT NULL AS found", "answer.*")


def graph_sizes_by_user(store: Store, users: DataFrame) -> DataFrame:
    """Count the vertices, phantom vertices and edges in the graph each user would load."""
    audience = Audience(users, store.elements())
    vertices = audience.attach(
        store.vertices.filter("long_id IS NOT NULL"),
        "visibility",
        "readers",
        spread="row_key",
    )
    edges = audience.attach(
        store.edges.filter("out_long_id IS NOT NULL AND in_long_id IS NOT NULL"),
        "visibility",
        "readers",
        spread="row_key",
    )
    endpoints = edges.selectExpr(
        "cohort", "explode(array(out_long_id, in_long_id))", "readers", "0L"
    )
    vertex_masks = (
        vertices.selectExpr("cohort", "long_id", "readers", "readers AS stored")
        .union(endpoints)
        .groupBy("cohort", "long_id")
        .agg(F.expr("bit_or(readers) AS vertex"), F.expr("bit_or(stored) AS stored"))
    )
    mask_counts = (
        vertex_masks.selectExpr(
            "cohort", "vertex", "vertex & ~stored AS phantom", "0L AS edge"
        )
        .union(edges.selectExpr("cohort", "0L", "0L", "readers"))
        .groupBy("cohort", "vertex", "phantom", "edge")
        .count()
    )
    return audience.totals(
        mask_counts,
        spread="vertex, phantom, edge",
        n_vertices=f"if({in_mask('vertex')}, count, 0)",
        n_phantoms=f"if({in_mask('phantom')}, count, 0)",
        n_edges=f"if({in_mask('edge')}, count, 0)",
    ).selectExpr(
        "user_name", "size(tokens) AS n_tokens", "n_vertices", "n_phantoms", "n_edges"
    )


def count_leaking_edges(store: Store, users: DataFrame) -> DataFrame:
    """Count visible edges, leaking edges and exposed hidden vertices per user and edge label.

    A visible edge leaks if it references a vertex that is hidden from the user.
    """
    audience = Audience(users, store.elements())
    restricted = store.vertices.filter(f"NOT {is_public()}").selectExpr(
        "row_key", "visibility"
    )
    edges = store.edges.selectExpr(
        "row_key", "label", "out_key", "in_key", "visibility"
    )
    edges = join_endpoints(
        edges, restricted, "left", key="row_key", ends=("out_key", "in_key")
    )
    for prefix in ("", "src_", "dst_"):
        edges = audience.attach(
            edges, f"{prefix}visibility", f"{prefix}readers", spread="row_key"
        )

    # Unpivot each edge and its two endpoints into rows so the joins above run only once.
    stack_expr = """stack(3,
        NULL, readers, readers & ~(src_readers & dst_readers), 0L,
        out_key, 0L, 0L, readers & ~src_readers,
        in_key, 0L, 0L, readers & ~dst_readers) AS (vertex_key, readers, leaking, hidden)"""
    mask_counts = (
        edges.selectExpr("cohort", "label", stack_expr)
        .filter("readers != 0 OR hidden != 0")
        .groupBy("cohort", "label", "vertex_key", "readers", "leaking")
        .agg(F.expr("bit_or(hidden) AS hidden"), F.expr("count(*) AS n"))
        .groupBy("cohort", "label", "readers", "leaking", "hidden")
        .agg(F.expr("sum(if(hidden = 0, n, 1)) AS count"))
    )
    metric_masks = {
        "n_edges": "readers",
        "n_leaking": "leaking",
        "n_hidden_vertices": "hidden",
    }
    agg_exprs = (
        F.expr(f"sum(if({in_mask(mask)}, count, 0)) AS {name}")
        for name, mask in metric_masks.items()
    )
    return (
        audience.unpack(mask_counts, spread="label, readers, leaking, hidden")
        .groupBy("user_name", "label")
        .agg(*agg_exprs)
        .filter("n_edges > 0")
    )


def compute_revocation_impact(store: Store, users: DataFrame) -> DataFrame:
    """Count the vertices, edges and entries each user would lose access to per revoked token.

    Each user is evaluated once with all their tokens and once with each token removed. Visibility
    is monotonic in the token set, so the loss is the difference between the two counts.
    """
    # Count the element itself as an extra entry with a public label.
    parts_expr = (
        "concat(array(struct(kind AS part, '' AS own_label)), "
        f"transform({entry_labels()}, own -> struct('entry' AS part, own AS own_label)))"
    )
    label_counts = materialize(
        store.elements()
        .selectExpr("visibility", f"inline({parts_expr})")
        .groupBy("part", "visibility", "own_label")
        .count()
    )
    scenarios = users.selectExpr(
        "*", "explode(array_append(tokens, '')) AS token"
    ).selectExpr("user_name", "token", "array_remove(tokens, token) AS tokens")
    audience = Audience(
        scenarios,
        label_counts.selectExpr("explode(array(visibility, own_label)) AS visibility"),
    )
    label_counts = audience.attach(
        label_counts, "visibility", "element_readers", spread="own_label"
    )
    label_counts = audience.attach(
        label_counts, "own_label", "own_readers", spread="visibility"
    )
    mask_counts = label_counts.groupBy(
        "cohort", "part", F.expr("element_readers & own_readers AS readers")
    ).agg(F.expr("sum(count) AS count"))
    metric_parts = {"vertices": "vertex", "edges": "edge", "entries": "entry"}
    metrics = {
        name: f"if(part = '{part}' AND {in_mask('readers')}, count, 0)"
        for name, part in metric_parts.items()
    }
    visible_counts = materialize(
        audience.totals(mask_counts, spread="readers", **metrics)
    )
    baseline_expr = f"struct({', '.join(metric_parts)}) AS had"
    baseline = visible_counts.filter("token = ''").selectExpr(
        "user_name", baseline_expr
    )
    return (
        visible_counts.filter("token != ''")
        .join(baseline, "user_name")
        .selectExpr(
            "user_name",
            "token",
            *(f"had.{name} - {name} AS lost_{name}" for name in metric_parts),
        )
    )
