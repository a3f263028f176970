"""Merge two graphs, or merge vertices within a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import overlay_properties
from edgewarden.functions.sql import Sql
from edgewarden.graph import PropertyGraph
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import join_endpoints


def _merge_latest(
    first: DataFrame, second: DataFrame, join_key: str, *extra_exprs: Sql
) -> DataFrame:
    attributes = [column for column in first.columns if column != join_key]
    attribute_struct = f"struct({', '.join(attributes)})"
    prefer_first = "b IS NULL OR (a IS NOT NULL AND a.written_at >= b.written_at)"
    latest_exprs = (
        f"if(first_leads, a.{c}, b.{c}) AS {c}" for c in attributes if c != "properties"
    )
    return (
        first.selectExpr(join_key, f"{attribute_struct} AS a")
        .join(second.selectExpr(join_key, f"{attribute_struct} AS b"), join_key, "full")
        .selectExpr("*", f"{prefer_first} AS first_leads")
        .selectExpr(
            join_key,
            *latest_exprs,
            f"if(first_leads, {overlay_properties('a.properties', 'b.properties')}, "
            f"{overlay_properties('b.properties', 'a.properties')}) AS properties",
            "first_leads",
            "a IS NOT NULL AND b IS NOT NULL AS in_both",
            *extra_exprs,
        )
    )


def merge_graphs_by_latest(
    first: PropertyGraph, second: PropertyGraph
) -> PropertyGraph:
    """Merge two loaded graphs without phantoms, matching vertices by id and edges by row key.

    The element with the later ``written_at`` takes precedence (``first`` on ties), and its missing
    properties are filled from the other. Adds the flags ``first_leads`` and ``in_both``. When a
    vertex's row key is replaced, edges from its graph are updated to use the new key.
    """
    replaced_key = "if(first_leads, b.row_key, a.row_key) AS lost_key"
    vertices = _merge_latest(first.vertices, second.vertices, "id", replaced_key)
    # The graphs may use the same row key for different vertices, so the join key includes the graph.
    key_template = "named_struct('in_first', {}, 'key', {})"
    key_mapping = vertices.filter("lost_key != row_key").selectExpr(
        f"{key_template.format('NOT first_leads', 'lost_key')} AS name",
        "row_key AS new_key",
    )
    edges = _merge_latest(first.edges, second.edges, "row_key")
    join_keys = (
        f"{key_template.format('first_leads', f'{side}_key')} AS {side}_name"
        for side in ("out", "in")
    )
    keyed_edges = edges.selectExpr("*", *join_keys)
    keyed_edges = join_endpoints(
        keyed_edges,
        materialize(key_mapping),
        "left",
        key="name",
        ends=("out_name", "in_name"),
    )
    new_keys = {
        "out_key": F.coalesce("src_new_key", "out_key"),
        "in_key": F.coalesce("dst_new_key", "in_key"),
    }
    rekeyed = keyed_edges.withColumns(new_keys).select(edges.columns)
    return PropertyGraph(vertices.drop("lost_key"), rekeyed)


def rewire_to_entities(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Map edge endpoints to their entities and count edges per ``(src, dst, label)``.

    ``entities`` has columns ``(id, entity, size)``; unmatched ids are treated as singleton entities.
    """
    return (
        join_endpoints(edges, entities, "left")
        .groupBy(
            F.expr("coalesce(src_entity, src) AS src"),
            F.expr("coalesce(dst_entity, dst) AS dst"),
            "label",
        )
        .agg(
            F.expr("count(*) AS n_edges"),
            F.expr("coalesce(max(src_size), 1) AS src_size"),
            F.expr("coalesce(max(dst_size), 1) AS dst_size"),
        )
    )
