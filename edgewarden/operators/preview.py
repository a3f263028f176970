"""Deterministic, row-limited previews of a loaded graph."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import property_values
from edgewarden.graph import PropertyGraph

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
_SORT_COLUMNS = "id", "dst", "row_key"


class _GraphHead:
    """The first ``limit`` vertices and edges of a graph in id order, and the ``totals`` by kind.

    A single job over the key columns selects them. Other columns, especially properties, are then
    computed only for the few elements in ``graph``.
    """

    def __init__(self, full_graph: PropertyGraph, limit: int):
        if limit < 1:
            raise ValueError(f"a preview shows at least one row, not {limit}")

        def sort_and_limit(vertices: DataFrame, edges: DataFrame) -> PropertyGraph:
            return PropertyGraph(
                vertices.orderBy("id").limit(limit),
                edges.orderBy("src", "dst", "row_key").limit(limit),
            )

        keys = (
            sort_and_limit(full_graph.vertices, full_graph.edges)
            .elements()
            .selectExpr("kind", *_SORT_COLUMNS, "label")
        )
        counts = full_graph.elements().groupBy("kind").agg(F.expr("count(*) AS total"))
        rows = keys.unionByName(counts, allowMissingColumns=True).collect()
        self.keys = [row for row in rows if row.total is None]
        self.totals = Counter({row.kind: row.total for row in rows if row.total})

        def build_max_id_filter(kind: str, column: str) -> str:
            return f"{column} <= {max((r.id for r in self.keys if r.kind == kind), default=0)}L"

        self.graph = sort_and_limit(
            full_graph.vertices.filter(build_max_id_filter("vertex", "id")),
            full_graph.edges.filter(build_max_id_filter("edge", "src")),
        )


def preview(graph: PropertyGraph, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first vertices and edges in id order, with property names and totals by kind."""
    head = _GraphHead(graph, limit)
    names = "coalesce(array_join(sort_array(map_keys(properties)), ','), '') AS property_names"
    total = f"if(kind = 'vertex', {head.totals['vertex']}L, {head.totals['edge']}L) AS total"
    return (
        head.graph.elements()
        .groupBy("kind")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({', '.join(_SORT_COLUMNS)}, {names}))) AS head"
            )
        )
        .selectExpr("kind", "posexplode(head) AS (at, element)")
        .selectExpr("kind", "at + 1 AS place", "element.*", total)
    )


def log_overview(graph: PropertyGraph, with_properties: bool = False) -> None:
    """Log the first vertices and edges, followed by the total count of each."""
    head = _GraphHead(graph, PREVIEW_ROWS)
    rows = head.keys
    if with_properties:
        values = f"{property_values()} AS properties"
        rows = (
            head.graph.elements()
            .selectExpr("kind", *_SORT_COLUMNS, "label", values)
            .collect()
        )
    for row in rows:
        log.info(
            "%s",
            {name: value for name, value in row.asDict().items() if value is not None},
        )
    log.info(
        "the graph has %d edges and %d vertices",
        head.totals["edge"],
        head.totals["vertex"],
    )
