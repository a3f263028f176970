"""Diffusion-based balancing of integer loads between adjacent vertices, as a vertex program."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.supersteps import VertexProgram, run_supersteps
from edgewarden.functions.sql import quote
from edgewarden.graph import PropertyGraph

# The divisor exceeds both degrees, so a vertex's total outflow never exceeds its load.
_FLOW = "(src_value.load - dst_value.load) DIV (1 + greatest(src_value.degree, dst_value.degree))"

_DIFFUSION = VertexProgram(
    start="struct(load, degree, 0 AS n_active)",
    to_dst=f"nullif({_FLOW}, 0)",
    to_src=f"-nullif({_FLOW}, 0)",
    merge="sum(message)",
    update="struct(value.load + message AS load, value.degree, value.n_active + 1 AS n_active)",
)


def with_degrees(graph: PropertyGraph) -> PropertyGraph:
    """Return the graph with each vertex's ``degree`` (in plus out) and no other properties."""
    endpoints = graph.edges.selectExpr("explode(array(src, dst)) AS id", "1L AS degree")
    endpoints = endpoints.union(graph.vertices.selectExpr("id", "0L"))
    degrees = endpoints.groupBy("id").agg(F.expr("sum(degree) AS degree"))
    return PropertyGraph(degrees, graph.edges.select("src", "dst"))


def diffuse_loads(
    graph: PropertyGraph, direction: str | list[str], max_supersteps: int | None
) -> DataFrame:
    """Diffuse load from high to low along active edges and return ``(id, load, n_active)``.

    Vertices must have ``load`` and ``degree`` columns. ``n_active`` counts the supersteps in which
    a vertex received messages. Total load is conserved. If ``direction`` is a list, the result has
    one set of rows per direction and a leading ``direction`` column.
    """
    balanced = run_supersteps(graph, _DIFFUSION, direction, max_supersteps).vertices
    output_cols = "id", "value.load", "value.n_active"
    if isinstance(direction, str):
        return balanced.selectExpr(*output_cols)
    structs = (
        f"struct({quote(name)} AS direction, value_{name} AS value)"
        for name in direction
    )
    unpivoted = balanced.selectExpr("id", f"inline(array({', '.join(structs)}))")
    return unpivoted.selectExpr("direction", *output_cols)
