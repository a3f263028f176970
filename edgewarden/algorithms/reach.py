"""Approximate k-hop neighbourhood sizes, for graphs whose hubs make exact sets too large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.simple_graphs import directed_links
from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import RECEIVER, adjacency_of, own
from edgewarden.plans.iteration import run_steps


def estimate_reach_sizes(
    graph: PropertyGraph, max_radius: int = 4, sketch_bits: int = 9
) -> DataFrame:
    """Return ``(id, radius, approx_reach)``, the estimated vertex count within each radius.

    The count includes the vertex itself. Each vertex keeps a HyperLogLog sketch of its reachable set
    and merges in its successors' sketches once per radius (Boldi, Rosa and Vigna, "HyperANF", 2011).
    The standard error is about ``2 ** (-sketch_bits / 2)``, 4.5% by default.
    """
    merged_sketch = "hll_union_agg(sketch)"
    previous_sizes = f"first({own('sizes')}, true)"
    receiver = F.expr(f"{RECEIVER} AS id")
    aggregates = (
        F.expr(f"{merged_sketch} AS sketch"),
        F.expr(
            f"array_append({previous_sizes}, greatest(hll_sketch_estimate({merged_sketch}), array_max({previous_sizes}))) "
            "AS sizes"
        ),
    )
    initial_state = graph.vertices.groupBy("id").agg(
        F.expr(f"hll_sketch_agg(id, {int(sketch_bits)}) AS sketch"),
        F.expr("array(1L) AS sizes"),
    )
    reversed_edges = directed_links(graph.reverse().edges)
    with adjacency_of(reversed_edges, load=2**sketch_bits / 40) as adjacency:

        def merge_sketches(state: DataFrame) -> DataFrame:
            return adjacency.scatter(state).groupBy(receiver).agg(*aggregates)

        final_state = run_steps(initial_state, merge_sketches, max_radius)
    return final_state.selectExpr(
        "id", "posexplode(sizes) AS (radius, approx_reach)"
    ).filter("radius > 0")
