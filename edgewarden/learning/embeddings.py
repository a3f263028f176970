"""Vertex embeddings by random projection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.simple_graphs import undirected_links
from edgewarden.functions.sql import Sql, let, deterministic_uniform
from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import RECEIVER, adjacency_of, own
from edgewarden.plans.iteration import run_steps

# Coordinates are summed as fixed-point integers so that results do not depend on row order.
_FIXED_POINT_SCALE = 2**24


def _scale_to_norm(vector: Sql, norm: Sql) -> Sql:
    factor = f"{norm} / greatest(sqrt(aggregate(_v, 0D, (sum, x) -> sum + pow(x, 2))), 1e-12)"
    return let("_v", vector, let("_factor", factor, "transform(_v, x -> x * _factor)"))


def embed_vertices(
    graph: PropertyGraph, dimensions: int = 32, steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return ``(id, embedding)``, where similar neighbourhoods produce similar unit vectors.

    Each vertex starts with a random vector and adds its neighbours' vectors ``steps`` times, giving
    a low-dimensional projection of its local walks (Chen et al., "Fast and Accurate Network
    Embeddings via Very Sparse Random Projection", 2019). Vectors are weighted by
    ``1 / sqrt(degree + 1)`` so that hubs do not dominate every embedding.
    """
    if dimensions < 1:
        raise ValueError(f"at least one dimension is needed, not {dimensions}")

    def scale_by_degree(vector: Sql) -> Sql:
        return f"CAST({_scale_to_norm(vector, f'{_FIXED_POINT_SCALE} / sqrt(degree + 1)')} AS ARRAY<INT>) AS vector"

    uniform = deterministic_uniform(str(int(seed)), "id", "d")
    random_vector = f"transform(sequence(1, {dimensions}), d -> {uniform} - 0.5D)"
    receiver = F.expr(f"{RECEIVER} AS id")
    aggregations = (
        F.expr(f"max({own('degree')}) AS degree"),
        F.expr(
            f"array({', '.join(f'sum(vector[{d}])' for d in range(dimensions))}) AS total"
        ),
    )
    with adjacency_of(
        undirected_links(graph.edges), load=1 + dimensions / 8
    ) as adjacency:

        def propagate(state: DataFrame) -> DataFrame:
            aggregated = adjacency.scatter(state).groupBy(receiver).agg(*aggregations)
            return aggregated.selectExpr("id", "degree", scale_by_degree("total"))

        degrees = (
            graph.vertices.selectExpr("id")
            .join(adjacency.senders(), "id", "full")
            .fillna(0)
        )
        vectors = run_steps(
            degrees.selectExpr("id", "degree", scale_by_degree(random_vector)),
            propagate,
            steps,
        )
    return vectors.selectExpr("id", f"{_scale_to_norm('vector', '1D')} AS embedding")
