"""Random graphs of any size, generated in parallel and reproducible from a seed."""

import math
from statistics import NormalDist

from pyspark.sql import SparkSession

from edgewarden.functions.sql import Sql, let, deterministic_uniform
from edgewarden.graph import PropertyGraph
from edgewarden.plans.settings import SHUFFLE_PARTITIONS

VERTICES_PER_TASK = 20_000
# Upper bound on the probability that rejection sampling finds no valid degree for a vertex.
_MAX_FAILURE_PROBABILITY = 1e-24


def _truncated_degree(n_vertices: int, seed: int, mu: float, sigma: float) -> Sql:
    p_reject = 1 - NormalDist(mu, sigma).cdf(math.log(n_vertices))
    if p_reject > 1 - 1e-5:
        raise ValueError(
            f"degrees with mu={mu} and sigma={sigma} never fit {n_vertices} vertices"
        )
    max_draws = math.ceil(
        math.log(_MAX_FAILURE_PROBABILITY) / math.log(max(p_reject, 1e-12))
    )
    # Box-Muller transform: convert two uniform samples into one normal sample.
    radius = f"sqrt(-2 * ln({deterministic_uniform(f'{seed}L', 'id', '_draw', '1')}))"
    angle = f"2 * pi() * {deterministic_uniform(f'{seed}L', 'id', '_draw', '2')}"
    sample = f"exp({mu} + {sigma} * {radius} * cos({angle}))"
    accepted = let(
        "_drawn", sample, f"if(_drawn < {n_vertices}, CAST(floor(_drawn) AS INT), NULL)"
    )
    first_accepted = (
        f"aggregate(sequence(1, {max_draws}), CAST(NULL AS INT), "
        f"(_degree, _draw) -> coalesce(_degree, {accepted}))"
    )
    return f"coalesce({first_accepted}, 0)"


def generate_lognormal_graph(
    spark: SparkSession, n_vertices: int, seed: int, mu: float = 4.0, sigma: float = 1.3
) -> PropertyGraph:
    """Generate a graph with log-normally distributed out-degrees less than ``n_vertices``.

    Vertex ids are ``0 .. n_vertices - 1``. Targets are sampled uniformly and independently, so
    self-loops and parallel edges can occur. Vertices have ``out_degree`` and ``targets``; edges
    have ``length`` 1.
    """
    if n_vertices < 0:
        raise ValueError(f"the number of vertices cannot be negative: {n_vertices}")
    size = max(n_vertices, 1)
    min_tasks = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    n_tasks = max(min_tasks, math.ceil(size / VERTICES_PER_TASK))
    degree = _truncated_degree(size, seed, mu, sigma)
    target = f"pmod(xxhash64({seed}L, id, _at), {size}L)"
    targets = f"transform(array_repeat(0, out_degree), (_zero, _at) -> {target})"
    # Partition by id before adding the target arrays, so later joins do not shuffle them.
    ids = spark.range(0, n_vertices).repartition(n_tasks, "id")
    out_degrees = ids.selectExpr("id", f"{degree} AS out_degree")
    return PropertyGraph(
        out_degrees.selectExpr("id", "out_degree", f"{targets} AS targets"),
        out_degrees.selectExpr(
            "id AS src", f"explode({targets}) AS dst", "1D AS length"
        ),
    )
