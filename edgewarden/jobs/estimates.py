"""Approximation jobs that accept a bounded error in exchange for a much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from edgewarden.algorithms.betweenness import betweenness
from edgewarden.algorithms.reach import estimate_reach_sizes
from edgewarden.jobs.inputs import JOB_USER, MAIN_GRAPH, open_members, open_store
from edgewarden.operators.loading import load_edges
from edgewarden.operators.profiles import (
    estimate_degree_quantiles,
    estimate_property_cardinalities,
)


def approx_property_cardinality(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Estimate the number of distinct values per property, for sizing the search index."""
    return estimate_property_cardinalities(*open_store(spark, data_dir, graph, user))


def approx_degree_quantiles(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Estimate the degree distribution per edge label and direction to detect skew."""
    return estimate_degree_quantiles(
        load_edges(*open_store(spark, data_dir, graph, user))
    )


def approx_reach_sizes(
    spark: SparkSession, data_dir: str, *, max_radius: int = 4
) -> DataFrame:
    """Estimate the number of members reachable from each member within 1 to ``max_radius`` hops."""
    return estimate_reach_sizes(open_members(spark, data_dir), max_radius)


def approx_betweenness(
    spark: SparkSession,
    data_dir: str,
    *,
    n_pairs: int = 1600,
    seed: int = 0,
    tolerance: float = 0.2,
) -> DataFrame:
    """Estimate the betweenness centrality of members."""
    return betweenness(open_members(spark, data_dir), n_pairs, seed, tolerance)
