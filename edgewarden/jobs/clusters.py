"""Clustering and community detection jobs for the collaboration graph."""

import logging

from pyspark.sql import DataFrame, SparkSession

from edgewarden.algorithms import cohesion, communities, components
from edgewarden.algorithms.spanning_forest import spanning_forest
from edgewarden.jobs.inputs import open_members
from edgewarden.operators.members import with_link_lengths
from edgewarden.sources.tables import read_table

log = logging.getLogger(__name__)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into connected components, ignoring link direction."""
    return components.connected_components(open_members(spark, data_dir))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members that are mutually reachable through directed links."""
    return components.strongly_connected_components(open_members(spark, data_dir))


def k_core(spark: SparkSession, data_dir: str, *, k: int = 4) -> DataFrame:
    """Find the maximal subgraph in which every member has at least ``k`` neighbours."""
    return cohesion.k_core(read_table(spark, data_dir, "member_links"), k)


def label_propagation(
    spark: SparkSession, data_dir: str, *, steps: int = 5
) -> DataFrame:
    """Detect communities by iteratively assigning each member its most common neighbour label."""
    return communities.propagate_labels(open_members(spark, data_dir), steps)


def modularity_communities(
    spark: SparkSession, data_dir: str, *, tolerance: float = communities.TOLERANCE
) -> DataFrame:
    """Detect communities by maximizing modularity, and log the final modularity score."""
    clustering = communities.maximize_modularity(
        open_members(spark, data_dir), tolerance
    )
    log.info("the clustering has modularity %.4f", clustering.modularity)
    return clustering.members


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimum spanning tree for each connected component, weighted by link length."""
    weighted_edges = with_link_lengths(open_members(spark, data_dir)).edges
    return spanning_forest(
        weighted_edges.selectExpr("src", "dst", "bigint(length) AS length")
    )
