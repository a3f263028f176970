"""Graph traversal jobs: hop counts, shortest paths and hierarchies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from edgewarden.algorithms import diffusion, hops, paths
from edgewarden.algorithms.hierarchy import find_ancestors
from edgewarden.functions.sql import quote
from edgewarden.graph import PropertyGraph
from edgewarden.jobs.inputs import JOB_USER, MAIN_GRAPH, open_members, open_store
from edgewarden.operators.loading import load_edges, load_graph
from edgewarden.operators.members import with_link_lengths
from edgewarden.operators.neighbourhoods import get_top_ids_by_in_degree
from edgewarden.plans.checkpoints import materialize
from edgewarden.sources.generators import generate_lognormal_graph
from edgewarden.sources.tables import read_table

DEFAULT_N_LANDMARKS = 8
_PATH_TEXT = "array_join(CAST(path AS ARRAY<STRING>), ',') AS path"


def landmark_hops(
    spark: SparkSession, data_dir: str, *, landmark: int = 3
) -> DataFrame:
    """Compute each member's hop count to a landmark, or null if it is unreachable."""
    hop_graph = hops.hops_to_landmark(open_members(spark, data_dir), landmark)
    return hop_graph.vertices.selectExpr("id", "hops")


def landmark_triplets(
    spark: SparkSession, data_dir: str, *, landmark: int = 3
) -> DataFrame:
    """List linked pairs with both endpoints' hops to a landmark, flagging links that get closer."""
    hop_graph = hops.hops_to_landmark(open_members(spark, data_dir), landmark)
    return (
        hop_graph.group_edges(n_links="count(*)")
        .triplets()
        .selectExpr(
            "src",
            "dst",
            "n_links",
            "src_hops",
            "dst_hops",
            "(src_hops = dst_hops + 1) IS TRUE AS leads_closer",
        )
    )


def multi_landmark_hops(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    landmarks: Sequence[int] | None = None,
    as_maps: bool = False,
) -> DataFrame:
    """Compute each vertex's hop count to several landmarks, by default the top eight by in-degree.

    Returns one row per reachable pair or, with ``as_maps``, one landmark-to-hops map per vertex.
    """
    loaded_graph = load_graph(*open_store(spark, data_dir, graph, user), ())
    if landmarks is None:
        landmarks = get_top_ids_by_in_degree(loaded_graph.edges, DEFAULT_N_LANDMARKS)
    if as_maps:
        return hops.with_landmark_maps(loaded_graph, landmarks).vertices.selectExpr(
            "id", "landmarks"
        )
    return hops.hops_to_landmarks(loaded_graph, landmarks)


def sssp_paths(
    spark: SparkSession, data_dir: str, *, source: int = 0, max_steps: int | None = None
) -> DataFrame:
    """Find a shortest weighted path, and its distance, from ``source`` to every member."""
    weighted_graph = with_link_lengths(open_members(spark, data_dir))
    shortest_paths = paths.shortest_paths(weighted_graph, source, max_steps)
    return shortest_paths.selectExpr("id", "dist", _PATH_TEXT)


def lognormal_graph_sssp(
    spark: SparkSession,
    data_dir: str,
    *,
    n_vertices: int | None = None,
    seed: int = 42,
    source: int = 0,
) -> DataFrame:
    """Generate a graph with log-normal out-degrees and run single-source shortest paths on it.

    ``n_vertices`` defaults to the number of members, giving a baseline of comparable size.
    """
    if n_vertices is None:
        n_vertices = (
            read_table(spark, data_dir, "members")
            .select("member_id")
            .distinct()
            .count()
        )
    graph = generate_lognormal_graph(spark, n_vertices, seed)
    return graph.join_vertices(paths.shortest_paths(graph, source)).vertices.selectExpr(
        "id",
        "out_degree",
        "array_join(CAST(targets AS ARRAY<STRING>), ',') AS targets",
        "dist",
        _PATH_TEXT,
    )


def nearest_source(
    spark: SparkSession, data_dir: str, *, position: str = "professor"
) -> DataFrame:
    """Assign every member to the nearest member with the given position, by weighted distance."""
    sources = read_table(spark, data_dir, "members").filter(f"pos = {quote(position)}")
    weighted_graph = with_link_lengths(open_members(spark, data_dir))
    return paths.find_nearest_sources(
        weighted_graph, sources.selectExpr("member_id AS id")
    )


def superstep_limited_distances(
    spark: SparkSession,
    data_dir: str,
    *,
    source: int = 0,
    max_links: int = 4,
    directions: Sequence[str] = ("out", "in", "either"),
) -> DataFrame:
    """Compute shortest weighted distances within ``max_links`` hops, once per edge direction."""
    weighted_graph = with_link_lengths(open_members(spark, data_dir))
    graph = PropertyGraph(
        materialize(weighted_graph.vertices.selectExpr("id")), weighted_graph.edges
    )
    distances_by_direction = (
        paths.find_hop_limited_distances(
            graph, source, max_links, direction
        ).selectExpr(f"{quote(direction)} AS direction", "*")
        for direction in directions
    )
    return reduce(DataFrame.union, distances_by_direction)


def superstep_load_diffusion(
    spark: SparkSession,
    data_dir: str,
    *,
    load_per_link: int = 10,
    max_supersteps: int = 5,
    directions: Sequence[str] = ("out", "in", "either", "both"),
) -> DataFrame:
    """Balance member loads by diffusion along links, once per active edge direction."""
    members = diffusion.with_degrees(open_members(spark, data_dir))
    graph = members.map_vertices(load=f"{int(load_per_link)} * degree")
    graph = PropertyGraph(materialize(graph.vertices), graph.edges)
    return diffusion.diffuse_loads(graph, list(directions), max_supersteps)


def org_ancestors(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """List all ancestors of each organisation, handling multiple parents and cycles."""
    return find_ancestors(
        load_edges(*open_store(spark, data_dir, graph, user), label="unit_of")
    )
