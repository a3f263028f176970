"""Jobs that map, filter, mask and merge a loaded graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewarden.functions.properties import property_value, with_property
from edgewarden.functions.sql import quote
from edgewarden.graph import PropertyGraph
from edgewarden.jobs.inputs import (
    JOB_USER,
    LOADER_TOKENS,
    MAIN_GRAPH,
    N_PROPERTIES,
    NUMERIC_GRAPH,
    open_numeric_store,
    open_store,
)
from edgewarden.operators import neighbourhoods
from edgewarden.operators.loading import (
    load_edges,
    load_graph,
    load_vertices,
    scan_vertices,
)
from edgewarden.operators.members import deduplicate_members
from edgewarden.operators.preview import log_overview
from edgewarden.sources.tables import read_table

# Default values for the vertex name and edge age set by graph_stamp_properties.
STAMPED_NAME, STAMPED_AGE = "xiaolan", 3333

_MAX_ROW_KEY_AGGREGATES = {"row_key": "max(row_key)", "label": "max_by(label, row_key)"}


def graph_stamp_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    vertex_name: str = STAMPED_NAME,
    edge_age: int = STAMPED_AGE,
) -> DataFrame:
    """Set a public ``name`` on every vertex and ``age`` on every edge; return all properties."""
    updated_graph = (
        load_graph(*open_store(spark, data_dir, graph, user))
        .map_vertices(properties=with_property("name", quote(vertex_name)))
        .map_edges(
            properties=with_property("age", str(int(edge_age)), value_type="int")
        )
    )
    log_overview(updated_graph, with_properties=True)
    return (
        updated_graph.elements()
        .selectExpr("kind", "id", "row_key", "inline(map_values(properties))")
        .drop("value_type")
        .fillna({"visibility": ""})
    )


def graph_focus_mask_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    target: int | None = None,
    extra_vertex: int | None = None,
) -> DataFrame:
    """Extract the subgraph of a target's incoming edges plus one vertex, and merge parallel edges.

    By default the target has the highest in-degree and the extra vertex has the smallest id. Each
    subgraph vertex is returned with its merged outgoing edge, which keeps the maximum row key.
    """
    full_graph = load_graph(*open_store(spark, data_dir, graph, user))
    if target is None:
        target = next(
            iter(neighbourhoods.get_top_ids_by_in_degree(full_graph.edges, 1)), None
        )
    if extra_vertex is None:
        extra_vertex = full_graph.vertices.selectExpr("min(id)").first()[0]
    subgraph = neighbourhoods.extract_incoming_subgraph(
        full_graph, target, extra_vertex
    )
    merged_graph = subgraph.group_edges(n_merged="count(*)", **_MAX_ROW_KEY_AGGREGATES)
    outgoing_edges = merged_graph.edges.selectExpr(
        "src AS id", "n_merged", "row_key AS edge_key", "label"
    )
    return merged_graph.join_vertices(outgoing_edges).vertices.selectExpr(
        "id",
        "row_key",
        "false AS is_target" if target is None else f"id = {int(target)} AS is_target",
        "coalesce(n_merged, 0) AS n_merged",
        "edge_key",
        "label",
    )


def graph_mask(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    other_graph: str = NUMERIC_GRAPH,
    tokens: Sequence[str] = LOADER_TOKENS,
) -> DataFrame:
    """Restrict a user's graph to the vertices and edges also present in the numeric graph."""
    user_graph = load_graph(*open_store(spark, data_dir, graph, user))
    numeric_graph = load_graph(
        *open_numeric_store(spark, data_dir, other_graph, tokens)
    )
    return (
        user_graph.mask(numeric_graph)
        .elements()
        .selectExpr("kind", "id", "row_key", "dst", "label")
    )


def graph_filter_by_degree(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    above: int = 0,
) -> DataFrame:
    """Return the subgraph induced by vertices with an out-degree greater than ``above``."""
    filtered_graph = load_graph(*open_store(spark, data_dir, graph, user)).filter(
        lambda g: g.join_vertices(neighbourhoods.compute_out_degrees(g.edges)),
        vertex_predicate=f"coalesce(out_degree, 0) > {int(above)}",
    )
    return filtered_graph.elements().selectExpr(
        "kind", "id", "row_key", "dst", N_PROPERTIES
    )


def subgraph_by_predicates(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    older_than: int = 15,
) -> DataFrame:
    """Return users above an age, and ``follows`` edges among them where ``src_age >= dst_age``."""
    store, reader = open_store(spark, data_dir, graph, user)
    loaded_graph = load_graph(store, reader, ("type", "age"), dangling="keep")
    subgraph = loaded_graph.map_vertices(age=neighbourhoods.AGE).subgraph(
        f"{property_value('type')} = 'user' AND age > {int(older_than)}",
        "label = 'follows' AND src_age >= dst_age",
    )
    return subgraph.elements().selectExpr("kind", "row_key", "id", "dst")


def group_parallel_edges(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Merge parallel edges into a single edge with their count and total weight."""
    store, reader = open_store(spark, data_dir, graph, user)
    # Only edges are returned, so there is no need to deduplicate vertices by id.
    loaded_graph = PropertyGraph(
        scan_vertices(store, reader, ()), load_edges(store, reader, ["weight"])
    )
    total_weight_expr = f"sum(coalesce({neighbourhoods.STATED_WEIGHT}, 1D))"
    return loaded_graph.group_edges(
        n_edges="count(*)", **_MAX_ROW_KEY_AGGREGATES, total_weight=total_weight_expr
    ).edges


def map_edge_weights(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Parse each edge's weight as a number and compute its share of the source vertex's total."""
    edges = load_edges(*open_store(spark, data_dir, graph, user), ["weight"])
    return neighbourhoods.compute_weight_shares(edges)


def filter_vertices_by_age(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = NUMERIC_GRAPH,
    tokens: Sequence[str] = LOADER_TOKENS,
    older_than: int = 15,
) -> DataFrame:
    """Filter vertices by age, treating a missing, hidden or unparseable age as 0."""
    vertices = load_vertices(
        *open_numeric_store(spark, data_dir, graph, tokens), ("age", "name")
    )
    return vertices.selectExpr(
        "id",
        f"coalesce({neighbourhoods.AGE}, 0) AS age",
        f"{property_value('name')} AS name",
    ).filter(f"age > {int(older_than)}")


def filter_members_by_position(
    spark: SparkSession, data_dir: str, *, position: str = "postdoc"
) -> DataFrame:
    """Filter members by position, adding the total match count to every row."""
    members = deduplicate_members(read_table(spark, data_dir, "members"))
    matching_members = members.filter(f"pos = {quote(position)}").selectExpr(
        "id", "name"
    )
    return matching_members.withColumn(
        "n_matches", matching_members.selectExpr("count(*)").scalar()
    )


def filter_descending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links whose source id is greater than their destination id."""
    links = read_table(spark, data_dir, "member_links").filter("src > dst")
    return links.selectExpr("src", "dst", "relation", "double(weight) AS weight")
