"""Jobs that load a stored graph, preview it and report load diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewarden.functions.properties import property_value, property_values
from edgewarden.jobs.inputs import (
    JOB_USER,
    LOADER_TOKENS,
    MAIN_GRAPH,
    N_PROPERTIES,
    NUMERIC_GRAPH,
    open_numeric_store,
    open_store,
    output_location,
)
from edgewarden.operators import loading
from edgewarden.operators.members import (
    DEFAULT_NAME,
    DEFAULT_POSITION,
    build_member_graph,
)
from edgewarden.operators.preview import log_overview, preview
from edgewarden.sources.files import join_path
from edgewarden.sources.tables import read_table
from edgewarden.sources.versions import publish


def graph_load(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Load the graph visible to a user, log its size, and return its vertices and edges.

    Edge endpoints without a visible vertex appear as phantom vertices, which have a null row key.
    """
    loaded_graph = loading.load_graph(*open_store(spark, data_dir, graph, user))
    log_overview(loaded_graph)
    return loaded_graph.elements().selectExpr(
        "kind",
        "if(kind = 'vertex', id, NULL) AS id",
        "row_key",
        "src",
        "dst",
        "label",
        "visibility",
        N_PROPERTIES,
    )


def graph_load_numeric_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = NUMERIC_GRAPH,
    tokens: Sequence[str] = LOADER_TOKENS,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load a graph whose row keys are its ids, and return the load outcome of every visible row.

    A ``strict`` load fails if a key is not a 64-bit integer. Otherwise such rows are skipped and
    written in full to ``<output>/quarantine``.
    """
    store, reader = open_numeric_store(spark, data_dir, graph, tokens)
    if strict:
        loading.require_loadable(store, reader)
    else:
        quarantine_path = join_path(output_location(spark, output), "quarantine")
        publish(loading.find_unloadable_elements(store, reader), quarantine_path)
    log_overview(loading.load_graph(store, reader))
    return loading.classify_load_outcomes(store, reader)


def graph_summary(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Count the vertices and edges of a user's graph without reading any properties."""
    return loading.load_graph(*open_store(spark, data_dir, graph, user), ()).summary()


def graph_preview(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Return the first 20 vertices and edges of a user's graph, with total counts."""
    return preview(loading.load_graph(*open_store(spark, data_dir, graph, user)))


def graph_triplets(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Return every edge with the type and name of its source and destination vertices."""
    property_names = ("type", "name")
    loaded_graph = loading.load_graph(
        *open_store(spark, data_dir, graph, user), property_names, dangling="keep"
    )
    endpoint_exprs = (
        f"{property_value(name, f'{endpoint}_properties')} AS {endpoint}_{name}"
        for endpoint in ("src", "dst")
        for name in property_names
    )
    return loaded_graph.triplets().selectExpr(
        "row_key", "label", "src", "dst", *endpoint_exprs
    )


def vertex_property_map(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = NUMERIC_GRAPH,
    tokens: Sequence[str] = LOADER_TOKENS,
    as_text: bool = True,
) -> DataFrame:
    """Return each vertex's numeric id and a map from property name to value.

    With ``as_text``, the map is formatted as sorted ``name=value`` lines. Otherwise it is returned
    as the map column ``values``.
    """
    vertices = loading.scan_vertices(
        *open_numeric_store(spark, data_dir, graph, tokens)
    )
    property_maps = vertices.selectExpr(
        "row_key", "id", N_PROPERTIES, f"{property_values()} AS values"
    )
    if not as_text:
        return property_maps
    lines_expr = "transform(sort_array(map_entries(values)), p -> concat_ws('=', p.key, p.value))"
    return property_maps.selectExpr(
        "* EXCEPT (values)", rf"array_join({lines_expr}, '\n') AS property_text"
    )


def phantom_vertices(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Return edge endpoints with no vertex in a user's graph, and the reason each is missing."""
    return loading.explain_phantoms(*open_store(spark, data_dir, graph, user))


def duplicate_vertex_ids(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, user: str = JOB_USER
) -> DataFrame:
    """Report the vertices dropped when a load deduplicates by long id, and the data lost."""
    return loading.find_discarded_duplicates(*open_store(spark, data_dir, graph, user))


def member_graph_build(
    spark: SparkSession,
    data_dir: str,
    *,
    default_name: str = DEFAULT_NAME,
    default_position: str = DEFAULT_POSITION,
) -> DataFrame:
    """Return the collaboration graph's members, using defaults for ids found only in links."""
    members = read_table(spark, data_dir, "members")
    links = read_table(spark, data_dir, "member_links")
    return build_member_graph(members, links, default_name, default_position).vertices
