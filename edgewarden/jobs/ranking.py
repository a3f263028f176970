"""Jobs that rank vertices by PageRank."""

from pyspark.sql import DataFrame, SparkSession

from edgewarden.algorithms import pagerank as ranks
from edgewarden.functions.properties import property_value, with_property
from edgewarden.jobs.inputs import (
    JOB_USER,
    MAIN_GRAPH,
    N_PROPERTIES,
    open_members,
    open_store,
    separate_output_location,
)
from edgewarden.operators.loading import load_graph, scan_vertices, to_store
from edgewarden.search.documents import build_store_documents
from edgewarden.search.index import SearchIndex
from edgewarden.sources.files import join_path
from edgewarden.sources.store import write_store


def pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.0001,
    reset: float = 0.15,
    max_steps: int = 1000,
) -> DataFrame:
    """Rank all members by PageRank; fail if it has not converged within ``max_steps``."""
    return ranks.pagerank(open_members(spark, data_dir), tolerance, reset, max_steps)


def personalized_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    source: int = 0,
    steps: int = 10,
    reset: float = 0.15,
) -> DataFrame:
    """Score every member's proximity to ``source`` using a random walk with restart."""
    return ranks.personalized_pagerank(
        open_members(spark, data_dir), source, steps, reset
    )


def pagerank_write_back(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    tolerance: float = 0.0001,
    output: str | None = None,
) -> DataFrame:
    """Save a user's graph with each vertex's rank as the public property ``pagerank``.

    The ranked vertices are also upserted into the document index at ``<output>/index``.
    """
    output_path = separate_output_location(spark, output, data_dir)
    store, reader = open_store(spark, data_dir, graph, user)
    loaded_graph = load_graph(store, reader, dangling="keep")
    # Cast to decimal to avoid scientific notation, so the stored rank parses back as a number.
    properties_expr = with_property(
        "pagerank", "CAST(rank AS DECIMAL(28, 9))", value_type="double"
    )
    ranked_graph = loaded_graph.join_vertices(
        ranks.pagerank(loaded_graph, tolerance)
    ).map_vertices(properties=properties_expr)
    saved_store = write_store(to_store(ranked_graph), output_path, graph)
    index = SearchIndex(spark, join_path(output_path, "index")).claim(graph, user)
    index.merge(build_store_documents(saved_store, reader).filter("kind = 'vertex'"))
    return scan_vertices(saved_store, reader).selectExpr(
        "row_key", "id", f"double({property_value('pagerank')}) AS rank", N_PROPERTIES
    )
