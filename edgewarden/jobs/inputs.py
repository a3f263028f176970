"""Shared input loaders and output path helpers for jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewarden.functions.visibility import Reader
from edgewarden.graph import PropertyGraph
from edgewarden.operators.loading import with_ids_from_keys
from edgewarden.operators.members import build_member_graph
from edgewarden.plans.checkpoints import new_scratch_location
from edgewarden.search.index import SearchIndex
from edgewarden.search.queries import prepare_searches
from edgewarden.sources.files import join_path, qualify_path
from edgewarden.sources.store import Store, check_graph_name, read_store
from edgewarden.sources.tables import read_table, read_users, resolve_reader

# Job defaults: the main graph and run-as user, then the numeric-key graph and its tokens.
MAIN_GRAPH, JOB_USER = "store", "root"
NUMERIC_GRAPH = "numeric"
LOADER_TOKENS = ("vis22", "vis1")

N_PROPERTIES = "if(properties IS NULL, 0, size(properties)) AS n_properties"


def open_store(
    spark: SparkSession, data_dir: str, graph: str, user: str
) -> tuple[Store, Reader]:
    """Return the store for ``graph`` and a reader with ``user``'s authorizations."""
    return read_store(spark, data_dir, graph), resolve_reader(spark, data_dir, user)


def open_numeric_store(
    spark: SparkSession, data_dir: str, graph: str, tokens: Sequence[str]
) -> tuple[Store, Reader]:
    """Return the store for ``graph`` with row keys as bigint ids, and a reader with ``tokens``."""
    return with_ids_from_keys(read_store(spark, data_dir, graph)), Reader(*tokens)


def open_members(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Load the collaboration graph from the ``members`` and ``member_links`` tables."""
    return build_member_graph(
        read_table(spark, data_dir, "members"),
        read_table(spark, data_dir, "member_links"),
    )


def open_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved searches with their query terms and their users' tokens."""
    saved_searches = read_table(spark, data_dir, "saved_searches")
    return prepare_searches(saved_searches, read_users(spark, data_dir))


def output_location(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new scratch path in the shared directory if it is None."""
    return new_scratch_location(spark, "output") if output is None else output


def open_index(
    spark: SparkSession, output: str | None, graph: str, user: str
) -> SearchIndex:
    """Open the index at ``<output>/index``. It must be new or belong to ``graph`` and ``user``."""
    check_graph_name(graph)
    return SearchIndex(spark, join_path(output_location(spark, output), "index")).claim(
        graph, user
    )


def separate_output_location(
    spark: SparkSession, output: str | None, data_dir: str
) -> str:
    """Resolve ``output``, rejecting ``data_dir`` so a partial graph cannot overwrite its source."""
    location = output_location(spark, output)
    if qualify_path(spark, location) == qualify_path(spark, data_dir):
        raise ValueError(
            "this job saves only what its reader sees, so it needs a separate output"
        )
    return location
