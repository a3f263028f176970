"""Jobs that run saved searches, restricting results to what each search's user can see."""

from pyspark.sql import DataFrame, SparkSession

from edgewarden.jobs.inputs import (
    JOB_USER,
    MAIN_GRAPH,
    open_index,
    open_searches,
    open_store,
)
from edgewarden.operators.changes import get_latest_changes
from edgewarden.plans.checkpoints import Checkpoint
from edgewarden.search import documents, queries
from edgewarden.search.index import SearchIndex
from edgewarden.search.postings import explode_term_occurrences
from edgewarden.sources.store import ELEMENT_KEY, read_store
from edgewarden.sources.tables import read_table, resolve_reader


def _get_or_build_index(
    spark: SparkSession, data_dir: str, graph: str, user: str, output: str | None
) -> SearchIndex:
    """Return the index at ``output``, reading the store only if the index must be built."""
    index = open_index(spark, output, graph, user)
    if not index.exists():
        documents.rebuild_index(index, *open_store(spark, data_dir, graph, user))
    index.make_searchable()
    return index


def search_all_terms(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Find the vertices and edges that contain every term of a search."""
    postings = explode_term_occurrences(read_store(spark, data_dir, graph).elements())
    return queries.match_all_terms(postings, open_searches(spark, data_dir))


def search_term_index(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
) -> DataFrame:
    """Find elements containing every search term, using the term index instead of the store.

    The index at ``<output>/index`` is built as ``user`` if missing, and rejected if it belongs to
    another user or graph. Results must be visible to both the searching user and ``user``.
    """
    index = _get_or_build_index(spark, data_dir, graph, user, output)
    searches = open_searches(spark, data_dir)
    return queries.match_all_terms(index.occurrences(searches), searches)


def search_after_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
) -> DataFrame:
    """Apply the change log to the search index, then run the saved searches against it.

    Each hit includes the id of the change that last wrote its element, if any.
    """
    index = _get_or_build_index(spark, data_dir, graph, user, output)
    reader = resolve_reader(spark, data_dir, user)
    with Checkpoint(
        get_latest_changes(read_table(spark, data_dir, "store_changes"))
    ) as latest_changes:
        documents.sync_changes(index, latest_changes.rows, reader, keep_origins=True)
    searches = open_searches(spark, data_dir)
    hit_columns = [*ELEMENT_KEY, "change_id"]
    hits = queries.match_all_terms(index.occurrences(searches), searches, hit_columns)
    return hits.select("search_id", *ELEMENT_KEY, "n_hits", "change_id")


def search_phrase(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Find the properties that contain the search text as an exact phrase."""
    return queries.match_phrases(
        read_store(spark, data_dir, graph), open_searches(spark, data_dir)
    )


def search_ranked(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH, limit: int = 10
) -> DataFrame:
    """Rank the most relevant elements per search, computing scores from visible data only."""
    store = read_store(spark, data_dir, graph)
    return queries.rank_documents(store, open_searches(spark, data_dir), limit)


def search_expand_neighbors(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Search for vertices, then follow their outgoing edges to return each hit's neighbours."""
    return queries.expand_hits(
        read_store(spark, data_dir, graph), open_searches(spark, data_dir)
    )
