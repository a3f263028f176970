"""Jobs that build and sync search indexes.

The index is stored at ``<output>/index`` and scoped to one graph and user. Once it has been
searched, or built by ``inverted_index``, every sync updates both its postings and its documents.
"""

from pyspark.sql import DataFrame, SparkSession

from edgewarden.jobs.inputs import (
    JOB_USER,
    MAIN_GRAPH,
    open_index,
    open_store,
    output_location,
)
from edgewarden.operators.changes import get_latest_changes
from edgewarden.plans.checkpoints import materialize
from edgewarden.search import documents
from edgewarden.search.delivery import Outbox
from edgewarden.search.documents import BATCH_DOCUMENTS, CONTENT, N_FIELDS
from edgewarden.search.drift import find_drift, plan_repairs
from edgewarden.search.postings import compute_term_statistics
from edgewarden.search.services import BulkHttpService, DropFolderService
from edgewarden.sources.files import join_path, qualify_path
from edgewarden.sources.store import ELEMENT_KEY, check_graph_name
from edgewarden.sources.tables import read_table
from edgewarden.sources.versions import publish


def _validate_arguments(graph: str, parallelism: int | None) -> None:
    check_graph_name(graph)
    if parallelism is not None:
        documents.require_positive_int("parallelism", parallelism)


def index_sync_full(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    parallelism: int | None = None,
    batch_size: int = BATCH_DOCUMENTS,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the index from all elements visible to the user, and list the written documents."""
    _validate_arguments(graph, parallelism)
    documents.require_positive_int("batch_size", batch_size)
    index = open_index(spark, output, graph, user)
    store, reader = open_store(spark, data_dir, graph, user)
    documents.rebuild_index(index, store, reader, parallelism, batch_size)
    return index.read().selectExpr(
        *ELEMENT_KEY,
        "label",
        "out_key",
        "in_key",
        "visibility",
        N_FIELDS,
        CONTENT,
        "batch_id",
    )


def index_sync_by_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    requests: DataFrame | None = None,
    parallelism: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Reindex only the requested elements, and report whether each was found.

    ``requests`` has ``request_id``, ``kind`` and ``row_key``. It defaults to ``element_requests``.
    """
    _validate_arguments(graph, parallelism)
    if requests is None:
        requests = read_table(spark, data_dir, "element_requests")
    request_counts = materialize(documents.count_requests_per_element(requests))
    store, reader = open_store(spark, data_dir, graph, user)
    index = open_index(spark, output, graph, user)
    indexed_docs = documents.reindex_elements(
        index, store, reader, request_counts, parallelism
    )
    return request_counts.join(indexed_docs, ELEMENT_KEY, "left").selectExpr(
        *ELEMENT_KEY,
        "n_requests",
        "if(fields IS NULL, 'not_found', 'indexed') AS status",
        N_FIELDS,
        CONTENT,
    )


def index_sync_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
) -> DataFrame:
    """Apply the change log to the document index, and list the documents that actually changed.

    If the index does not exist, it is built from the store first.
    """
    store, reader = open_store(spark, data_dir, graph, user)
    index = open_index(spark, output, graph, user)
    if not index.exists():
        documents.rebuild_index(index, store, reader)
    latest_changes = materialize(
        get_latest_changes(read_table(spark, data_dir, "store_changes"))
    )
    return documents.sync_changes(index, latest_changes, reader).selectExpr(
        *ELEMENT_KEY,
        "action",
        "change_id",
        "if(removed, NULL, size(fields)) AS n_fields",
    )


def index_push_external(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    url: str | None = None,
    elements: DataFrame | None = None,
    batch_size: int = BATCH_DOCUMENTS,
    output: str | None = None,
) -> DataFrame:
    """Push all visible elements to a search service, and list each element's batch.

    If ``url`` is set, batches are sent to its bulk endpoint, into an index named after the graph.
    Otherwise, they are written as bulk files to ``<output>/drop`` for the service to ingest.
    ``elements`` (``kind``, ``row_key``) restricts the delivery to the given keys.

    Rerunning with the same ``output`` resumes an interrupted delivery. Otherwise the job starts a
    new one, which also deletes previously delivered elements that are now removed or hidden.
    """
    location = output_location(spark, output)
    if url is None:
        service = DropFolderService(qualify_path(spark, join_path(location, "drop")))
    else:
        service = BulkHttpService(url, graph)
    outbox = Outbox(spark, join_path(location, "outbox"))
    outbox.stage(
        documents.build_store_documents(*open_store(spark, data_dir, graph, user)),
        elements,
    )
    return outbox.drain(service, batch_size)


def inverted_index(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
) -> DataFrame:
    """Build the inverted index over all visible values, and list term frequencies per element."""
    index = open_index(spark, output, graph, user)
    documents.rebuild_index(index, *open_store(spark, data_dir, graph, user))
    index.make_searchable()
    return compute_term_statistics(index.postings())


def index_drift_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    index: DataFrame | None = None,
) -> DataFrame:
    """List the documents of an existing index that are missing, stale, orphaned or duplicated.

    ``index`` contains the documents to audit and defaults to the ``index_snapshot`` table.
    """
    indexed_docs = (
        read_table(spark, data_dir, "index_snapshot") if index is None else index
    )
    return find_drift(
        documents.build_store_documents(*open_store(spark, data_dir, graph, user)),
        indexed_docs,
    )


def index_drift_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    index: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """List the minimal deletes and puts needed to reconcile an existing index with the store.

    ``index`` contains the documents, each with a ``document_id``, and defaults to the
    ``index_snapshot`` table. Repairs are published with full documents to ``<output>/repairs``.
    """
    indexed_docs = (
        read_table(spark, data_dir, "index_snapshot") if index is None else index
    )
    expected_docs = documents.build_store_documents(
        *open_store(spark, data_dir, graph, user)
    )
    location = join_path(output_location(spark, output), "repairs")
    repairs = publish(plan_repairs(expected_docs, indexed_docs), location)
    return repairs.selectExpr("action", *ELEMENT_KEY, "document_id", N_FIELDS, CONTENT)
