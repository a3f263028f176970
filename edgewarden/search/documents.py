"""Build the document index (one document per visible element) and sync it with the store."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from edgewarden.functions.properties import visible_entries
from edgewarden.functions.sql import Sql
from edgewarden.functions.visibility import Reader
from edgewarden.plans.checkpoints import Checkpoint
from edgewarden.plans.sizes import repartition_if_small
from edgewarden.sources.store import ELEMENT_KEY, IS_KNOWN_KIND, Store
from edgewarden.sources.versions import KeyedTable

log = logging.getLogger(__name__)

BATCH_DOCUMENTS = 100_000
# The content exposed to search users; ``change_id`` and ``batch_id`` are only lineage metadata.
DOCUMENT_BODY = "struct(label, out_key, in_key, visibility, fields)"
N_FIELDS = "array_size(fields) AS n_fields"
CONTENT = r"array_join(transform(fields, f -> concat(f.name, '=', f.value_text)), '\n') AS content"


def require_positive_int(name: str, value: object) -> None:
    """Raise ``ValueError`` unless ``value`` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive whole number, not {value!r}")


def _document_columns(reader: Reader, change_id: Sql) -> list[Sql]:
    non_null_entries = (
        f"filter({visible_entries(reader)}, e -> e.value_text IS NOT NULL)"
    )
    field = "struct(e.name, e.value_text, coalesce(e.visibility, '') AS visibility)"
    return [
        *ELEMENT_KEY,
        *(
            f"if(kind = 'edge', {name}, NULL) AS {name}"
            for name in ("label", "out_key", "in_key")
        ),
        "coalesce(visibility, '') AS visibility",
        f"transform({non_null_entries}, e -> {field}) AS fields",
        f"bigint({change_id}) AS change_id",
        "string(NULL) AS batch_id",
    ]


def _documents(
    elements: DataFrame, reader: Reader, parallelism: int | None
) -> DataFrame:
    visible = elements.filter(reader.sees())
    if parallelism is None:
        visible = repartition_if_small(visible, *ELEMENT_KEY)
    else:
        require_positive_int("parallelism", parallelism)
        visible = visible.repartition(parallelism, *ELEMENT_KEY)
    return visible.selectExpr(*_document_columns(reader, "NULL"))


def build_store_documents(
    store: Store, reader: Reader, parallelism: int | None = None
) -> DataFrame:
    """Build one document per element visible to ``reader``, preserving field-level visibility.

    A large store is not shuffled unless ``parallelism`` sets an explicit partition count.
    """
    return _documents(store.elements(), reader, parallelism)


def build_change_documents(latest_changes: DataFrame, reader: Reader) -> DataFrame:
    """Build one document per change, flagging deletes and hidden puts as ``removed``."""
    removed_flag = f"op = 'delete' OR NOT {reader.sees()} AS removed"
    return latest_changes.selectExpr(
        removed_flag, *_document_columns(reader, "change_id")
    )


def rebuild_index(
    index: KeyedTable,
    store: Store,
    reader: Reader,
    parallelism: int | None = None,
    batch_size: int = BATCH_DOCUMENTS,
) -> dict[str, int]:
    """Overwrite the index and return the number of vertices and edges indexed.

    Each task numbers its documents and starts a new batch and file every ``batch_size`` documents.
    The final partial batch is also written.
    """
    require_positive_int("batch_size", batch_size)
    documents = build_store_documents(store, reader, parallelism)
    row_index = f"monotonically_increasing_id() % {2**33}"
    batch_id = F.expr(
        f"concat_ws('-', kind, spark_partition_id(), {row_index} DIV {batch_size})"
    )
    metrics = Observation()
    counts = (
        F.expr("count_if(kind = 'vertex') AS vertices"),
        F.expr("count_if(kind = 'edge') AS edges"),
    )
    index.replace(
        documents.withColumn("batch_id", batch_id).observe(metrics, *counts), batch_size
    )
    log.info("indexed %(vertices)d vertices and %(edges)d edges", metrics.get)
    return metrics.get


def reindex_elements(
    index: KeyedTable,
    store: Store,
    reader: Reader,
    keys: DataFrame,
    parallelism: int | None = None,
) -> DataFrame:
    """Upsert and return the documents for the visible elements in ``keys``.

    Keys of missing or hidden elements are deleted from the index.
    """
    elements = store.elements().join(keys, ELEMENT_KEY, "left_semi")
    updates = keys.join(_documents(elements, reader, parallelism), ELEMENT_KEY, "left")
    return index.merge(updates, delete="fields IS NULL")


def count_requests_per_element(requests: DataFrame) -> DataFrame:
    """Count distinct valid requests per element, returning ``(kind, row_key, n_requests)``."""
    return (
        requests.filter(f"{IS_KNOWN_KIND} AND row_key IS NOT NULL")
        .groupBy(*ELEMENT_KEY)
        .agg(F.expr("count(DISTINCT request_id) AS n_requests"))
    )


def sync_changes(
    index: KeyedTable,
    latest_changes: DataFrame,
    reader: Reader,
    keep_origins: bool = False,
) -> DataFrame:
    """Merge ``latest_changes`` into the index, writing and returning only changed documents.

    Each row has an ``action``: ``add``, ``update`` or ``delete``. Rerunning is a no-op. With
    ``keep_origins``, a put that leaves the content unchanged still updates its ``change_id``.
    """
    compare_expr = (
        f"struct({DOCUMENT_BODY}, change_id)" if keep_origins else DOCUMENT_BODY
    )
    indexed = index.lookup(latest_changes).selectExpr(
        *ELEMENT_KEY, f"{compare_expr} AS indexed"
    )
    action = f"""CASE
        WHEN removed THEN if(indexed IS NULL, NULL, 'delete')
        WHEN indexed IS NULL THEN 'add'
        WHEN NOT indexed <=> {compare_expr} THEN 'update' END"""
    actions = Checkpoint(
        build_change_documents(latest_changes, reader)
        .join(indexed, ELEMENT_KEY, "left")
        .selectExpr("* EXCEPT (indexed)", f"{action} AS action")
        .filter("action IS NOT NULL")
    )
    if actions.count:
        index.merge(actions.rows, delete="removed")
    return actions.rows
