"""Helpers for computing global row positions without a single-partition sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql

_MAX_DOC_ID = 2**63 - 1

# Names of the columns returned by ``doc_key_columns``.
DOC_KEY = ["doc", "twin"]


def doc_key_columns() -> tuple[Column, Column]:
    """Return the composite document key columns, ``doc`` and ``twin``.

    The key identifies and orders documents even if ``doc_id`` is null or duplicated. A null id is
    treated as the largest id. Rows with the same id but different texts are distinct documents,
    ordered by a 64-bit hash of the text; rows with the same id and text are the same document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return doc_id.alias("doc"), F.xxhash64("text").alias("twin")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc, twin, row)``, nesting the input columns in ``row`` to avoid name collisions."""
    return docs.select(*doc_key_columns(), F.struct("*").alias("row"))


def compute_partition_offsets(df: DataFrame, weight: Sql = "1") -> DataFrame:
    """Return ``(partition, partition_start)``, the total ``weight`` of all preceding partitions.

    ``df`` must have its partition id in the ``partition`` column. The result has only one row per
    partition, so it carries a broadcast hint.
    """
    totals_df = df.groupBy("partition").agg(F.expr(f"sum({weight}) AS total"))
    offset_expr = (
        "sum(total) OVER (PARTITION BY 0 ORDER BY partition) - total AS partition_start"
    )
    return F.broadcast(totals_df.selectExpr("partition", offset_expr))
