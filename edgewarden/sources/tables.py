"""Readers and explicit schemas for the input tables that accompany a stored graph."""

from pyspark.sql import DataFrame, SparkSession

from edgewarden.functions.properties import ENTRY_TYPE
from edgewarden.functions.sql import quote
from edgewarden.functions.visibility import Reader, split_auths
from edgewarden.sources.files import join_path

SCHEMAS = {
    "user_auths": "user_name STRING, auths STRING",
    "store_changes": (
        "change_id BIGINT, kind STRING, op STRING, row_key STRING, long_id BIGINT, label STRING, "
        "out_key STRING, in_key STRING, out_long_id BIGINT, in_long_id BIGINT, visibility STRING, "
        f"properties ARRAY<{ENTRY_TYPE}>, changed_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
    ),
    "property_updates": (
        "update_id BIGINT, kind STRING, row_key STRING, name STRING, prop_key STRING, "
        "value_type STRING, value_text STRING, visibility STRING, updated_at TIMESTAMP_NTZ"
    ),
    "element_requests": (
        "request_id BIGINT, user_name STRING, kind STRING, row_key STRING, "
        "requested_at TIMESTAMP_NTZ"
    ),
    "saved_searches": "search_id BIGINT, user_name STRING, query_text STRING",
    "members": "member_id BIGINT, name STRING, pos STRING",
    "member_links": "src BIGINT, dst BIGINT, relation STRING, weight INT, linked_at TIMESTAMP_NTZ",
    "kv_pairs": "pair_key INT, pair_value STRING",
    "index_snapshot": (
        "document_id BIGINT, kind STRING, row_key STRING, label STRING, out_key STRING, "
        "in_key STRING, visibility STRING, "
        "fields ARRAY<STRUCT<name: STRING, value_text: STRING, visibility: STRING>>"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(folder, f"{name}.parquet")
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    # The default maxFileAge would skip files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(join_path(folder, f"{{{name}.parquet}}"))


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(user_name, tokens)`` for every user in ``user_auths``."""
    users = read_table(spark, folder, "user_auths")
    return users.selectExpr("user_name", f"{split_auths()} AS tokens")


def resolve_reader(spark: SparkSession, folder: str, user: str | None) -> Reader:
    """Return a reader with ``user``'s tokens. Unknown users have none and see only public data."""
    user_row = (
        read_table(spark, folder, "user_auths")
        .filter(f"user_name = {quote(user)}")
        .first()
    )
    return Reader.from_auths(user_row.auths if user_row else None)
