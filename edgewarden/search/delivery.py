"""Deliver documents to an external search service using the outbox pattern.

Requests are first staged in the outbox as an immutable snapshot. A file stream then drains it, so
Spark's checkpoint tracks progress and a restart sends only the remaining requests.
Every document has a stable id, so retrying an interrupted micro-batch is idempotent.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from edgewarden.functions.sql import Sql
from edgewarden.search import services
from edgewarden.search.documents import BATCH_DOCUMENTS, require_positive_int
from edgewarden.sources.files import join_path
from edgewarden.sources.store import ELEMENT_KEY
from edgewarden.sources.versions import AppendTable, KeyedTable, VersionLog, publish
from edgewarden.streaming.runner import start_foreach_batch_query

cloudpickle.register_pickle_by_value(services)

BATCH_BYTES = 32 * 1024 * 1024
_KEY_SCHEMA = "kind STRING, row_key STRING"
_RECEIPT_SCHEMA = f"{_KEY_SCHEMA}, batch_id STRING"


def _action_line(action: str) -> Sql:
    metadata = "named_struct('_id', concat(kind, ':', sha2(row_key, 256)))"
    return rf"concat(to_json(named_struct('{action}', {metadata})), '\n')"


def build_bulk_requests(documents: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Build the NDJSON bulk actions that index ``documents`` and delete ``deleted_keys``."""
    body = "struct(kind, row_key, label, out_key, in_key, visibility, fields)"
    request = (
        rf"binary(concat({_action_line('index')}, to_json({body}), '\n')) AS request"
    )
    deletes = deleted_keys.selectExpr(
        *ELEMENT_KEY, f"binary({_action_line('delete')})", "true"
    )
    return documents.selectExpr(*ELEMENT_KEY, request, "false AS is_delete").union(
        deletes
    )


class Outbox:
    """Manages sequential deliveries to one service and tracks the keys indexed there."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = location
        self._requests = VersionLog(spark, join_path(location, "requests"))
        self._held = KeyedTable(
            spark, join_path(location, "held"), _KEY_SCHEMA, ELEMENT_KEY
        )

    def _is_pending(self) -> bool:
        versions = self._requests.current()
        return bool(versions) and not self._held.has_applied(
            f"delivery_{versions[0].number}"
        )

    def stage(self, documents: DataFrame, keys: DataFrame | None = None) -> None:
        """Stage the next delivery, unless the previous one is still pending.

        The delivery upserts ``documents`` and deletes all other previously delivered documents.
        If ``keys`` is given, both upserts and deletes are limited to those elements.
        """
        if self._is_pending():
            return
        indexed = self._held.read()
        if keys is not None:
            keys = keys.select(*ELEMENT_KEY).distinct()
            documents, indexed = (
                df.join(keys, ELEMENT_KEY, "semi") for df in (documents, indexed)
            )
        deleted_keys = indexed.join(documents, ELEMENT_KEY, "anti")
        publish(build_bulk_requests(documents, deleted_keys), self._requests.location)

    def drain(
        self,
        service: services.SearchService,
        batch_size: int = BATCH_DOCUMENTS,
        batch_bytes: int = BATCH_BYTES,
        files_per_wave: int = 256,
    ) -> DataFrame:
        """Complete the staged delivery and return all its ``(kind, row_key, batch_id)`` receipts.

        ``files_per_wave`` caps the files per micro-batch, which limits both the load on the service
        and the work retried after a failure.
        """
        require_positive_int("batch_size", batch_size)
        send_partition = partial(
            services.deliver_partition,
            service=service,
            max_documents=batch_size,
            max_bytes=batch_bytes,
        )
        [delivery] = self._requests.current()
        delivery_dir = join_path(self._location, f"delivery-{delivery.number}")
        receipts = AppendTable(
            self.spark, join_path(delivery_dir, "receipts"), _RECEIPT_SCHEMA
        )

        def send_micro_batch(requests: DataFrame, transaction: str) -> None:
            receipts.append(
                requests.mapInArrow(send_partition, _RECEIPT_SCHEMA), transaction
            )

        if self._is_pending():
            stream = (
                self.spark.readStream.schema(f"{_KEY_SCHEMA}, request BINARY")
                .option("maxFilesPerTrigger", files_per_wave)
                .parquet(delivery.folder)
            )
            sinks = {receipts: send_micro_batch}
            checkpoint = join_path(delivery_dir, "progress")
            start_foreach_batch_query(
                stream, sinks, checkpoint, buffered=False
            ).awaitTermination()
            sent_requests = self.spark.read.parquet(delivery.folder)
            self._held.merge(sent_requests, "is_delete", f"delivery_{delivery.number}")
            self._held.compact()
        return receipts.read()
