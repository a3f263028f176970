"""Exactly-once writes of streaming micro-batches to versioned tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from edgewarden.plans.checkpoints import Checkpoint, frees_scratch
from edgewarden.plans.settings import scoped_settings
from edgewarden.sources.versions import AppendTable, KeyedTable

COMPACT_AFTER_BATCHES = 100

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, str], object]


def start_foreach_batch_query(
    stream: DataFrame,
    writers: Mapping[AppendTable | KeyedTable, BatchWriter],
    checkpoint: str,
    interval: str | None = None,
    *,
    buffered: bool = True,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to each table's writer, in the given order.

    A writer must commit to its table once, using the transaction name it is given. When a batch
    is replayed after a restart, tables that have already committed it are skipped.

    Args:
        interval: trigger interval, such as ``'1 minute'``. If omitted, stop once caught up.
        buffered: materialize each batch first. Stateful operators need this, because they must run
            exactly once per batch regardless of which actions the writers trigger.
    """
    spark = stream.sparkSession

    @frees_scratch
    def write_tables(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch ids but also changes the query id, so the pair is unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        transaction = f"{query_id}_{batch_id}"
        for table, write in writers.items():
            if not table.has_applied(transaction):
                write(batch, transaction)
                table.compact(COMPACT_AFTER_BATCHES)

    def buffer_and_write(rows: DataFrame, batch_id: int) -> None:
        with Checkpoint(rows) as batch:
            if batch.count:
                write_tables(batch.read_with(spark), batch_id)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(buffer_and_write if buffered else write_tables)
        .option("checkpointLocation", checkpoint)
    )
    query = (
        query.trigger(processingTime=interval)
        if interval
        else query.trigger(availableNow=True)
    )
    provider_configured = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    with scoped_settings(spark, {} if provider_configured else _ROCKSDB_STATE_SETTINGS):
        return query.start()
