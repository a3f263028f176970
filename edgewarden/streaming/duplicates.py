"""Skew-resistant stream deduplication."""

from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` over the lifetime of the stream. Only the keys are kept in state.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns its key. Rows are
    therefore deduplicated per input partition first, so a hot key cannot overload a single task.
    """
    tagged = stream.selectExpr("*", "spark_partition_id() AS _reader")
    return (
        tagged.dropDuplicates([*keys, "_reader"])
        .drop("_reader")
        .dropDuplicates(list(keys))
    )
