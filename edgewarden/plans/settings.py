"""Temporary overrides of session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_lock = Lock()
# Per session and setting: the original value, then each active override, oldest first.
_layers: dict[tuple[int, str], dict[object, str | int | None]] = {}


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply SQL ``settings`` for the duration of the ``with`` block.

    The original values are restored when the last block exits, even if threads exit out of order.
    """
    token = object()
    with _lock:
        for key, value in settings.items():
            _layers.setdefault((id(spark), key), {None: spark.conf.get(key, None)})[
                token
            ] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key in settings:
                values = _layers[id(spark), key]
                del values[token]
                if len(values) == 1:
                    del _layers[id(spark), key]
                previous = next(reversed(values.values()))
                if previous is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous)
