"""Helpers for exercising large-scale code paths with small inputs."""

import random
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from edgewarden.algorithms import similarity, spreading
from edgewarden.plans import adjacency, joins, sizes

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def tiny_thresholds():
    """Lower thresholds so a few rows trigger hub splitting, group tiling and state freezing."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(adjacency, "LIST_LINKS", 4)
        patch.setattr(joins, "TILE_ROWS", 4)
        patch.setattr(similarity, "TILE_ROWS", 4)
        patch.setattr(sizes, "ROW_GROUP_BYTES", 0)
        patch.setattr(spreading, "FREEZE_ROWS", 1)
        patch.setattr(spreading, "FREEZE_SHARE", 1)
        yield


@contextmanager
def shuffle_meter(spark):
    """Measure shuffle writes by jobs in the block. ``rows`` and ``bytes`` are set on exit."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    get_counter = metrics.getSourcesByName("executor").head().metricRegistry().counter
    counters = get_counter("shuffleRecordsWritten"), get_counter("shuffleBytesWritten")
    stats = SimpleNamespace()
    baselines = [counter.getCount() for counter in counters]
    yield stats
    stats.rows, stats.bytes = (
        counter.getCount() - n for counter, n in zip(counters, baselines)
    )


@contextmanager
def read_meter(spark):
    """Count rows read from tables and checkpoints by jobs in the block. ``rows`` is set on exit."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    counter = (
        metrics.getSourcesByName("executor")
        .head()
        .metricRegistry()
        .counter("recordsRead")
    )
    stats = SimpleNamespace()
    baseline = counter.getCount()
    yield stats
    stats.rows = counter.getCount() - baseline


def generate_random_edges(n_vertices, n_edges):
    """Generate random ``(src, dst)`` pairs with a fixed seed, allowing self-loops and duplicates."""
    randrange = random.Random(0).randrange
    return [(randrange(n_vertices), randrange(n_vertices)) for _ in range(n_edges)]
