"""Built-in jobs: ``job(spark, data_dir, **options)`` reads input tables and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from edgewarden.jobs import (
    access,
    clusters,
    estimates,
    indexing,
    loading,
    maintenance,
    patterns,
    predictions,
    ranking,
    searching,
    sql_surface,
    streams,
    transforms,
    traversals,
)

_MODULES = (
    loading,
    transforms,
    access,
    maintenance,
    indexing,
    searching,
    sql_surface,
    patterns,
    traversals,
    ranking,
    clusters,
    estimates,
    predictions,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs (the public functions of this package's modules), keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
