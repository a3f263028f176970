"""Checkpoints for intermediate results that must survive executor loss.

A checkpoint here is a Parquet table under the cluster's ``spark.checkpoint.dir``. Besides
truncating lineage, it supports column pruning and has accurate size statistics, which let Spark
decide safely whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql
from edgewarden.plans.sessions import get_root_session, bind_to_session, clone_session
from edgewarden.sources.files import hadoop_path, join_path

# Checkpoints written so far by the innermost running function decorated with ``frees_scratch``.
_written_checkpoints: ContextVar[set["Checkpoint"]] = ContextVar("written")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It is optional only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="edgewarden-"))
    return context.getCheckpointDir()


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return join_path(shared_folder(spark), f"edgewarden-{purpose}-{uuid.uuid4().hex}")


class Checkpoint:
    """A DataFrame computed once and written to the checkpoint directory.

    ``count`` and the aggregates in ``metrics`` are observed during the write, so a loop can check
    for convergence without another pass. As a context manager, it deletes its files on exit.
    """

    def __init__(self, rows: DataFrame, **metrics: Sql):
        spark = rows.sparkSession
        self._own_folder = new_scratch_location(spark, "checkpoint")
        observation = Observation()
        aggregates = {"_count": "count(*)", **metrics}
        columns = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        self._spark = get_root_session(spark)
        self._scope = _written_checkpoints.get(set())
        self._scope.add(self)
        rows.observe(observation, *columns).write.parquet(self._own_folder)
        self.metrics = observation.get
        self.count: int = self.metrics.pop("_count")
        self._schema = rows.schema
        self.rows = self.read_with(self._spark)

    def read_with(self, spark: SparkSession) -> DataFrame:
        """Read the checkpoint using the given session."""
        return spark.read.schema(self._schema).parquet(self._own_folder)

    def discard(self) -> None:
        """Delete this checkpoint's files; ``rows`` cannot be read afterwards."""
        file_system, path = hadoop_path(self._spark, self._own_folder)
        file_system.delete(path, True)
        self._scope.discard(self)

    def __enter__(self) -> "Checkpoint":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


class ShuffleCleanupCheckpoint(Checkpoint):
    """A checkpoint that has Spark delete its upstream shuffle files as soon as it is written.

    Otherwise they remain until garbage collection, and a job with several large steps needs enough
    disk space for all of their shuffle files at once.
    """

    def __init__(self, rows: DataFrame, **metrics: Sql):
        cleanup_conf = {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
        }
        super().__init__(
            bind_to_session(clone_session(rows.sparkSession, cleanup_conf), rows),
            **metrics,
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and read them back, so that several plans can reuse the result."""
    return Checkpoint(rows).rows


def _iter_input_basenames(result: object) -> Iterator[str]:
    """Yield the basename of each Parquet input of a DataFrame, or of those in a tuple or object."""
    if isinstance(result, DataFrame):
        leaves = result._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if (
                leaf.nodeName() == "LogicalRelation"
                and leaf.relation().toString() == "parquet"
            ):
                paths = leaf.relation().location().rootPaths().mkString("\n")
                yield from (path.rpartition("/")[2] for path in paths.split("\n"))
    elif result is not None:
        for member in result if isinstance(result, tuple) else vars(result).values():
            if isinstance(member, DataFrame):
                yield from _iter_input_basenames(member)


def frees_scratch[**Arguments, Result](
    function: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate ``function`` to delete the checkpoints it writes, except those its result reads."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        outer_scope = _written_checkpoints.get(set())
        inner_scope = set()
        result = None
        token = _written_checkpoints.set(inner_scope)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _written_checkpoints.reset(token)
            referenced_dirs = set(_iter_input_basenames(result))
            for checkpoint in list(inner_scope):
                if checkpoint._own_folder.rpartition("/")[2] in referenced_dirs:
                    checkpoint._scope = outer_scope
                    outer_scope.add(checkpoint)
                else:
                    checkpoint.discard()

    return wrapper
