"""Adjacency lists that are partitioned and cached once, then reused across supersteps."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql
from edgewarden.plans.checkpoints import Checkpoint
from edgewarden.plans.joins import salted_join
from edgewarden.plans.sessions import get_root_session, bind_to_session, clone_session
from edgewarden.plans.settings import SHUFFLE_PARTITIONS

# A vertex with a higher out-degree is a hub; its edges are split into lists of about this size.
LIST_LINKS = 10_000
# Approximate edges a sender needs per receiver bucket to justify replicating its state there.
LINKS_PER_LANE = 8
# Messages per task per superstep: the minimum worth another core, and the maximum for one task.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 4_000_000

_LOOP_SETTINGS = {
    # Partitions are sized and balanced up front, so re-planning each stage only adds overhead.
    "spark.sql.adaptive.enabled": "false",
    # Lets all supersteps share one compiled copy of their generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # A cached batch must fit in one buffer even if every row is a hub's adjacency list.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
}


class ReceiverBuckets(NamedTuple):
    """A partitioning that hashes receivers into ``n_lanes`` buckets of ``n_tasks`` partitions each.

    A sender has one adjacency list per bucket, so a receiver gets messages from at most
    ``n_tasks`` tasks instead of all of them.
    """

    n_lanes: int
    n_tasks: int

    def deal(
        self, rows: DataFrame, sender_col: str, number: str, name: str
    ) -> DataFrame:
        """Repartition by sender and list ``number``, adding the partition id as column ``name``."""
        offset = f"pmod(hash(bigint({sender_col}), {number} DIV {self.n_lanes}), {self.n_tasks})"
        partition_id = (
            f"int({offset} * {self.n_lanes} + {number} % {self.n_lanes}) AS {name}"
        )
        return rows.selectExpr("*", partition_id).repartitionById(
            self.n_lanes * self.n_tasks, name
        )


class Adjacency(NamedTuple):
    """Each vertex's outgoing edges as lists of bounded length, partitioned by sender and cached.

    A superstep is ``scatter`` followed by an aggregation on ``RECEIVER``. Edges are never
    reshuffled, messages are combined map-side, and the state appears once in the plan, so many
    supersteps can be chained into one job. They run in a cloned session tuned for iteration;
    checkpointing the result returns it to the caller's session.
    """

    lists: DataFrame
    hubs: DataFrame | None
    lanes: ReceiverBuckets | None = None

    def senders(self) -> DataFrame:
        """Return ``(id, degree)`` for every vertex with an outgoing edge."""
        degree = F.expr("sum(size(_links)) AS degree")
        degrees = self.lists.groupBy(F.expr("_sender AS id")).agg(degree)
        return bind_to_session(get_root_session(degrees.sparkSession), degrees)

    def scatter(self, state: DataFrame, should_send: Sql = "true") -> DataFrame:
        """Send each ``state`` row to its own vertex and, if ``should_send``, along its out-edges.

        Adds ``link``, a struct of the edge's columns that is null for self-messages.
        ``RECEIVER`` gives the destination id of each message.
        """
        state = bind_to_session(self.lists.sparkSession, state)
        condition = "id = _sender"
        self_message = "array(NULL)"
        n_lists = f"{self.lanes.n_lanes if self.lanes else 1}"
        if self.hubs is not None:
            state = state.join(self.hubs, "id", "left")
            n_lists = f"{n_lists} * coalesce(_lists, 1)"
        if self.hubs is not None or self.lanes:
            list_indices = (
                f"explode(sequence(0, if({should_send}, {n_lists} - 1, 0))) AS _copy"
            )
            state = state.selectExpr("*", list_indices).drop("_lists")
            condition = f"{condition} AND _copy = _list"
            self_message = "if(_copy = 0, array(NULL), array())"
        if self.lanes:
            state = self.lanes.deal(state, "id", "_copy", "_to_task")
            condition = f"{condition} AND _to_task = _task"
        targets = f"if(({should_send}) AND _links IS NOT NULL, concat(_links, {self_message}), {self_message})"
        joined = state.join(self.lists, F.expr(condition), "left")
        return joined.selectExpr("*", f"explode({targets}) AS link")


RECEIVER: Sql = "coalesce(link.dst, id)"


def own(value: Sql) -> Sql:
    """Build an expression that is ``value`` for self-messages and null otherwise."""
    return f"if(link IS NULL, {value}, NULL)"


def received(value: Sql) -> Sql:
    """Build an expression that is ``value`` for messages sent along edges and null otherwise."""
    return f"if(link IS NULL, NULL, {value})"


def find_hubs(edges: Checkpoint) -> Checkpoint | None:
    """Return ``(id, _lists)`` for senders that need multiple adjacency lists, or None if none do."""
    if edges.count <= LIST_LINKS:
        return None
    n_lists = F.expr(f"CAST(ceil(count(*) / {LIST_LINKS}) AS INT) AS _lists")
    hubs = Checkpoint(
        edges.rows.groupBy(F.expr("src AS id")).agg(n_lists).filter("_lists > 1")
    )
    if hubs.count:
        return hubs
    hubs.discard()
    return None


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose a partition count that balances core usage, task size and shuffle block count."""
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(16 * cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    min_partitions = min(cores, math.ceil(rows / MIN_TASK_ROWS))
    return max(2, min_partitions, min(max_partitions, math.ceil(rows / MAX_TASK_ROWS)))


def create_loop_session(
    spark: SparkSession, partitions: int, by_number: bool = False
) -> SparkSession:
    """Clone the session for an iterative job with the given number of shuffle ``partitions``.

    With ``by_number``, inputs already partitioned by one of the join keys are not reshuffled.
    """
    settings = {SHUFFLE_PARTITIONS: partitions, **_LOOP_SETTINGS}
    if by_number:
        settings["spark.sql.requireAllClusterKeysForCoPartition"] = "false"
    return clone_session(spark, settings)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _build_adjacency_lists(
    session: SparkSession,
    edges: Checkpoint,
    hubs: Checkpoint | None,
    buckets: ReceiverBuckets | None,
) -> DataFrame:
    row_hash = "xxhash64(_metadata.file_name, _metadata.row_index) AS _place"
    edges_df = edges.rows.selectExpr("src AS _sender", "*", row_hash)
    keys = ["_sender"]
    if hubs is not None:
        list_counts = hubs.rows.withColumnRenamed("id", "_sender")
        edges_df = salted_join(
            edges_df, list_counts, "_sender", "left", spread="_place"
        )
        edges_df = edges_df.selectExpr(
            "*", "int(pmod(_place, coalesce(_lists, 1))) AS _list"
        )
        keys.append("_list")
    edge_cols = ", ".join(
        f"`{column}`" for column in edges.rows.columns if column != "src"
    )
    # Map-side collect_list would not reduce the data size, so shuffle the edges as plain rows.
    list_agg = F.expr(f"collect_list(struct({edge_cols})) AS _links")
    edges_df = bind_to_session(session, edges_df)
    if buckets:
        offset = "0" if hubs is None else f"_list * {buckets.n_lanes}"
        list_index = F.expr(f"int({offset} + pmod(xxhash64(dst), {buckets.n_lanes}))")
        by_sender = buckets.deal(
            edges_df.withColumn("_list", list_index), "_sender", "_list", "_task"
        )
        keys = ["_sender", "_list", "_task"]
    else:
        by_sender = edges_df.repartition(*keys)
    return by_sender.groupBy(*keys).agg(list_agg).sortWithinPartitions(*keys)


@contextmanager
def adjacency_of(
    edges: DataFrame | Checkpoint, load: float = 1, mean_degree: float = 0
) -> Iterator[Adjacency]:
    """Yield cached adjacency lists for ``edges`` (``src``, ``dst`` and any attributes).

    The lists are rebuilt from a checkpoint if an executor is lost. Unless ``edges`` is already a
    checkpoint, one is created and then deleted on exit. Stages after a ``scatter`` use the same
    partition count as the lists, so each superstep's aggregation is co-partitioned with the next
    one's join. That count scales with the number of edges times ``load``, the cost of a superstep
    in messages per edge. A high ``mean_degree`` enables ``ReceiverBuckets``, which lets more
    messages be combined map-side.
    """
    with ExitStack() as cleanup:
        if not isinstance(edges, Checkpoint):
            edges = cleanup.enter_context(Checkpoint(edges))
        hubs = find_hubs(edges)
        if hubs is not None:
            cleanup.enter_context(hubs)
        spark = edges.rows.sparkSession
        partitions = choose_partition_count(spark, math.ceil(edges.count * load))
        n_buckets = min(math.isqrt(2 * partitions), int(mean_degree / LINKS_PER_LANE))
        buckets = (
            ReceiverBuckets(n_buckets, math.ceil(partitions / n_buckets))
            if n_buckets > 2
            else None
        )
        session = create_loop_session(spark, partitions, by_number=buckets is not None)
        lists = cleanup.enter_context(
            cached(_build_adjacency_lists(session, edges, hubs, buckets))
        )
        yield Adjacency(
            lists.hint("merge"), None if hubs is None else hubs.rows, buckets
        )
