"""Global and personalised PageRank. Parallel edges and self-loops are counted individually."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import Adjacency, adjacency_of, find_hubs
from edgewarden.plans.blocks import (
    LOCAL_ORIGIN,
    Block,
    Blocks,
    Inbox,
    BlockMessage,
    blocks_of,
)
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch, materialize
from edgewarden.plans.iteration import NotConverged, run_steps
from edgewarden.plans.joins import salted_join

# When a delta has the opposite sign to the previous one, send only this fraction of it. Otherwise
# ranks would oscillate in short cycles long after the rest of the graph has converged.
REVERSAL_FRACTION = 0.75
# Defer a delta only if it is below this fraction of the tolerance. If vertices deferred up to the
# full tolerance, each late message would push more of them over it.
SEND_THRESHOLD_FRACTION = 0.25
# Round messages to this fraction of the tolerance. More precision would only inflate the shuffle.
QUANTIZATION_FRACTION = 1e-6
STEPS_PER_CHECKPOINT = 8


def _validate_reset_probability(reset: float) -> None:
    if not 0 < reset <= 1:
        raise ValueError(
            f"the reset probability lies above 0 and at most at 1, not {reset}"
        )


def _compute_out_degrees(graph: PropertyGraph, edges: Checkpoint) -> Checkpoint:
    return Checkpoint(
        graph.vertices.selectExpr("id", "0L AS copies")
        .union(edges.rows.selectExpr("stack(2, src, copies, dst, 0L)"))
        .groupBy("id")
        .agg(F.expr("sum(copies) AS out_degree"))
    )


@contextmanager
def _prepare_adjacency(graph: PropertyGraph) -> Iterator[tuple[Adjacency, DataFrame]]:
    """Yield the adjacency (``copies`` counts parallel edges) and ``(id, out_degree)`` rows."""
    with Checkpoint(graph.group_edges(copies="count(*)").edges) as edges:
        vertices = _compute_out_degrees(graph, edges)
        with adjacency_of(
            edges, load=1 + vertices.count / max(edges.count, 1)
        ) as adjacency:
            yield adjacency, vertices.rows


def _xor_bits(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Return the bitwise XOR of ``values`` and ``before``. Applying it twice restores ``values``."""
    return (values.view(np.uint8) ^ before.view(np.uint8)).view(values.dtype)


def _quantize(values: np.ndarray, resolution: float) -> np.ndarray:
    """Round ``values`` to multiples of the largest power of two not exceeding ``resolution``."""
    unit = 2 ** np.floor(np.log2(max(resolution, 1e-100)))
    return np.rint(values / unit) * unit


def _propagate_block_ranks(
    block: Block, inbox: Inbox, tolerance: float, reset: float, pauses: bool = False
) -> Iterator[BlockMessage]:
    """Accumulate a block's incoming rank, then send its deltas or, if ``pauses``, save its state.

    ``residual`` is the rank not yet propagated to a vertex's targets, and ``last_sign`` is the sign
    of the previous delta. Between checkpoints, state is shuffled as an XOR against the saved state.
    """
    degrees = block.weights
    incoming = block.incoming
    outgoing = block.outgoing
    is_sender = degrees > 0
    is_first_step = block.held is None and not inbox
    saved = block.held or [
        np.full(len(is_sender), reset),
        reset * is_sender,
        np.zeros(len(is_sender), np.int8),
    ]
    state = list(
        map(_xor_bits, inbox.pop(LOCAL_ORIGIN), saved) if inbox else map(np.copy, saved)
    )
    rank, residual, last_sign = state
    if inbox:
        received = np.zeros(incoming.bounds[-1])
        by_sender = incoming.split(received)
        for sender, (nonzero_mask, sums) in inbox.items():
            slots = by_sender[sender]
            slots[np.unpackbits(nonzero_mask, count=len(slots)).view(bool)] = sums
        incoming_rank = np.bincount(
            incoming.places, received[incoming.slots] * incoming.weights, len(rank)
        )
        rank += incoming_rank
        residual += incoming_rank * is_sender
    if pauses:
        yield BlockMessage(
            LOCAL_ORIGIN, state, tally=int(np.sum(np.abs(residual) > tolerance * rank))
        )
        return
    if is_first_step:
        # Sending an initial rank of 1 starts much closer to the solution than ``reset`` would.
        deltas = is_sender.astype(float)
    else:
        deltas = np.where(
            residual * last_sign < 0, residual * REVERSAL_FRACTION, residual
        )
        deltas[np.abs(residual) <= tolerance * SEND_THRESHOLD_FRACTION * rank] = 0
    state = rank, residual - deltas, np.sign(deltas).astype(np.int8)
    yield BlockMessage(LOCAL_ORIGIN, list(map(_xor_bits, state, saved)))
    contributions = ((1 - reset) * deltas / np.maximum(degrees, 1))[
        outgoing.places
    ] * outgoing.weights
    outgoing_sums = _quantize(
        np.bincount(outgoing.slots, contributions),
        QUANTIZATION_FRACTION * tolerance * reset,
    )
    for receiver, sums in enumerate(outgoing.split(outgoing_sums)):
        if sums.any():
            yield BlockMessage(receiver, (np.packbits(sums != 0), sums[sums != 0]))


def _iterate_until_converged(
    blocks: Blocks, tolerance: float, reset: float, max_steps: int | None
) -> DataFrame:
    """Return unscaled ``(id, rank)`` from the first checkpoint at which all ranks have converged."""
    step = partial(
        _propagate_block_ranks, tolerance=float(tolerance), reset=float(reset)
    )
    remaining_steps = np.inf if max_steps is None else max_steps
    checkpoint = None
    while True:
        n_steps = min(STEPS_PER_CHECKPOINT, remaining_steps)
        previous = checkpoint
        messages = None
        with blocks.holding(previous and previous.rows) as stateful_blocks:
            for _ in range(n_steps):
                messages = stateful_blocks.exchange(messages, step)
            messages = stateful_blocks.exchange(messages, partial(step, pauses=True))
            checkpoint = Checkpoint(messages, active="bigint(sum(tally))")
        if previous:
            previous.discard()
        remaining_steps = remaining_steps - n_steps
        n_active = checkpoint.metrics["active"]
        if not n_active:
            return blocks.vertex_values(checkpoint.rows, "rank", "DOUBLE")
        if not remaining_steps:
            raise NotConverged(f"{n_active} rows were still changing at the step limit")


@frees_scratch
def pagerank(
    graph: PropertyGraph,
    tolerance: float = 0.0001,
    reset: float = 0.15,
    max_steps: int = 1000,
) -> DataFrame:
    """Return ``(id, rank)`` for every vertex and edge endpoint, scaled to a mean rank of 1.

    Solves ``r(v) = reset + (1 - reset) * sum(r(u) / out_degree(u))``; the rank of dangling vertices
    is not redistributed. Vertices send only rank deltas and defer very small ones, so message volume
    drops as regions converge. The ranks have converged when no residual (unsent delta) exceeds
    ``tolerance`` times its rank. Raises ``NotConverged`` if that takes more than ``max_steps``.
    """
    _validate_reset_probability(reset)
    if not tolerance > 0:
        raise ValueError(f"the tolerance must be positive, not {tolerance}")
    if max_steps is not None and max_steps < 0:
        raise ValueError(f"the step limit cannot be negative: {max_steps}")
    edges = Checkpoint(graph.group_edges(copies="count(*)").edges)
    degrees = _compute_out_degrees(graph, edges)
    vertices = degrees.rows.selectExpr("bigint(id) AS id", "out_degree AS weight")
    links = edges.rows.filter("src IS NOT NULL").selectExpr(
        "bigint(src) AS src", "bigint(coalesce(dst, src)) AS dst", "copies AS weight"
    )
    hub_links = None
    if hubs := find_hubs(edges):
        # Partition a hub's outgoing edges by destination to avoid overloading its own block.
        links = salted_join(
            links, hubs.rows.toDF("src", "hub"), "src", "left", spread="dst"
        )
        links, hub_links = links.filter("hub IS NULL"), links.filter("hub IS NOT NULL")
    non_null_vertices = vertices.filter("id IS NOT NULL")
    n_rows = edges.count + degrees.count
    null_id_ranks = vertices.filter("id IS NULL").selectExpr("id", f"{float(reset)}D")
    with blocks_of(non_null_vertices, n_rows, summed=links, copied=hub_links) as blocks:
        ranks = materialize(
            _iterate_until_converged(blocks, tolerance, reset, max_steps).union(
                null_id_ranks
            )
        )
    mean_rank = ranks.selectExpr("avg(rank)").scalar()
    return ranks.select("id", (F.col("rank") / mean_rank).alias("rank"))


def personalized_pagerank(
    graph: PropertyGraph, source: int, steps: int = 10, reset: float = 0.15
) -> DataFrame:
    """Return ``(id, score)``, the distribution of a random walk after exactly ``steps`` steps.

    The walk starts at ``source`` and restarts there with probability ``reset``, or always from a
    dangling vertex. Scores sum to 1, or are all 0 if ``source`` is not in the graph.
    """
    _validate_reset_probability(reset)
    source_literal = f"{int(source)}L"
    edge_score = f"{1.0 - reset}D * score * link.copies / out_degree"
    restart_score = f"score * if(out_degree = 0, 1D, {float(reset)}D)"
    # The row with a null link keeps the vertex in the state and sends its restart score to the source.
    messages_expr = f"""inline(if(link IS NULL,
        array(struct(id, out_degree, 0D AS score),
              struct({source_literal} AS id, 0L AS out_degree, {restart_score} AS score)),
        array(struct(link.dst AS id, 0L AS out_degree, {edge_score} AS score))))"""
    aggregates = F.expr("max(out_degree) AS out_degree"), F.expr("sum(score) AS score")
    with _prepare_adjacency(graph) as (adjacency, vertices):

        def propagate_scores(state: DataFrame) -> DataFrame:
            messages = adjacency.scatter(state, "score > 0").selectExpr(messages_expr)
            return messages.groupBy("id").agg(*aggregates)

        scores = run_steps(
            vertices.selectExpr("*", f"double(id = {source_literal}) AS score"),
            propagate_scores,
            steps,
        )
    return scores.join(vertices, "id", "left_semi").selectExpr("id", "score")
