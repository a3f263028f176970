"""Community detection. Edge direction, duplicate edges and self-loops are ignored."""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms import block_moves
from edgewarden.algorithms.components import assign_group_ids
from edgewarden.algorithms.simple_graphs import undirected_links
from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import RECEIVER, Adjacency, adjacency_of
from edgewarden.plans.blocks import BLOCK_ROWS, Blocks, blocks_of
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch, materialize
from edgewarden.plans.iteration import run_steps
from edgewarden.plans.joins import join_endpoints, salted_join

# Convergence threshold: the minimum modularity gain that justifies further moves or merges.
TOLERANCE = 0.001


class Communities(NamedTuple):
    """Clustering result. ``members`` is ``(id, degree, community)``, labelled by minimum id."""

    members: DataFrame
    modularity: float


def propagate_labels(graph: PropertyGraph, steps: int = 5) -> DataFrame:
    """Return ``(id, community, community_size)`` after exactly ``steps`` synchronous iterations.

    Each vertex adopts its neighbours' most frequent label (smallest on ties). Votes are
    pre-aggregated per label, so a hub's individual votes are never collected in one task.
    """
    keys = F.expr(f"{RECEIVER} AS id"), "community"
    votes = F.expr("count(link) AS votes")
    top_label = F.expr("min_by(community, struct(-votes, community)) AS community")
    with adjacency_of(undirected_links(graph.edges)) as adjacency:

        def update_labels(state: DataFrame) -> DataFrame:
            return (
                adjacency.scatter(state)
                .groupBy(*keys)
                .agg(votes)
                .groupBy("id")
                .agg(top_label)
            )

        labels = run_steps(
            graph.vertices.selectExpr("id", "id AS community"), update_labels, steps
        )
    sizes = labels.groupBy("community").agg(F.expr("count(*) AS community_size"))
    return salted_join(labels, sizes, "community", spread="id").selectExpr(
        "id", "community", "community_size"
    )


def _compute_volumes(edges: DataFrame, total: int) -> Checkpoint:
    """Compute node volumes (weighted degrees) and the ``modularity`` of singleton communities."""
    nodes = edges.groupBy(F.expr("src AS id")).agg(
        F.expr("sum(weight) AS volume"),
        F.expr("sum(if(src = dst, weight, 0)) AS inside"),
        F.expr("count(*) AS n_links"),
    )
    # Decimals keep the sum exact, so the convergence check does not depend on row order.
    expected = (
        f"double(sum(CAST(volume AS DECIMAL(18)) * volume)) / {total}D / {total}D"
    )
    modularity = f"coalesce(sum(inside) / {total}D - {expected}, 0D)"
    return Checkpoint(
        nodes, modularity=modularity, most_links="coalesce(max(n_links), 0)"
    )


def _sweeps_by_block(blocks: Blocks, total: int) -> Iterator[Checkpoint]:
    """Yield Louvain sweeps that keep links block-local and shuffle only community data."""
    messages = blocks.exchange(None, block_moves.start_alone)
    for iteration in count():
        choose_moves = partial(
            block_moves.choose, total=total, only_down=iteration % 2 == 0
        )
        for handler in (block_moves.total_volumes, block_moves.announce, choose_moves):
            messages = blocks.exchange(messages, handler)
        sweep = Checkpoint(messages, fit=f"coalesce(double(sum(tally)) / {total}D, 0D)")
        yield sweep
        messages = sweep.rows


def _sweeps_by_link(
    adjacency: Adjacency, nodes: DataFrame, total: int
) -> Iterator[Checkpoint]:
    """Yield Louvain sweeps that shuffle a row per link, so no task needs all of a node's links."""
    keys = F.expr(f"{RECEIVER} AS id"), "community"
    candidate_aggs = (
        F.expr("max(coalesce(link.volume, volume)) AS volume"),
        F.expr("sum(coalesce(link.weight, 0)) AS ties"),
        F.expr("max(community_volume) - sum(if(link IS NULL, volume, 0)) AS others"),
        F.expr("bool_or(link IS NULL) AS is_home"),
    )
    gain = f"ties - volume * (others / {total}D)"
    best_move_aggs = (
        F.expr("max(volume) AS volume"),
        F.expr("max(if(is_home, community, NULL)) AS home"),
        F.expr(f"max(if(is_home, {gain}, NULL)) AS fit"),
        F.expr(f"max_by(community, struct({gain}, is_home, ~community)) AS best"),
    )
    # Decimals keep the sum exact, so the convergence check does not depend on row order.
    score = f"coalesce(double(sum(CAST(fit AS DECIMAL(28, 9)))) / {total}D, 0D)"
    state = nodes.selectExpr("id", "volume", "xxhash64(id) AS community")
    for iteration in count():
        next_community = "best" if iteration % 2 else "least(home, best)"
        volumes = state.groupBy("community").agg(
            F.expr("sum(volume) AS community_volume")
        )
        candidates = adjacency.scatter(
            salted_join(state, volumes, "community", spread="id")
        )
        moves = (
            candidates.groupBy(*keys)
            .agg(*candidate_aggs)
            .groupBy("id")
            .agg(*best_move_aggs)
        )
        sweep = Checkpoint(moves, fit=score)
        yield sweep
        state = sweep.rows.selectExpr("id", "volume", f"{next_community} AS community")


def _select_best_sweep(sweeps: Iterator[Checkpoint], tolerance: float) -> DataFrame:
    """Return the best of the last three ``sweeps`` once two gain under ``tolerance`` combined."""
    recent = [next(sweeps) for _ in range(3)]
    while recent[-1].metrics["fit"] - recent[0].metrics["fit"] >= tolerance:
        recent.pop(0).discard()
        recent.append(next(sweeps))
    return max(recent, key=lambda sweep: sweep.metrics["fit"]).rows


def _move_nodes(
    edges: Checkpoint, nodes: Checkpoint, total: int, tolerance: float
) -> DataFrame:
    """Run the Louvain local moving phase and return ``(id, community)``.

    Updates are synchronous. To prevent two nodes from oscillating, every other sweep only allows
    moves to a smaller community id. Each sweep also measures the modularity of its input state.
    The best state is returned once the combined gain of two sweeps is below ``tolerance``.
    """
    links = edges.rows.filter("src != dst")
    if nodes.metrics["most_links"] <= BLOCK_ROWS:
        weighted_nodes = nodes.rows.selectExpr("id", "volume AS weight")
        with blocks_of(
            weighted_nodes, edges.count + nodes.count, copied=links
        ) as blocks:
            best = _select_best_sweep(_sweeps_by_block(blocks, total), tolerance)
            return materialize(blocks.vertex_values(best, "community", "BIGINT"))
    dst_volumes = nodes.rows.selectExpr("id AS dst", "volume")
    with adjacency_of(
        salted_join(links, dst_volumes, "dst", spread="src")
    ) as adjacency:
        best = _select_best_sweep(
            _sweeps_by_link(adjacency, nodes.rows, total), tolerance
        )
    return best.selectExpr("id", "home AS community")


@frees_scratch
def maximize_modularity(
    graph: PropertyGraph, tolerance: float = TOLERANCE
) -> Communities:
    """Run Louvain clustering (Blondel et al., 2008) with synchronous, deterministic moves.

    Each level moves nodes until the modularity gain drops below ``tolerance``, then contracts each
    community into one node. Stops at the first level whose total gain is below ``tolerance``.
    """
    if not tolerance > 0:
        raise ValueError(f"the tolerance must be positive, not {tolerance}")
    edges = Checkpoint(undirected_links(graph.edges).selectExpr("*", "1L AS weight"))
    total = max(edges.count, 1)
    nodes = _compute_volumes(edges.rows, total)
    degrees = nodes.rows.selectExpr("id", "volume AS degree")
    labels = nodes.rows.selectExpr("id", "id AS label")
    gain = tolerance
    while gain >= tolerance:
        assignments = _move_nodes(edges, nodes, total, tolerance)
        contracted_edges = Checkpoint(
            join_endpoints(edges.rows, assignments)
            .groupBy(F.expr("src_community AS src"), F.expr("dst_community AS dst"))
            .agg(F.expr("sum(weight) AS weight"))
        )
        contracted_nodes = _compute_volumes(contracted_edges.rows, total)
        gain = contracted_nodes.metrics["modularity"] - nodes.metrics["modularity"]
        if gain > 0:
            assignments = assignments.withColumnRenamed("id", "label")
            joined = salted_join(labels, assignments, "label", spread="id")
            labels = materialize(joined.selectExpr("id", "community AS label"))
            edges.discard()
            edges, nodes = contracted_edges, contracted_nodes
    members = (
        graph.vertices.selectExpr("id")
        .join(degrees, "id", "left")
        .join(assign_group_ids(labels, "community"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(degree, 0L) AS degree",
            "coalesce(community, id) AS community",
        )
    )
    return Communities(members, nodes.metrics["modularity"])
