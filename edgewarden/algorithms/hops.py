"""Breadth-first search and hop distances to landmarks.

Each message batches up to 64 searches, one per bit of the ``lanes`` bitmask, following Then et al.,
"The More the Merrier: Efficient Multi-Source Graph Traversal" (VLDB 2014).
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.simple_graphs import directed_links
from edgewarden.algorithms.spreading import propagate_minimum
from edgewarden.functions.sql import Sql
from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import RECEIVER, adjacency_of, own, received
from edgewarden.plans.iteration import run_until_converged

_ACCUMULATED_ARRIVALS = (
    "if(fresh = 0, arrivals, "
    "concat(coalesce(arrivals, array()), array(struct(hops, fresh AS lanes))))"
)


def multi_source_bfs(
    edges: DataFrame, seeds: DataFrame, edge_mask: Sql = "-1L"
) -> DataFrame:
    """Return ``(id, hops, lanes)``: the searches that first reach a vertex at distance ``hops``.

    ``seeds`` is ``(id, lanes)``; ``edge_mask`` is the bitmask of searches allowed to traverse a
    ``link``. Each vertex tracks earlier searches in ``seen`` and propagates only the new ones in
    ``fresh``. Its row also stores the ``arrivals`` array, which has at most 64 entries.
    """
    receiver = F.expr(f"{RECEIVER} AS id")
    aggs = (
        F.expr(f"coalesce(bit_or({own('seen | fresh')}), 0L) AS seen"),
        F.expr(f"bit_or(fresh & coalesce({edge_mask}, 0L)) AS offered"),
        F.expr(f"max({received('hops + 1')}) AS hops"),
        F.expr(f"first({own(_ACCUMULATED_ARRIVALS)}, true) AS arrivals"),
    )
    with adjacency_of(edges) as adjacency:

        def expand_frontier(state: DataFrame) -> DataFrame:
            merged = adjacency.scatter(state, "fresh != 0").groupBy(receiver).agg(*aggs)
            return merged.selectExpr(
                "id", "seen", "offered & ~seen AS fresh", "hops", "arrivals"
            )

        initial_state = seeds.selectExpr(
            "id", "0L AS seen", "lanes AS fresh", "0 AS hops", "NULL AS arrivals"
        )
        visited = run_until_converged(
            initial_state, expand_frontier, active="fresh != 0"
        )
    return visited.selectExpr("id", "inline(arrivals)")


def hops_to_landmark(graph: PropertyGraph, landmark: int) -> PropertyGraph:
    """Add a ``hops`` vertex column: the shortest distance to ``landmark``, null if unreachable."""
    seeds = graph.vertices.filter(f"id = {int(landmark)}").selectExpr("id", "0 AS hops")
    with adjacency_of(directed_links(graph.reverse().edges)) as adjacency:
        distances = propagate_minimum(adjacency, seeds, {"hops": "hops + 1"})
    return graph.join_vertices(distances)


def hops_to_landmarks(graph: PropertyGraph, landmarks: Sequence[int]) -> DataFrame:
    """Return ``(id, landmark, hops)`` for each vertex and each landmark reachable from it."""
    reversed_links = directed_links(graph.reverse().edges)

    def search_batch(batch: Sequence[int]) -> DataFrame:
        ids = ", ".join(f"{int(landmark)}L" for landmark in batch) or "bigint(NULL)"
        lane_mask = f"shiftleft(1L, int(array_position(array({ids}), id)) - 1) AS lanes"
        seeds = graph.vertices.filter(f"id IN ({ids})").selectExpr("id", lane_mask)
        reachable = f"filter(array({ids}), (landmark, at) -> getbit(lanes, at) = 1)"
        distances = multi_source_bfs(reversed_links, seeds)
        return distances.selectExpr("id", f"explode({reachable}) AS landmark", "hops")

    batches = list(batched(sorted(set(landmarks)), 64)) or [()]
    return reduce(DataFrame.union, map(search_batch, batches))


def with_landmark_maps(graph: PropertyGraph, landmarks: Sequence[int]) -> PropertyGraph:
    """Add a ``landmarks`` vertex column mapping landmark to hops, empty if none is reachable."""
    distance_maps = (
        hops_to_landmarks(graph, landmarks)
        .groupBy("id")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list((landmark, hops)))) AS landmarks"
            )
        )
    )
    return graph.join_vertices(distance_maps).map_vertices(
        landmarks="coalesce(landmarks, map())"
    )
