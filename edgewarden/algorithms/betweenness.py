"""Approximate betweenness centrality from the shortest paths of sampled vertex pairs.

Each pair runs a bidirectional BFS that always expands the cheaper frontier, so the search stops at
a hub instead of expanding it and visits only a small part of the graph (Borassi and Natale,
"KADABRA is an Adaptive Algorithm for Betweenness via Random Approximation", 2016). Every shortest
path of a pair contributes fractionally (Riondato and Upfal, "ABRA", 2016).

In this module, ``id`` is the struct ``(vertex, forward)``: a vertex and a search direction. A
*visit* row records that a ``pair`` reached an id, with the distance (``hops``), the shortest path
count (``paths``) and the number of links not yet expanded (``to_follow``).
"""

import math
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.components import linked_components
from edgewarden.algorithms.simple_graphs import directed_links
from edgewarden.graph import PropertyGraph
from edgewarden.plans.adjacency import RECEIVER, Adjacency, adjacency_of, own
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch, materialize
from edgewarden.plans.iteration import run_until_converged
from edgewarden.plans.joins import salted_join

# Per-step link budget, split across active pairs, for also expanding the costlier frontier.
SPARE_LINKS = 100_000

_IS_SOURCE = "hops = 0 AND id.forward"


def _build_bidirectional_links(edges: DataFrame) -> tuple[Checkpoint, Checkpoint]:
    """Return forward and backward links with their destination ``degree``, and the degree table."""

    def id_sql(vertex: str, forward: bool) -> str:
        return f"struct({vertex} AS vertex, {forward} AS forward)"

    ids = (
        id_sql("src", True),
        id_sql("dst", True),
        id_sql("dst", False),
        id_sql("src", False),
    )
    links = directed_links(edges).selectExpr(
        f"stack(2, {', '.join(ids)}) AS (src, dst)"
    )
    degrees = Checkpoint(
        links.groupBy(F.expr("src AS dst")).agg(F.expr("count(*) AS degree"))
    )
    return (
        Checkpoint(salted_join(links, degrees.rows, "dst", "left", spread="src")),
        degrees,
    )


def _find_candidate_endpoints(
    edges: DataFrame, links: DataFrame, degrees: DataFrame
) -> tuple[DataFrame, float]:
    """Return candidate endpoints of paths with an interior vertex, and the candidate pair count.

    A candidate must start a two-hop walk. Pairs are formed only within the same ``component``.
    """
    two_hop_sources = links.filter("degree > 0").selectExpr("src AS dst").distinct()
    components = linked_components(edges).select("id", "component")
    endpoints = degrees.join(two_hop_sources, "dst")
    endpoints = materialize(endpoints.join(components, F.expr("dst.vertex = id")))
    pairs = F.expr("double(count_if(dst.forward)) * count_if(NOT dst.forward) AS pairs")
    return (
        endpoints,
        endpoints.groupBy("component").agg(pairs).agg(F.sum("pairs")).first()[0] or 0.0,
    )


def _sample_pairs(endpoints: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Sample 1 in ``n_buckets`` pairs by joining on a hash bucket; return their initial visits."""
    endpoints = endpoints.selectExpr(
        "component",
        f"pmod(xxhash64({int(seed)}, dst), {n_buckets}L) AS bucket",
        "struct(dst, degree) AS source",
    )
    targets = endpoints.filter("NOT source.dst.forward").withColumnRenamed(
        "source", "target"
    )
    return (
        endpoints.filter("source.dst.forward")
        .join(targets, ["component", "bucket"])
        .selectExpr("monotonically_increasing_id() AS pair", "source", "target")
        .selectExpr(
            "pair",
            "inline(array(source, target)) AS (id, to_follow)",
            "0 AS hops",
            "1D AS paths",
        )
    )


def _summarize_searches(visits: DataFrame) -> DataFrame:
    """Return each pair's ``distance`` and frontier link counts, dropping exhausted searches.

    Once the frontiers meet, every shortest path has a vertex ``cut`` hops from the source that
    was visited in both directions.
    """
    return (
        visits.groupBy("pair", "id.vertex")
        .agg(
            F.expr("if(count(*) = 2, int(sum(hops)), NULL) AS distance"),
            F.expr("max(if(id.forward, hops, NULL)) AS cut"),
            F.expr("sum(if(id.forward, to_follow, 0)) AS ahead"),
            F.expr("sum(if(id.forward, 0, to_follow)) AS behind"),
        )
        .groupBy("pair")
        .agg(
            F.expr("min(distance) AS distance"),
            F.expr("min_by(cut, shiftleft(bigint(distance), 32) + cut) AS cut"),
            F.expr("sum(ahead) AS ahead"),
            F.expr("sum(behind) AS behind"),
        )
        .filter("distance IS NOT NULL OR least(ahead, behind) > 0")
    )


def _expand_frontiers(
    adjacency: Adjacency, visits: DataFrame, n_active: int
) -> DataFrame:
    """Advance each search by one hop, or set ``distance`` and ``cut`` if its frontiers have met."""
    budget = f"greatest(least(ahead, behind), {SPARE_LINKS // max(n_active, 1)})"
    can_expand = f"distance IS NULL AND to_follow > 0 AND if(id.forward, ahead, behind) <= {budget}"
    unexpanded = (
        f"if(link IS NULL, if({can_expand}, 0, to_follow), coalesce(link.degree, 0))"
    )
    return (
        adjacency.scatter(visits.join(_summarize_searches(visits), "pair"), can_expand)
        .groupBy("pair", F.expr(f"{RECEIVER} AS id"))
        .agg(
            F.expr("min(hops + int(link IS NOT NULL)) AS hops"),
            F.expr(f"coalesce(max({own('paths')}), sum(paths)) AS paths"),
            F.expr(f"min({unexpanded}) AS to_follow"),
            F.expr("max(distance) AS distance"),
            F.expr("max(if(id.forward, cut, distance - cut)) AS cut"),
        )
    )


def _run_bidirectional_bfs(adjacency: Adjacency, endpoints: Checkpoint) -> Checkpoint:
    """Return the visits up to the cut for pairs whose shortest paths have an interior vertex.

    The ``n_pairs`` metric counts these pairs. ``inner`` and ``squares`` are the sum and the sum of
    squares of their interior vertex counts per path.
    """
    visits = endpoints.rows
    n_active = endpoints.count // 2
    completed = []
    with ExitStack() as cleanup:
        while n_active or not completed:
            active_count = f"count_if(distance IS NULL AND {_IS_SOURCE})"
            expanded = Checkpoint(
                _expand_frontiers(adjacency, visits, n_active), searching=active_count
            )
            cleanup.enter_context(expanded)
            completed.append(expanded.rows.filter("distance > 1 AND hops <= cut"))
            visits = expanded.rows.filter("distance IS NULL").drop("distance", "cut")
            n_active = expanded.metrics["searching"]
        return Checkpoint(
            reduce(DataFrame.union, completed),
            n_pairs=f"count_if({_IS_SOURCE})",
            inner=f"sum(if({_IS_SOURCE}, distance - 1, 0))",
            squares=f"sum(if({_IS_SOURCE}, pow(distance - 1, 2), 0))",
        )


def _compute_cut_shares(visits: DataFrame) -> DataFrame:
    """Return the ``share`` of a pair's paths through each vertex at the cut, once per direction."""
    meeting_vertices = materialize(
        visits.filter("hops = cut")
        .groupBy("pair", "id.vertex")
        .agg(F.expr("min(paths) * max(paths) AS through"), F.expr("count(*) AS sides"))
        .filter("sides = 2")
    )
    totals = meeting_vertices.groupBy("pair").agg(F.expr("sum(through) AS total"))
    return meeting_vertices.join(totals, "pair").selectExpr(
        "pair",
        "vertex",
        "through / total AS share",
        "explode(array(true, false)) AS forward",
    )


def _build_predecessor_edges(adjacency: Adjacency, visits: DataFrame) -> DataFrame:
    """Link each visit to its BFS predecessors, weighted by their ``fraction`` of its paths."""
    successors = adjacency.scatter(visits.filter("hops < cut")).selectExpr(
        "pair",
        "link.dst AS id",
        "hops + 1 AS hops",
        "struct(pair, id) AS dst",
        "paths AS earlier",
    )
    return visits.join(successors, ["pair", "id", "hops"]).selectExpr(
        "struct(pair, id) AS src", "dst", "earlier / paths AS fraction"
    )


def _accumulate_path_shares(adjacency: Adjacency, visits: DataFrame) -> DataFrame:
    """Return ``(id, share)``: each vertex's fraction of shortest paths, summed over the pairs."""
    shares = _compute_cut_shares(visits).selectExpr(
        "pair", "struct(vertex, forward) AS id", "share"
    )
    # A pair's endpoints get no share, so there is no need to propagate back to them.
    path_visits = materialize(
        visits.join(shares, ["pair", "id"], "left").filter(
            "hops > 0 AND (hops < cut OR share > 0)"
        )
    )
    predecessor_edges = _build_predecessor_edges(adjacency, path_visits)
    initial_state = path_visits.filter("hops = cut").selectExpr(
        "struct(pair, id) AS id",
        "share AS flowing",
        "if(id.forward AND hops < distance, share, 0D) AS share",
    )
    inflow = "flowing * link.fraction"
    receiver = F.expr(f"{RECEIVER} AS id")
    aggs = F.expr(f"sum({inflow}) AS flowing"), F.expr(
        f"sum(coalesce({inflow}, share)) AS share"
    )
    with adjacency_of(predecessor_edges) as predecessors:
        accumulated = run_until_converged(
            initial_state,
            lambda state: predecessors.scatter(state, "flowing > 0")
            .groupBy(receiver)
            .agg(*aggs),
            active="flowing > 0",
        )
    # Sum as decimals so that the estimate does not depend on row order.
    total = F.expr("double(sum(CAST(share AS DECIMAL(24, 12)))) AS share")
    return accumulated.groupBy(F.expr("id.id.vertex AS id")).agg(total)


def _estimate_sample_scale_factor(
    visits: Checkpoint, n_pairs: int, tolerance: float
) -> float:
    """Estimate the sample size multiplier needed to get the sum of scores within ``tolerance``."""
    if not visits.metrics["n_pairs"]:
        return math.inf
    relative_variance = visits.metrics["squares"] / visits.metrics["inner"] ** 2
    return max(
        n_pairs / 4 / visits.metrics["n_pairs"], 3**2 * relative_variance / tolerance**2
    )


@frees_scratch
def betweenness(
    graph: PropertyGraph, n_pairs: int = 1600, seed: int = 0, tolerance: float = 0.2
) -> DataFrame:
    """Estimate betweenness centrality as ``(id, betweenness)``, normalized over all vertex pairs.

    Samples about ``n_pairs`` pairs, which keeps each score's standard error below
    ``0.5 / sqrt(n_pairs)``. The sample grows, up to all pairs, until three standard errors of the
    sum of scores are within the relative ``tolerance``. Scores are exact on graphs with few pairs.
    """
    if n_pairs < 1 or not tolerance > 0:
        raise ValueError("the number of pairs and the tolerance must be positive")
    vertices = Checkpoint(graph.vertices.selectExpr("id"))
    links, degrees = _build_bidirectional_links(graph.edges)
    endpoints, n_candidate_pairs = _find_candidate_endpoints(
        graph.edges, links.rows, degrees.rows
    )
    sample_size, shares = n_pairs, None
    while shares is None:
        n_buckets = min(max(int(n_candidate_pairs / sample_size), 1), 2**62)
        sample = Checkpoint(_sample_pairs(endpoints, n_buckets, seed))
        load_factor = 1 + (SPARE_LINKS + 10 * sample.count) / max(links.count, 1)
        with (
            sample,
            adjacency_of(links, load_factor) as adjacency,
            _run_bidirectional_bfs(adjacency, sample) as visits,
        ):
            scale_factor = _estimate_sample_scale_factor(visits, n_pairs, tolerance)
            if scale_factor <= 1 or n_buckets == 1:
                shares = _accumulate_path_shares(adjacency, visits.rows)
        sample_size *= min(2 * scale_factor, 32)
    n_total_pairs = max(vertices.count * (vertices.count - 1), 1)
    weight = n_candidate_pairs / max(sample.count // 2, 1) / n_total_pairs
    return vertices.rows.join(shares, "id", "left").selectExpr(
        "id", f"coalesce(share, 0D) * {weight}D AS betweenness"
    )
