"""Brute-force reference implementations used to verify the library's results."""

import re
from collections import Counter, defaultdict

from tests.support.compare import query_duckdb


def evaluate_label(label, tokens):
    """Evaluate a visibility label by recursive descent. Return None if it is malformed."""
    if not label:
        return True
    symbols = re.findall(r"[A-Za-z0-9_:./-]+|.", f"({label})", re.DOTALL)[::-1]

    def parse_operand():
        symbol = symbols.pop()
        if re.match(r"[A-Za-z0-9_:./-]", symbol):
            return symbol in tokens
        if symbol != "(":
            raise IndexError
        values, operators = [parse_operand()], set()
        while (symbol := symbols.pop()) != ")":
            operators.add(symbol)
            values.append(parse_operand())
        if operators not in (set(), {"&"}, {"|"}):
            raise IndexError
        return all(values) if "&" in operators else any(values)

    try:
        result = parse_operand()
    except IndexError:
        return None
    return None if symbols else result


def read_member_graph(data_dir):
    """Return the member graph's vertex IDs and ``(src, dst)`` edges from ``data_dir``."""
    ids = [id for (id,) in query_duckdb(data_dir, "SELECT id FROM member_ids")]
    return ids, query_duckdb(data_dir, "SELECT src, dst FROM member_links")


def successors(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def breadth_first(adjacency, source):
    """Return the hop distance and shortest-path count of each reachable vertex, in BFS order."""
    hops = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for vertex in queue:
        for target in adjacency[vertex]:
            if target not in hops:
                hops[target] = hops[vertex] + 1
                queue.append(target)
            if hops[target] == hops[vertex] + 1:
                path_counts[target] += path_counts[vertex]
    return hops, path_counts


def distances(lengths, source):
    """Compute shortest distances with Bellman-Ford, given a ``(src, dst)`` to length mapping."""
    dist, changed = {source: 0.0}, True
    while changed:
        changed = False
        for (src, dst), length in lengths.items():
            if src in dist and dist[src] + length < dist.get(dst, float("inf")):
                dist[dst], changed = dist[src] + length, True
    return dist


def pagerank(ids, edges, reset=0.15):
    out_degrees, ranks = Counter(src for src, _ in edges), dict.fromkeys(ids, 1.0)
    for _ in range(200):
        previous_ranks, ranks = ranks, dict.fromkeys(ids, reset)
        for src, dst in edges:
            ranks[dst] += (1 - reset) * previous_ranks[src] / out_degrees[src]
    scale = len(ids) / sum(ranks.values())
    return {id: value * scale for id, value in ranks.items()}


def betweenness(ids, edges):
    adjacency = successors(edges)
    centrality = dict.fromkeys(ids, 0.0)
    for source in ids:
        hops, paths = breadth_first(adjacency, source)
        dependency = {}
        for vertex in list(hops)[:0:-1]:
            children = (w for w in adjacency[vertex] if hops[w] == hops[vertex] + 1)
            dependency[vertex] = sum(
                paths[vertex] / paths[w] * (1 + dependency[w]) for w in children
            )
            centrality[vertex] += dependency[vertex] / (len(ids) * (len(ids) - 1))
    return centrality


def modularity(edges, community):
    pairs = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    n_internal = sum(len({community[vertex] for vertex in pair}) == 1 for pair in pairs)
    volumes = Counter(community[vertex] for pair in pairs for vertex in pair)
    return n_internal / len(pairs) - sum(
        (v / (2 * len(pairs))) ** 2 for v in volumes.values()
    )


def top_partners(memberships, limit, weight=lambda size: 1, excluded=()):
    """Return each item's top co-occurring items as ``(item, partner, score, rank)`` tuples."""
    scores = defaultdict(Counter)
    for items in successors((group, item) for item, group in memberships).values():
        for item in items:
            for partner in items - {item}:
                if (item, partner) not in excluded:
                    scores[item][partner] += weight(len(items))
    return [
        (item, partner, totals[partner], rank)
        for item, totals in scores.items()
        for rank, partner in enumerate(
            sorted(totals, key=lambda p: (-totals[p], p))[:limit], 1
        )
    ]
