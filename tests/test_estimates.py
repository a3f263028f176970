import math
from collections import defaultdict

from edgewarden.jobs import estimates
from tests.support import brute_force
from tests.support.compare import query_duckdb


def test_approx_cardinalities_are_within_tolerance(spark, medium_dir, odd_dir):
    exact_sql = """SELECT kind, name, count(*), count(DISTINCT value_text)
               FROM root_entries WHERE value_text IS NOT NULL GROUP BY ALL"""
    for data_dir in (medium_dir, odd_dir):
        estimated = sorted(
            estimates.approx_property_cardinality(spark, data_dir).collect()
        )
        for row, (*expected, n_distinct) in zip(
            estimated, sorted(query_duckdb(data_dir, exact_sql)), strict=True
        ):
            assert list(row[:3]) == expected
            assert abs(row.approx_distinct - n_distinct) <= 0.03 * n_distinct


def test_approx_degree_quantiles_are_within_rank_tolerance(spark, medium_dir, odd_dir):
    exact_sql = """SELECT label, direction, list(n ORDER BY n) FROM (
                   SELECT label, direction, id, count(*) AS n FROM (
                       SELECT label, unnest(['out', 'in']) AS direction, unnest([src, dst]) AS id
                       FROM root_edges) GROUP BY ALL) GROUP BY ALL"""
    for data_dir in (medium_dir, odd_dir):
        degrees = {
            (label, direction): values
            for label, direction, values in query_duckdb(data_dir, exact_sql)
        }
        rows = estimates.approx_degree_quantiles(spark, data_dir).collect()
        assert len(rows) == 3 * len(degrees)
        for row in rows:
            sorted_degrees = degrees[row.label, row.direction]
            low, high = (
                (row.percent / 100 + tol) * len(sorted_degrees)
                for tol in (-0.002, 0.002)
            )
            assert (row.n_vertices, row.max_degree) == (
                len(sorted_degrees),
                sorted_degrees[-1],
            )
            assert (
                row.degree
                in sorted_degrees[max(math.floor(low) - 1, 0) : math.ceil(high)]
            )


def test_approx_reach_sizes_are_within_tolerance_and_monotonic(
    spark, medium_dir, odd_dir
):
    for data_dir in (medium_dir, odd_dir):
        ids, edges = brute_force.read_member_graph(data_dir)
        adjacency = brute_force.successors(edges)
        errors = defaultdict(list)
        reach = {
            (id, r): n
            for id, r, n in estimates.approx_reach_sizes(spark, data_dir).collect()
        }
        assert len(reach) == 4 * len(ids)
        for id in ids:
            hops = brute_force.breadth_first(adjacency, id)[0].values()
            assert 1 <= reach[id, 1] <= reach[id, 2] <= reach[id, 3] <= reach[id, 4]
            for radius in (1, 2, 3, 4):
                errors[radius].append(
                    abs(reach[id, radius] / sum(h <= radius for h in hops) - 1)
                )
        for radius_errors in errors.values():
            assert max(radius_errors) < 0.25
            assert sum(error <= 0.12 for error in radius_errors) >= 0.95 * len(ids)
