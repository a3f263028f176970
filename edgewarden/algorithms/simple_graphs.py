"""Deduplicated views of a multigraph's edges, without self-loops."""

from pyspark.sql import DataFrame


def directed_links(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, excluding self-loops."""
    return edges.filter("src != dst").selectExpr("src", "dst").distinct()


def linked_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges in canonical order, with ``src < dst``."""
    return directed_links(
        edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    )


def undirected_links(edges: DataFrame) -> DataFrame:
    """Return each distinct undirected edge once in each direction."""
    return linked_pairs(edges).selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
