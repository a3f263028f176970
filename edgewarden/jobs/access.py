"""Access control and visibility audit jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewarden.algorithms.authorized_walks import (
    find_max_out_degree_public_vertex,
    count_reachable_by_user,
)
from edgewarden.functions.visibility import Reader
from edgewarden.jobs.inputs import LOADER_TOKENS, MAIN_GRAPH, output_location
from edgewarden.operators import access, labels
from edgewarden.sources.store import read_store, write_store
from edgewarden.sources.tables import read_table, read_users


def visible_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    tokens: Sequence[str] = LOADER_TOKENS,
) -> DataFrame:
    """List the property entries visible to ``tokens``, flagging the effective entry per name."""
    return access.flatten_visible_entries(
        read_store(spark, data_dir, graph), Reader(*tokens)
    )


def lookup_by_ids(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Fetch each requested element using the requesting user's authorizations."""
    requests = read_table(spark, data_dir, "element_requests")
    store = read_store(spark, data_dir, graph)
    return access.fetch_requested_elements(store, read_users(spark, data_dir), requests)


def graph_summary_per_user(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Report the size of the graph when loaded with each user's authorizations."""
    store = read_store(spark, data_dir, graph)
    return access.graph_sizes_by_user(store, read_users(spark, data_dir))


def visibility_leak_audit(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Count, per user and label, the visible edges that expose a vertex hidden from that user."""
    return access.count_leaking_edges(
        read_store(spark, data_dir, graph), read_users(spark, data_dir)
    )


def token_revocation_impact(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Report, per user and token, how much data would become inaccessible on revocation."""
    return access.compute_revocation_impact(
        read_store(spark, data_dir, graph), read_users(spark, data_dir)
    )


def reach_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    start: str | None = None,
) -> DataFrame:
    """Count the vertices reachable from ``start`` per hop under each user's authorizations.

    ``start`` is a row key and defaults to the public vertex with the highest out-degree.
    """
    store = read_store(spark, data_dir, graph)
    start = find_max_out_degree_public_vertex(store) if start is None else start
    return count_reachable_by_user(store, read_users(spark, data_dir), start)


def visibility_normal_form(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Validate every label in the store and reduce it to the minimal token sets that satisfy it."""
    return labels.label_normal_forms(read_store(spark, data_dir, graph))


def visibility_token_rename(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    old: str = "vis1",
    new: str = "internal",
    output: str | None = None,
) -> DataFrame:
    """Write the store to ``output`` with one token renamed, and list the elements that changed."""
    store = read_store(spark, data_dir, graph)
    write_store(
        labels.with_token_renamed(store, old, new),
        output_location(spark, output),
        graph,
    )
    return labels.find_token_rename_effects(store, old, new)
