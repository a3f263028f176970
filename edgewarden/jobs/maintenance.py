"""Jobs that validate, repair, update, merge and copy a stored graph.

Jobs that write a graph publish a new version at ``output``, readable with ``read_store``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewarden.algorithms.components import linked_components
from edgewarden.functions.properties import valid_entries, entry_names
from edgewarden.jobs.inputs import (
    JOB_USER,
    LOADER_TOKENS,
    MAIN_GRAPH,
    N_PROPERTIES,
    NUMERIC_GRAPH,
    open_numeric_store,
    open_store,
    output_location,
    separate_output_location,
)
from edgewarden.operators import changes, integrity, merging
from edgewarden.operators.importing import (
    EdgeTable,
    Property,
    VertexTable,
    import_tables,
)
from edgewarden.operators.loading import (
    load_edges,
    load_graph,
    to_redacted_store,
    to_store,
)
from edgewarden.operators.profiles import profile_property_schema
from edgewarden.plans.checkpoints import materialize
from edgewarden.sources.files import join_path
from edgewarden.sources.json_lines import export_store, import_store
from edgewarden.sources.store import ELEMENT_KEY, read_store, write_store
from edgewarden.sources.tables import read_table
from edgewarden.sources.versions import publish

log = logging.getLogger(__name__)


def graph_save_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = NUMERIC_GRAPH,
    tokens: Sequence[str] = LOADER_TOKENS,
    output: str | None = None,
) -> DataFrame:
    """Save and return the numeric graph with public edge properties and no vertex properties."""
    loaded_graph = load_graph(
        *open_numeric_store(spark, data_dir, graph, tokens), dangling="keep"
    )
    saved_store = write_store(
        to_redacted_store(loaded_graph),
        separate_output_location(spark, output, data_dir),
        graph,
    )
    entries = saved_store.elements().selectExpr(
        "*", "explode_outer(properties) AS entry"
    )
    return entries.selectExpr(
        *ELEMENT_KEY,
        "entry.name",
        "label",
        "out_key",
        "in_key",
        "visibility",
        "entry.value_text",
        "entry.visibility AS property_visibility",
    )


def graph_save_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
) -> DataFrame:
    """Save a user's graph with all its properties and labels, and return the saved properties."""
    loaded_graph = load_graph(
        *open_store(spark, data_dir, graph, user), dangling="keep"
    )
    saved_store = write_store(
        to_store(loaded_graph), separate_output_location(spark, output, data_dir), graph
    )
    entries = saved_store.elements().selectExpr(
        "*", "explode_outer(properties) AS entry"
    )
    return entries.selectExpr(
        *ELEMENT_KEY,
        "visibility",
        "entry.name",
        "entry.value_text",
        "entry.visibility AS property_visibility",
    )


def graph_import_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = "sales",
    output: str | None = None,
) -> DataFrame:
    """Import customers, orders and parts into a new stored graph, and return its contents.

    Rows whose edge has a null or unknown endpoint are written to ``<output>/<graph>.quarantine``.
    """
    customers, orders, line_items, parts = (
        spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
        for name in ("customer", "orders", "lineitem", "part")
    )
    vertex_tables = [
        VertexTable(
            customers, "'customer:' || c_custkey", [Property("name", "c_name", "'pii'")]
        ),
        VertexTable(
            orders, "'order:' || o_orderkey", [Property("status", "o_orderstatus")]
        ),
        VertexTable(parts, "'part:' || p_partkey", [Property("name", "p_name")]),
    ]
    line_count = Property("lines", "count(*)", value_type="int")
    edge_tables = [
        EdgeTable(
            orders, "placed", "'customer:' || o_custkey", "'order:' || o_orderkey"
        ),
        EdgeTable(
            line_items,
            "contains",
            "'order:' || l_orderkey",
            "'part:' || l_partkey",
            [line_count],
        ),
    ]
    saved_store = import_tables(
        vertex_tables, edge_tables, output_location(spark, output), graph
    )
    entries = saved_store.elements().selectExpr(
        "*", "explode_outer(properties) AS entry"
    )
    return entries.selectExpr(
        *ELEMENT_KEY,
        "label",
        "entry.name",
        "entry.value_text",
        "entry.visibility AS property_visibility",
        "coalesce(long_id, out_long_id) AS id",
        "in_long_id AS dst",
    )


def store_export_import(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    output: str | None = None,
) -> DataFrame:
    """Export the full store as JSON Lines, reimport it, and return every imported entry."""
    output_path = output_location(spark, output)
    export_store(read_store(spark, data_dir, graph), output_path)
    imported_elements = import_store(spark, output_path).elements()
    return imported_elements.selectExpr(
        "*", f"posexplode_outer({valid_entries()}) AS (at, entry)"
    ).selectExpr(
        *ELEMENT_KEY,
        "coalesce(at + 1, 0) AS place",
        "if(kind = 'vertex', long_id, out_long_id) AS id",
        "in_long_id AS dst",
        "visibility",
        "written_at",
        "entry.name",
        "entry.prop_key",
        "entry.value_text",
        "entry.visibility AS entry_visibility",
    )


def store_apply_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    output: str | None = None,
) -> DataFrame:
    """Merge the change log into the store, and return the new version with each element's origin.

    Malformed changes are written to ``<output>/quarantine``.
    """
    output_path = output_location(spark, output)
    change_log = read_table(spark, data_dir, "store_changes")
    publish(
        changes.get_rejected_changes(change_log), join_path(output_path, "quarantine")
    )
    latest_changes = materialize(changes.get_latest_changes(change_log))
    original_store = read_store(spark, data_dir, graph)
    updated_store = write_store(
        changes.apply_changes(original_store, latest_changes), output_path, graph
    )
    return changes.classify_element_origins(
        original_store, updated_store, latest_changes
    ).selectExpr(
        *ELEMENT_KEY,
        "origin",
        "long_id",
        "label",
        "out_key",
        "in_key",
        "coalesce(visibility, '') AS visibility",
        f"size({entry_names()}) AS n_entries",
        "written_at",
    )


def property_bulk_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    output: str | None = None,
) -> DataFrame:
    """Upsert each property's latest update from the update table, and return the outcomes.

    Invalid updates are written to ``<output>/quarantine``.
    """
    output_path = output_location(spark, output)
    updates = read_table(spark, data_dir, "property_updates")
    publish(changes.get_rejected_updates(updates), join_path(output_path, "quarantine"))
    latest_updates = materialize(changes.get_latest_updates(updates))
    original_store = read_store(spark, data_dir, graph)
    updated_store = write_store(
        changes.upsert_properties(original_store, latest_updates), output_path, graph
    )
    return changes.get_update_outcomes(original_store, updated_store, latest_updates)


def graph_union_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    other_graph: str = NUMERIC_GRAPH,
    tokens: Sequence[str] = LOADER_TOKENS,
    output: str | None = None,
) -> DataFrame:
    """Merge a user's graph with the numeric graph and save it. Newer elements take precedence."""
    merged_graph = merging.merge_graphs_by_latest(
        load_graph(*open_store(spark, data_dir, graph, user), dangling="keep"),
        load_graph(
            *open_numeric_store(spark, data_dir, other_graph, tokens), dangling="keep"
        ),
    )
    merged_store = to_store(merged_graph, notes=("first_leads", "in_both"))
    saved_store = write_store(
        merged_store, separate_output_location(spark, output, data_dir), graph
    )
    return saved_store.elements().selectExpr(
        "kind",
        "if(kind = 'vertex', string(long_id), row_key) AS element",
        f"if(first_leads, '{graph}', '{other_graph}') AS leader",
        "in_both",
        "out_long_id AS src",
        "in_long_id AS dst",
        "label",
        N_PROPERTIES,
        "get(filter(properties, e -> e.name = 'name'), 0).value_text AS name",
    )


def merge_same_as_vertices(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
) -> DataFrame:
    """Merge vertices connected by ``same_as`` edges into entities, and rewire the other edges.

    The ``(id, entity, size)`` mapping of all merged ids is written to ``<output>/entities``.
    """
    store, reader = open_store(spark, data_dir, graph, user)
    components = linked_components(load_edges(store, reader, label="same_as"))
    entity_mapping = publish(
        components.selectExpr("id", "component AS entity", "component_size AS size"),
        join_path(output_location(spark, output), "entities"),
    )
    other_edges = load_edges(store, reader).filter("label != 'same_as'")
    return merging.rewire_to_entities(other_edges, entity_mapping)


def assign_long_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    output: str | None = None,
) -> DataFrame:
    """Assign every vertex a unique long id, and write the mapping to ``<output>/long_ids``."""
    id_mapping = integrity.assign_unique_ids(read_store(spark, data_dir, graph))
    return publish(id_mapping, join_path(output_location(spark, output), "long_ids"))


def repair_edge_long_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    output: str | None = None,
) -> DataFrame:
    """Save the store with endpoint long ids taken from the vertices; return the repaired edges."""
    store = read_store(spark, data_dir, graph)
    repairs = materialize(integrity.find_edge_id_repairs(store))
    write_store(
        integrity.with_edge_ids(store, repairs), output_location(spark, output), graph
    )
    return repairs.selectExpr(
        "*", "out_long_id IS NOT NULL AND in_long_id IS NOT NULL AS loadable"
    )


def store_integrity_audit(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Return elements a load would drop, misplace or hide from all users, and log fault counts."""
    faults = materialize(integrity.find_faults(read_store(spark, data_dir, graph)))
    for fault, count in sorted(faults.groupBy("fault").count().collect()):
        log.info("%d elements have the fault %s", count, fault)
    return faults


def property_schema_profile(
    spark: SparkSession, data_dir: str, *, graph: str = MAIN_GRAPH
) -> DataFrame:
    """Profile properties by name and type, with occurrence counts and value ranges."""
    return profile_property_schema(read_store(spark, data_dir, graph))
