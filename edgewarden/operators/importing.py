"""Import relational tables into a graph store."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import ENTRY_TYPE, make_entry
from edgewarden.functions.sql import Sql, quote
from edgewarden.operators.integrity import assign_unique_ids, drawn_id
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch, materialize
from edgewarden.plans.joins import join_endpoints, salted_join
from edgewarden.plans.ranking import least_per_key
from edgewarden.plans.sizes import fits_broadcast, with_known_size
from edgewarden.sources.files import join_path
from edgewarden.sources.store import (
    EDGE_COLUMNS,
    VERTEX_COLUMNS,
    Store,
    check_graph_name,
    write_store,
)
from edgewarden.sources.versions import publish


class Property(NamedTuple):
    """A property derived from a source row, omitted when ``value`` is null."""

    name: str
    value: Sql
    visibility: Sql = "''"
    value_type: str = "string"


class VertexTable(NamedTuple):
    """A vertex source that maps each of ``rows`` to a vertex with the row key ``key``."""

    rows: DataFrame
    key: Sql
    properties: Sequence[Property] = ()
    visibility: Sql = "''"


class EdgeTable(NamedTuple):
    """An edge source that groups ``rows`` into one edge per source and target row key.

    Properties and visibility are aggregate expressions over each group. The edge's row key is
    ``<source><joint><target>``, so tables whose edges may share both endpoints need different
    ``joint`` separators.
    """

    rows: DataFrame
    label: str
    source: Sql
    target: Sql
    properties: Sequence[Property] = ()
    visibility: Sql = "''"
    joint: str = ">"


def _attribute_exprs(table: VertexTable | EdgeTable) -> list[Sql]:
    entries = (
        make_entry(
            quote(p.name), "''", quote(p.value_type), f"string({p.value})", p.visibility
        )
        for p in table.properties
    )
    entry_array = f"CAST(array({', '.join(entries)}) AS ARRAY<{ENTRY_TYPE}>)"
    return [
        f"string({table.visibility}) AS visibility",
        f"filter({entry_array}, made -> made.value_text IS NOT NULL) AS properties",
    ]


def _vertices(tables: Sequence[VertexTable]) -> tuple[DataFrame, DataFrame]:
    """Return vertices deduplicated by row key, and ``(row_key, id)`` derived only from the keys."""
    dfs = (
        t.rows.selectExpr(f"string({t.key}) AS row_key", *_attribute_exprs(t))
        for t in tables
    )
    keyed = reduce(DataFrame.union, dfs).filter("row_key IS NOT NULL")
    vertices = materialize(
        least_per_key(keyed, ["row_key"], "struct(visibility, properties)")
    )
    unassigned = vertices.selectExpr("row_key", "bigint(NULL) AS long_id")
    empty_edges = unassigned.selectExpr(
        "long_id AS out_long_id", "long_id AS in_long_id"
    ).limit(0)
    return vertices, assign_unique_ids(Store(unassigned, empty_edges)).select(
        "row_key", "id"
    )


def _ends(table: EdgeTable) -> tuple[Column, Column]:
    return F.expr(f"string({table.source}) AS out_key"), F.expr(
        f"string({table.target}) AS in_key"
    )


def _find_id_overrides(ids: DataFrame, tables: Sequence[EdgeTable]) -> Checkpoint:
    """Checkpoint ``(row_key, id)`` for rehashed vertices and, with a null id, unknown endpoints.

    Every other key uses its first-attempt hash as its id. ``in_<n>`` flags the endpoints of the
    table at index ``n``, and the metric ``unknown_<n>`` counts those that are null or unknown.
    """
    key_refs = ids.selectExpr("row_key", "id", "int(NULL) AS place")
    for index, table in enumerate(tables):
        endpoints = table.rows.select(*_ends(table))
        key_refs = key_refs.union(
            endpoints.selectExpr("explode(array(out_key, in_key))", "NULL", f"{index}")
        )
    table_indices = range(len(tables))
    table_flags = (F.expr(f"bool_or(place = {n}) AS in_{n}") for n in table_indices)
    keys = key_refs.groupBy("row_key").agg(F.expr("max(id) AS id"), *table_flags)
    metrics = {
        f"unknown_{n}": f"count_if(in_{n} AND id IS NULL)" for n in table_indices
    }
    return Checkpoint(keys.filter(f"NOT id <=> {drawn_id('row_key')}"), **metrics)


def _with_long_ids(vertices: DataFrame, overrides: DataFrame) -> DataFrame:
    rehashed = with_known_size(
        overrides.filter("id IS NOT NULL").select("row_key", "id")
    )
    long_id = f"coalesce(id, {drawn_id('row_key')}) AS long_id"
    return vertices.join(rehashed, "row_key", "left").selectExpr(
        *vertices.columns, long_id
    )


def _with_endpoint_ids(pairs: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``src_long_id`` and ``dst_long_id`` to ``pairs``, using null for unknown endpoints.

    Only keys in ``overrides`` need a lookup, so ``pairs`` is shuffled only when the overrides are
    too large to broadcast.
    """
    flagged = overrides.selectExpr("*", "true AS is_odd")
    joined = join_endpoints(
        pairs, flagged, "left", key="row_key", ends=("out_key", "in_key")
    )
    id_exprs = (
        f"if({side}_is_odd OR {key} IS NULL, {side}_id, {drawn_id(key)}) AS {side}_long_id"
        for side, key in (("src", "out_key"), ("dst", "in_key"))
    )
    resolved = joined.selectExpr(*pairs.columns, *id_exprs)
    return resolved if fits_broadcast(overrides) else materialize(resolved)


def _edges(
    table: EdgeTable, table_index: int, id_overrides: Checkpoint
) -> tuple[DataFrame, DataFrame]:
    """Return the table's edges between known vertices, and the source rows to quarantine."""
    overrides = with_known_size(
        id_overrides.rows.filter(f"in_{table_index}").select("row_key", "id")
    )
    endpoints = _ends(table)
    pairs = table.rows.groupBy(*endpoints).agg(*map(F.expr, _attribute_exprs(table)))
    is_valid = "src_long_id IS NOT NULL AND dst_long_id IS NOT NULL"
    if fits_broadcast(overrides):
        # Find invalid pairs in a separate endpoint scan to avoid materializing the aggregation.
        pairs = _with_endpoint_ids(pairs, overrides)
        invalid = (
            _with_endpoint_ids(table.rows.select(*endpoints), overrides)
            .filter(f"NOT ({is_valid})")
            .distinct()
        )
    else:
        pairs = _with_endpoint_ids(materialize(pairs), overrides)
        invalid = pairs.filter(f"NOT ({is_valid})")
    if not id_overrides.metrics[f"unknown_{table_index}"]:
        invalid = invalid.limit(0)
    edges = pairs.filter(is_valid).selectExpr(
        "*",
        f"concat(out_key, {quote(table.joint)}, in_key) AS row_key",
        f"{quote(table.label)} AS label",
        "src_long_id AS out_long_id",
        "dst_long_id AS in_long_id",
    )
    # Use a struct as the join key so that null endpoints compare equal.
    invalid = invalid.selectExpr("struct(out_key, in_key) AS ends")
    source_rows = table.rows.select(
        F.struct(*endpoints).alias("ends"), F.struct("*").alias("row")
    )
    quarantined = salted_join(
        source_rows, materialize(invalid), "ends", spread=None
    ).selectExpr(
        f"{quote(table.label)} AS label",
        "if(ends.out_key IS NULL OR ends.in_key IS NULL, 'null_end', 'unknown_end') AS reason",
        "to_json(row) AS source_row",
    )
    return edges, quarantined


@frees_scratch
def import_tables(
    vertices: Sequence[VertexTable],
    edges: Sequence[EdgeTable],
    location: str,
    name: str,
) -> Store:
    """Publish tables as the next version of the graph ``name`` and return the published store.

    Vertex rows with a null key are dropped, and the rest are deduplicated by key, keeping the
    smallest ``(visibility, properties)``. Edges with a null or unknown endpoint are excluded, and
    their source rows are published to ``<location>/<name>.quarantine`` as
    ``(label, reason, source_row)``. Long ids are row key hashes with collisions resolved, so
    reimporting the same tables produces the same ids.

    Edge tables are scanned more than once. Write them to storage first if they are expensive to
    compute or may change during the import.
    """
    check_graph_name(name)
    if not vertices or not edges:
        raise ValueError(
            "an import needs at least one table of vertices and one of edges"
        )
    unique_vertices, ids = _vertices(vertices)
    id_overrides = _find_id_overrides(ids, edges)
    vertices_with_ids = _with_long_ids(unique_vertices, id_overrides.rows)
    valid_edges, quarantined = zip(
        *(_edges(table, index, id_overrides) for index, table in enumerate(edges))
    )
    timestamped = Store(
        vertices_with_ids, reduce(DataFrame.unionByName, valid_edges)
    ).transform(lambda elements: elements.withColumn("written_at", F.localtimestamp()))
    store = Store(
        timestamped.vertices.select(*VERTEX_COLUMNS),
        timestamped.edges.select(*EDGE_COLUMNS),
    )
    publish(
        reduce(DataFrame.union, quarantined), join_path(location, f"{name}.quarantine")
    )
    return write_store(store, location, name)
