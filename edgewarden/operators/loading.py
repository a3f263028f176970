"""Load the graph visible to a reader from a store, and convert graphs back to stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import (
    EMPTY_ENTRIES,
    with_visibility,
    visible_entries,
    resolve_properties,
)
from edgewarden.functions.sql import Sql, quote
from edgewarden.functions.values import as_long_id
from edgewarden.functions.visibility import Reader
from edgewarden.graph import PropertyGraph, edge_endpoints, find_dangling_endpoints
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import salted_join
from edgewarden.plans.ranking import least_per_key
from edgewarden.plans.sizes import with_known_size
from edgewarden.sources.store import Store, union_elements

Names = Sequence[str] | None

_HAS_ID = "long_id IS NOT NULL"
_HAS_ENDPOINT_IDS = "out_long_id IS NOT NULL AND in_long_id IS NOT NULL"


class InvalidKeys(ValueError):
    """Raised when a strict load finds row keys that are not 64-bit integers."""


def _loaded_attribute_exprs(reader: Reader, names: Names) -> list[Sql]:
    properties = resolve_properties(visible_entries(reader, names=names))
    return [
        "coalesce(visibility, '') AS visibility",
        f"{properties} AS properties",
        "written_at",
    ]


def scan_vertices(store: Store, reader: Reader, properties: Names = None) -> DataFrame:
    """Return all visible vertices that have a long id, without deduplicating."""
    visible = store.vertices.filter(f"{_HAS_ID} AND {reader.sees()}")
    return visible.selectExpr(
        "long_id AS id", "row_key", *_loaded_attribute_exprs(reader, properties)
    )


def _find_duplicate_and_missing_ids(
    vertices: DataFrame, edges: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, kept_key)`` for duplicate ids and, with a null key, ids only in ``edges``.

    The result is materialized once from the key columns alone to avoid shuffling properties.
    """
    ids = vertices.groupBy("id").agg(
        F.expr("min(row_key) AS kept_key"), F.expr("count(*) AS n")
    )
    if edges is not None:
        ids = ids.join(edge_endpoints(edges), "id", "full")
    return materialize(ids.filter("NOT n <=> 1").drop("n"))


def _deduplicate_vertices(vertices: DataFrame, id_anomalies: DataFrame) -> DataFrame:
    is_duplicate = F.expr("id = shared_id AND row_key != kept_key")
    return vertices.join(
        id_anomalies.withColumnRenamed("id", "shared_id"), is_duplicate, "left_anti"
    )


def load_vertices(store: Store, reader: Reader, properties: Names = None) -> DataFrame:
    """Load visible vertices, deduplicating by long id and keeping the smallest row key."""
    scanned = scan_vertices(store, reader, properties)
    return _deduplicate_vertices(scanned, _find_duplicate_and_missing_ids(scanned))


def load_edges(
    store: Store, reader: Reader, properties: Names = (), label: str | None = None
) -> DataFrame:
    """Load visible edges that have both long ids, regardless of endpoint visibility.

    Only the named ``properties`` are loaded; pass ``None`` to load all of them.
    """
    predicate = (
        _HAS_ENDPOINT_IDS
        if label is None
        else f"label = {quote(label)} AND {_HAS_ENDPOINT_IDS}"
    )
    return store.edges.filter(f"{predicate} AND {reader.sees()}").selectExpr(
        "out_long_id AS src",
        "in_long_id AS dst",
        "row_key",
        "label",
        "out_key",
        "in_key",
        *_loaded_attribute_exprs(reader, properties),
    )


def load_graph(
    store: Store, reader: Reader, properties: Names = None, dangling: str = "phantom"
) -> PropertyGraph:
    """Load the graph visible to ``reader``, with each element's resolved properties in a map.

    Pass only the ``properties`` a job needs to avoid shuffling the rest, especially long text.
    ``dangling`` controls edges with a hidden or missing endpoint: ``'phantom'`` adds a placeholder
    vertex without attributes, ``'drop'`` removes the edge, and ``'keep'`` leaves it dangling,
    which saves a pass over the edges.
    """
    if dangling not in ("phantom", "drop", "keep"):
        raise ValueError(f"dangling is 'phantom', 'drop' or 'keep', not {dangling!r}")
    scanned = scan_vertices(store, reader, properties)
    edges = load_edges(store, reader, properties)
    id_anomalies = _find_duplicate_and_missing_ids(
        scanned, edges if dangling == "phantom" else None
    )
    vertices = _deduplicate_vertices(scanned, id_anomalies)
    if dangling == "phantom":
        phantoms = id_anomalies.filter("kept_key IS NULL").select("id")
        vertices = vertices.unionByName(phantoms, allowMissingColumns=True)
    graph = PropertyGraph(vertices, edges)
    return graph.subgraph("true") if dangling == "drop" else graph


def with_ids_from_keys(store: Store) -> Store:
    """Return the store with long ids parsed from numeric row keys; invalid keys yield null."""
    endpoint_ids = {
        "out_long_id": as_long_id("out_key"),
        "in_long_id": as_long_id("in_key"),
    }
    return Store(
        store.vertices.withColumn("long_id", F.expr(as_long_id("row_key"))),
        store.edges.withColumns(
            {name: F.expr(value) for name, value in endpoint_ids.items()}
        ),
    )


def with_ids_from_properties(
    store: Store, reader: Reader, vertex_id: str, out_id: str, in_id: str
) -> Store:
    """Return the store with long ids parsed from the named properties.

    ``vertex_id`` names a vertex property; ``out_id`` and ``in_id`` name edge properties. The
    highest-precedence entry visible to ``reader`` is used. If it is missing or not a 64-bit
    integer, the id is null and the element is skipped on load.
    """

    def parse_id(name: str) -> Column:
        resolved_entry = f"try_element_at({visible_entries(reader, names=[name])}, -1)"
        return F.expr(as_long_id(f"{resolved_entry}.value_text"))

    return Store(
        store.vertices.withColumn("long_id", parse_id(vertex_id)),
        store.edges.withColumns(
            {"out_long_id": parse_id(out_id), "in_long_id": parse_id(in_id)}
        ),
    )


def find_unloadable_elements(store: Store, reader: Reader) -> DataFrame:
    """Return the stored rows of visible elements that a load skips due to a missing long id."""
    unloadable = Store(
        store.vertices.filter(f"NOT ({_HAS_ID})"),
        store.edges.filter(f"NOT ({_HAS_ENDPOINT_IDS})"),
    )
    return unloadable.visible_to(reader).elements()


def require_loadable(store: Store, reader: Reader) -> None:
    """Raise ``InvalidKeys`` if any visible element is missing a long id."""
    examples = (
        find_unloadable_elements(store, reader).selectExpr("kind", "row_key").take(3)
    )
    if examples:
        details = ", ".join(f"{kind} {row_key!r}" for kind, row_key in examples)
        raise InvalidKeys(f"elements without a valid numeric key, such as {details}")


def classify_load_outcomes(store: Store, reader: Reader) -> DataFrame:
    """Classify each visible row as ``loaded``, ``duplicate`` or ``rejected``.

    Each placeholder vertex the load would create adds a row with the status ``phantom``.
    """
    visible = store.visible_to(reader)
    vertices = visible.vertices.selectExpr("row_key", "long_id AS id")
    retained = (
        vertices.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.expr("min(row_key) AS row_key"))
    )
    status = "CASE WHEN id IS NULL THEN 'rejected' WHEN kept THEN 'loaded' ELSE 'duplicate' END"
    flagged = vertices.join(
        retained.selectExpr("row_key", "true AS kept"), "row_key", "left"
    )
    edges = visible.edges.selectExpr(
        "row_key",
        f"if({_HAS_ENDPOINT_IDS}, out_long_id, NULL) AS src",
        f"if({_HAS_ENDPOINT_IDS}, in_long_id, NULL) AS dst",
        f"if({_HAS_ENDPOINT_IDS}, 'loaded', 'rejected') AS status",
    )
    phantoms = find_dangling_endpoints(edges.filter("status = 'loaded'"), retained)
    all_vertices = flagged.selectExpr("row_key", "id", f"{status} AS status").union(
        phantoms.selectExpr("NULL", "id", "'phantom'")
    )
    return union_elements(all_vertices, edges).selectExpr(
        "kind", "row_key", "id", "src", "dst", "status"
    )


def explain_phantoms(store: Store, reader: Reader) -> DataFrame:
    """Return ``(id, n_edges, reason)`` for each endpoint with no vertex visible to ``reader``.

    The reason is ``hidden`` if a vertex with that id exists, ``id_mismatch`` if the endpoint's row
    key refers to a vertex with a different id, and ``absent`` otherwise.
    """
    endpoints = load_edges(store, reader).selectExpr(
        "stack(2, src, out_key, 1, dst, in_key, int(src != dst)) AS (id, row_key, touches)"
    )
    stored_ids = (
        store.vertices.filter(_HAS_ID)
        .groupBy(F.expr("long_id AS id"))
        .agg(F.expr(f"bool_or({reader.sees()}) AS is_visible"))
    )
    edge_counts = endpoints.groupBy("id", "row_key").agg(
        F.expr("sum(touches) AS touches")
    )
    missing = salted_join(
        edge_counts, stored_ids, "id", "left", spread="row_key"
    ).filter("is_visible IS NOT TRUE")
    stored_keys = store.vertices.selectExpr("row_key", "true AS key_exists")
    reason = (
        "CASE WHEN count(is_visible) > 0 THEN 'hidden' "
        "WHEN count(key_exists) > 0 THEN 'id_mismatch' ELSE 'absent' END"
    )
    return (
        salted_join(
            missing, stored_keys, "row_key", "left", spread="id", profile=edge_counts
        )
        .groupBy("id")
        .agg(F.expr("sum(touches) AS n_edges"), F.expr(f"{reason} AS reason"))
    )


def find_discarded_duplicates(store: Store, reader: Reader) -> DataFrame:
    """Return vertices dropped by deduplication, with counts of lost and conflicting properties."""
    scanned = scan_vertices(store, reader)
    duplicate_ids = with_known_size(
        scanned.groupBy("id").count().filter("count > 1").selectExpr("id")
    )
    values = (
        "transform(map_values(properties), e -> struct(e.name, e.value_text)) AS held"
    )
    duplicates = salted_join(scanned, duplicate_ids, "id", spread="row_key")
    duplicates = with_known_size(duplicates.selectExpr("id", "row_key", values))
    retained = least_per_key(duplicates, ["id"], "row_key").selectExpr(
        "id", "row_key AS kept_key", "held AS kept"
    )
    n_lost = "size(array_except(held.name, kept.name))"
    return (
        salted_join(duplicates, retained, "id", spread="row_key")
        .filter("row_key != kept_key")
        .selectExpr(
            "row_key",
            "id",
            "kept_key",
            f"{n_lost} AS n_lost",
            f"size(array_except(held, kept)) - {n_lost} AS n_conflicts",
        )
    )


def to_store(graph: PropertyGraph, notes: Sequence[str] = ()) -> Store:
    """Convert a loaded graph to a store, preserving each property's visibility.

    Phantom vertices are omitted and recreated on the next load. ``notes`` lists additional
    attributes to keep as columns.
    """
    common_exprs = (
        "visibility",
        "map_values(properties) AS properties",
        "written_at",
        *notes,
    )
    return Store(
        graph.vertices.filter("row_key IS NOT NULL").selectExpr(
            "row_key", "id AS long_id", *common_exprs
        ),
        graph.edges.selectExpr(
            "row_key",
            "label",
            "out_key",
            "in_key",
            "src AS out_long_id",
            "dst AS in_long_id",
            *common_exprs,
        ),
    )


def to_redacted_store(graph: PropertyGraph) -> Store:
    """Export for sharing: key vertices by id, drop their properties, make edge properties public."""
    store = to_store(graph)
    redactions = {
        "row_key": F.expr("CAST(long_id AS STRING)"),
        "properties": F.expr(EMPTY_ENTRIES),
    }
    public_entries = f"transform(properties, e -> {with_visibility('e', quote(''))})"
    return Store(
        store.vertices.withColumns(redactions),
        store.edges.withColumn("properties", F.expr(public_entries)),
    )
