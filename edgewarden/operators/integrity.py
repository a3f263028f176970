"""Detect and repair integrity violations that would make a load drop or mislink elements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import entry_labels
from edgewarden.functions.sql import Sql
from edgewarden.functions.visibility import is_well_formed
from edgewarden.plans.checkpoints import Checkpoint, materialize
from edgewarden.plans.iteration import NotConverged
from edgewarden.plans.joins import salted_join
from edgewarden.plans.sizes import with_known_size
from edgewarden.sources.store import Store, union_elements

MAX_ID_ATTEMPTS = 64


def _resolve_endpoints(store: Store) -> DataFrame:
    """Return each edge endpoint's ``copied_id`` with ``found`` and ``long_id`` from its vertex.

    Each edge is unpivoted into two rows, without its properties, so one join resolves both.
    """
    endpoints = store.edges.selectExpr(
        "row_key",
        "out_long_id",
        "in_long_id",
        "stack(2, true, out_key, out_long_id, false, in_key, in_long_id) "
        "AS (is_out, vertex_key, copied_id)",
    )
    vertices = store.vertices.selectExpr(
        "row_key AS vertex_key", "long_id", "true AS found"
    )
    return salted_join(endpoints, vertices, "vertex_key", "left", spread="row_key")


def _find_violations(rows: DataFrame, **checks: Sql) -> DataFrame:
    fault_exprs = ", ".join(
        f"if({check}, '{fault}', NULL)" for fault, check in checks.items()
    )
    faults = rows.selectExpr("row_key", f"explode(array({fault_exprs})) AS fault")
    return faults.filter("fault IS NOT NULL")


def find_faults(store: Store) -> DataFrame:
    """Return one ``(kind, row_key, fault)`` row per violation; valid elements are omitted."""
    label_checks = {
        "bad_visibility": f"NOT {is_well_formed()}",
        "bad_entry_visibility": f"exists({entry_labels()}, own -> NOT {is_well_formed('own')})",
    }
    ids = store.vertices.filter("long_id IS NOT NULL").selectExpr("row_key", "long_id")
    duplicate_ids = with_known_size(ids.groupBy("long_id").count().filter("count > 1"))
    id_faults = _find_violations(
        salted_join(ids, duplicate_ids, "long_id", spread="row_key"), shared_id="true"
    )
    endpoint_faults = _find_violations(
        _resolve_endpoints(store),
        dangling_end="found IS NULL",
        stale_id="copied_id != long_id",
    )
    vertex_faults = _find_violations(
        store.vertices, missing_id="long_id IS NULL", **label_checks
    )
    edge_faults = _find_violations(
        store.edges,
        missing_id="out_long_id IS NULL OR in_long_id IS NULL",
        **label_checks,
    )
    return union_elements(
        vertex_faults.union(id_faults), edge_faults.union(endpoint_faults.distinct())
    )


def find_edge_id_repairs(store: Store) -> DataFrame:
    """Return corrected ids for edges whose denormalized long ids do not match their vertices.

    ``n_filled`` counts endpoints with a null id and ``n_corrected`` those with a stale id. An
    endpoint is left unchanged if its vertex is missing or has no id.
    """
    return (
        _resolve_endpoints(store)
        .filter("long_id IS NOT NULL AND NOT long_id <=> copied_id")
        .groupBy("row_key")
        .agg(
            F.expr(
                "coalesce(max(if(is_out, long_id, NULL)), max(out_long_id)) AS out_long_id"
            ),
            F.expr(
                "coalesce(max(if(is_out, NULL, long_id)), max(in_long_id)) AS in_long_id"
            ),
            F.expr("int(count_if(copied_id IS NULL)) AS n_filled"),
            F.expr("int(count(copied_id)) AS n_corrected"),
        )
    )


def with_edge_ids(store: Store, repairs: DataFrame) -> Store:
    """Return the full store with the repairs from ``find_edge_id_repairs`` applied."""
    id_columns = ("out_long_id", "in_long_id")
    repaired_ids = repairs.selectExpr(
        "row_key", f"struct({', '.join(id_columns)}) AS mended"
    )
    edges = store.edges.join(repaired_ids, "row_key", "left").withColumns(
        {
            column: F.expr(f"coalesce(mended.{column}, {column})")
            for column in id_columns
        }
    )
    return Store(store.vertices, edges.drop("mended"))


def drawn_id(row_key: Sql, attempt: int = 0, id_bits: int = 63) -> Sql:
    """Return SQL for a vertex's candidate id in the given ``attempt`` of ``assign_unique_ids``."""
    return f"shiftrightunsigned(xxhash64({attempt}, {row_key}), {64 - id_bits})"


def assign_unique_ids(store: Store, id_bits: int = 63) -> DataFrame:
    """Assign a unique id to every vertex and return ``(row_key, kept_id, is_new, id)``.

    When vertices share a long id, the one with the smallest row key keeps it. The others, and
    vertices without an id, get a row key hash below ``2 ** id_bits``, rehashing on collision with
    a vertex or edge endpoint id. This needs no global sort and is independent of partitioning.
    """
    if not 1 <= id_bits <= 63:
        raise ValueError(f"ids have 1 to 63 bits, not {id_bits}")
    keys = store.vertices.select("row_key")
    with_ids = store.vertices.filter("long_id IS NOT NULL")
    if with_ids.isEmpty():
        vertices = keys.selectExpr("*", "bigint(NULL) AS kept_id")
    else:
        retained_ids = with_ids.groupBy(F.expr("long_id AS kept_id")).agg(
            F.expr("min(row_key) AS row_key")
        )
        vertices = materialize(keys.join(retained_ids, "row_key", "left"))
    assigned = vertices.filter("kept_id IS NOT NULL").selectExpr("*", "kept_id AS id")
    pending = vertices.filter("kept_id IS NULL")
    endpoint_ids = store.edges.selectExpr(
        "explode(array(out_long_id, in_long_id)) AS id"
    )
    # Window partitions stay small because each holds only row keys with colliding hashes.
    can_assign = "is_taken IS NULL AND row_key = min(row_key) OVER (PARTITION BY id)"

    for attempt in range(MAX_ID_ATTEMPTS):
        candidates = pending.selectExpr(
            "*", f"{drawn_id('row_key', attempt, id_bits)} AS id"
        )
        used_ids = assigned.selectExpr("id").union(endpoint_ids).distinct()
        flagged = candidates.join(
            used_ids.selectExpr("id", "true AS is_taken"), "id", "left"
        )
        assignments = flagged.selectExpr(
            *pending.columns, f"if({can_assign}, id, NULL) AS id"
        )
        checkpoint = Checkpoint(assignments, left="count_if(id IS NULL)")
        assigned = assigned.unionByName(checkpoint.rows.filter("id IS NOT NULL"))
        if not checkpoint.metrics["left"]:
            return assigned.selectExpr(
                "row_key", "kept_id", "kept_id IS NULL AS is_new", "id"
            )
        pending = checkpoint.rows.filter("id IS NULL").drop("id")
    raise NotConverged(f"too few free ids of {id_bits} bits")
