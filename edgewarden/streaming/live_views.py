"""Incrementally maintained views of the graph. Each batch writes only the rows it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgewarden.algorithms.components import linked_components, assign_group_ids
from edgewarden.functions.visibility import Reader
from edgewarden.graph import edge_endpoints
from edgewarden.operators.changes import get_latest_changes
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch, materialize
from edgewarden.plans.iteration import run_until_converged
from edgewarden.plans.joins import join_endpoints, salted_join
from edgewarden.search.documents import build_change_documents, rebuild_index
from edgewarden.search.index import SearchIndex
from edgewarden.sources.files import join_path
from edgewarden.sources.store import ELEMENT_KEY, Store
from edgewarden.sources.versions import KeyedTable
from edgewarden.streaming.runner import start_foreach_batch_query


class LiveIndex:
    """The document ``index`` of a store, seeded once and then updated from its change log.

    A narrow second table holds the time and id of each element's latest change, including deletes,
    so a late-arriving put never overwrites a newer delete. The stream itself is stateless.
    """

    def __init__(
        self, spark: SparkSession, location: str, store: Store, reader: Reader
    ):
        clock_schema = (
            "kind STRING, row_key STRING, changed_at TIMESTAMP_NTZ, change_id BIGINT"
        )
        self.index = SearchIndex(spark, join_path(location, "index"))
        self._clocks = KeyedTable(
            spark,
            join_path(location, "index_clocks"),
            clock_schema,
            ELEMENT_KEY,
            for_lookups=True,
        )
        self._checkpoint = join_path(location, "checkpoints", "index_changes")
        self._store = store
        self._reader = reader

    def _news(self, changes: DataFrame) -> DataFrame:
        """Return each element's latest change in the batch, if newer than the last one applied."""
        clock = "struct(changed_at, change_id)"
        applied = self._clocks.lookup(changes.select(*ELEMENT_KEY).distinct())
        return (
            get_latest_changes(changes)
            .join(
                applied.selectExpr(*ELEMENT_KEY, f"{clock} AS applied"),
                ELEMENT_KEY,
                "left",
            )
            .filter(f"applied IS NULL OR {clock} > applied")
        )

    def _apply(self, changes: DataFrame, transaction: str) -> None:
        documents = build_change_documents(self._news(changes), self._reader)
        self.index.merge(documents, "removed", transaction)

    def _advance(self, changes: DataFrame, transaction: str) -> None:
        self._clocks.merge(
            self._news(changes.drop("properties")), transaction=transaction
        )

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume updating the index from the ``changes`` stream."""
        if not self.index.exists():
            rebuild_index(self.index, self._store, self._reader)
        # Commit clocks last, so a failure between commits cannot mark unapplied changes as applied.
        writers = {self.index: self._apply, self._clocks: self._advance}
        return start_foreach_batch_query(
            changes, writers, self._checkpoint, interval, buffered=False
        )


def _compute_degree_deltas(edges: DataFrame, sign: int) -> DataFrame:
    return edges.selectExpr(
        f"stack(2, out_key, {sign}L, 0L, in_key, 0L, {sign}L) "
        "AS (vertex_key, out_degree, in_degree)"
    )


def _sum_degrees(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("vertex_key").agg(
        F.expr("sum(out_degree) AS out_degree"), F.expr("sum(in_degree) AS in_degree")
    )


class LiveDegrees:
    """Maintains the ``degrees`` of each vertex key over the edges visible to a reader.

    A second table holds the current endpoints of those edges, so that the degrees of an edge's
    previous endpoints can be decremented when it is moved, hidden or deleted.
    """

    def __init__(
        self, spark: SparkSession, location: str, store: Store, reader: Reader
    ):
        degree_schema = "vertex_key STRING, out_degree BIGINT, in_degree BIGINT"
        endpoint_schema = "row_key STRING, out_key STRING, in_key STRING"
        self.degrees = KeyedTable(
            spark,
            join_path(location, "degrees"),
            degree_schema,
            ["vertex_key"],
            for_lookups=True,
        )
        self._ends = KeyedTable(
            spark,
            join_path(location, "edge_ends"),
            endpoint_schema,
            ["row_key"],
            for_lookups=True,
        )
        self._checkpoint = join_path(location, "checkpoints", "degrees")
        self._store = store
        self._reader = reader

    def _shift_degrees(self, edges: DataFrame, transaction: str) -> None:
        increments = _compute_degree_deltas(edges.filter("counts"), 1)
        decrements = _compute_degree_deltas(self._ends.lookup(edges), -1)
        with Checkpoint(_sum_degrees(increments.union(decrements))) as deltas:
            updated = _sum_degrees(
                deltas.rows.unionByName(self.degrees.lookup(deltas.rows))
            )
            self.degrees.merge(updated, "out_degree + in_degree = 0", transaction)

    def _move_ends(self, edges: DataFrame, transaction: str) -> None:
        self._ends.merge(edges, "NOT counts", transaction)

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume updating the degrees from the ``changes`` stream."""
        if not self.degrees.exists():
            self._ends.replace(self._store.visible_to(self._reader).edges)
            self.degrees.replace(
                _sum_degrees(_compute_degree_deltas(self._ends.read(), 1))
            )
        edges = get_latest_changes(
            changes.filter("kind = 'edge'").drop("properties")
        ).selectExpr(
            "row_key",
            "out_key",
            "in_key",
            f"op = 'put' AND {self._reader.sees()} AS counts",
        )
        # Commit degrees first, so a replay after a failure never decrements the new endpoints.
        writers = {self.degrees: self._shift_degrees, self._ends: self._move_ends}
        return start_foreach_batch_query(edges, writers, self._checkpoint, interval)


class LiveComponents:
    """Maintains the connected components of all links seen so far.

    They are stored as a union-find forest of ``(id, parent, size)`` with one tree per component.
    Union by size attaches the roots of smaller trees to that of the largest, so a batch writes one
    row per merge instead of relabelling members, and tree depth stays logarithmic.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = "id BIGINT, parent BIGINT, size BIGINT"
        folder = join_path(location, "components")
        self.forest = KeyedTable(spark, folder, schema, ["id"], for_lookups=True)
        self._checkpoint = join_path(location, "checkpoints", "components")

    def _roots(self, ids: DataFrame) -> DataFrame:
        """Return ``(id, root, size)``. An id not in the forest is its own root, with size 0."""

        def follow_parents(state: DataFrame) -> DataFrame:
            unresolved = (
                state.filter("size IS NULL").selectExpr("root AS id").distinct()
            )
            parents = self.forest.lookup(unresolved).toDF("root", "parent", "stored")
            root_size = (
                "CASE WHEN parent IS NULL THEN 0 WHEN parent = root THEN stored END"
            )
            return salted_join(state, parents, "root", "left", spread="id").selectExpr(
                "id",
                f"coalesce(size, {root_size}) AS size",
                "coalesce(parent, root) AS root",
            )

        initial = ids.selectExpr("id", "bigint(NULL) AS size", "id AS root")
        return run_until_converged(
            initial, follow_parents, "size IS NULL", steps_per_checkpoint=1
        )

    def _absorb(self, links: DataFrame, transaction: str) -> None:
        endpoints = self._roots(materialize(edge_endpoints(links)))
        root_links = join_endpoints(links, endpoints).selectExpr(
            "src_root AS src", "dst_root AS dst"
        )
        roots = materialize(
            endpoints.selectExpr("root AS id", "size")
            .distinct()
            .join(linked_components(root_links), "id", "left")
            .selectExpr("id", "size", "coalesce(component, id) AS component")
        )
        new_roots = roots.groupBy("component").agg(
            F.expr("max(struct(size, id)).id AS parent"),
            F.expr("sum(greatest(size, 1)) AS total"),
        )
        updates = salted_join(roots, new_roots, "component", spread="id").filter(
            "total != size"
        )
        self.forest.merge(
            updates.selectExpr("id", "parent", "total AS size"), "false", transaction
        )

    def start(self, links: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume updating the components from the ``links`` stream."""
        writers = {self.forest: self._absorb}
        return start_foreach_batch_query(
            links.selectExpr("src", "dst"), writers, self._checkpoint, interval
        )

    @frees_scratch
    def with_sizes(self) -> DataFrame:
        """Return ``(id, component, component_size)`` as of the last batch, labelled by min id."""
        return assign_group_ids(
            self._roots(self.forest.read()).selectExpr("id", "root AS label")
        )
