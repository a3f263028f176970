"""Streaming jobs over individual change events: ingestion, traffic, enrichment and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgewarden.functions.properties import (
    property_value,
    visible_entries,
    resolve_properties,
)
from edgewarden.functions.sql import Sql
from edgewarden.functions.visibility import Reader
from edgewarden.operators.changes import CHANGE_STATUS_EXPR, IS_VALID_CHANGE
from edgewarden.plans.checkpoints import Checkpoint
from edgewarden.plans.joins import join_endpoints
from edgewarden.search.postings import explode_term_occurrences
from edgewarden.search.queries import match_all_terms
from edgewarden.sources.files import join_path
from edgewarden.sources.store import ELEMENT_KEY, Store
from edgewarden.sources.tables import SCHEMAS
from edgewarden.sources.versions import AppendTable, KeyedTable
from edgewarden.streaming.duplicates import deduplicate_stream
from edgewarden.streaming.runner import start_foreach_batch_query


def _is_late_expr(hours: int) -> Sql:
    return f"logged_at > changed_at + INTERVAL {int(hours)} HOURS"


class ChangeIngestion:
    """Deduplicates the change log and routes each change to ``accepted`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str, late_hours: int = 1):
        schema = f"{SCHEMAS['store_changes']}, status STRING, is_late BOOLEAN"
        self.accepted = AppendTable(spark, join_path(location, "accepted"), schema)
        self.quarantine = AppendTable(spark, join_path(location, "quarantine"), schema)
        self._checkpoint = join_path(location, "checkpoints", "intake")
        self._is_late = _is_late_expr(late_hours)

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting the ``changes`` stream."""
        classified = deduplicate_stream(changes, "change_id").selectExpr(
            "*", f"{CHANGE_STATUS_EXPR} AS status", f"{self._is_late} AS is_late"
        )

        def write_accepted(batch: DataFrame, transaction: str) -> None:
            self.accepted.append(batch.filter("status = 'accepted'"), transaction)

        def write_quarantined(batch: DataFrame, transaction: str) -> None:
            self.quarantine.append(batch.filter("status != 'accepted'"), transaction)

        writers = {self.accepted: write_accepted, self.quarantine: write_quarantined}
        return start_foreach_batch_query(
            classified, writers, self._checkpoint, interval
        )


class HourlyTraffic:
    """Counts puts, deletes, distinct elements and late changes per kind and event-time hour."""

    def __init__(self, spark: SparkSession, location: str, late_hours: int = 24):
        schema = (
            "window_start TIMESTAMP_NTZ, kind STRING, "
            "n_puts BIGINT, n_deletes BIGINT, n_elements BIGINT, n_late BIGINT"
        )
        key = ["window_start", "kind"]
        self.counts = KeyedTable(spark, join_path(location, "counts"), schema, key)
        self._checkpoint = join_path(location, "checkpoints", "counts")
        self._is_late = _is_late_expr(late_hours)

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume aggregating the ``changes`` stream into ``counts``."""
        events = changes.filter(IS_VALID_CHANGE).select(
            "change_id",
            *ELEMENT_KEY,
            F.window("changed_at", "1 hour").start.alias("window_start"),
            F.expr(f"if({self._is_late}, 'late', op) AS tally"),
        )
        # Streaming does not support distinct counts, so emit an extra event for each element's
        # first change in the hour. State stays at one small row per key regardless of volume.
        first_seen = deduplicate_stream(
            events.filter("tally != 'late'"), "window_start", *ELEMENT_KEY
        )
        metrics = dict(
            n_puts="put", n_deletes="delete", n_elements="element", n_late="late"
        )
        hourly = (
            deduplicate_stream(events, "change_id")
            .union(first_seen.withColumn("tally", F.lit("element")))
            .groupBy("window_start", "kind")
            .agg(
                *(
                    F.expr(f"count_if(tally = '{t}') AS {name}")
                    for name, t in metrics.items()
                )
            )
        )

        def upsert_counts(batch: DataFrame, transaction: str) -> None:
            self.counts.merge(batch, transaction=transaction)

        return start_foreach_batch_query(
            hourly, {self.counts: upsert_counts}, self._checkpoint, interval
        )


class EdgeEnrichment:
    """Appends each visible edge put to ``triplets``, with the type and name of both endpoints.

    Endpoint attributes are a snapshot of the store taken when the stream first starts. They are
    kept in a narrow lookup table, so batches do not have to read or check properties.
    """

    def __init__(
        self, spark: SparkSession, location: str, store: Store, reader: Reader
    ):
        triplet_schema = (
            "change_id BIGINT, row_key STRING, label STRING, src_type STRING, src_name STRING, "
            "dst_type STRING, dst_name STRING, both_found BOOLEAN"
        )
        endpoint_schema = "row_key STRING, type STRING, name STRING"
        self.triplets = AppendTable(
            spark, join_path(location, "triplets"), triplet_schema
        )
        self._ends = KeyedTable(
            spark,
            join_path(location, "end_names"),
            endpoint_schema,
            ["row_key"],
            for_lookups=True,
        )
        self._checkpoint = join_path(location, "checkpoints", "triplets")
        self._store = store
        self._reader = reader

    def _describe_ends(self) -> DataFrame:
        names = ("type", "name")
        properties_expr = resolve_properties(visible_entries(self._reader, names=names))
        visible = self._store.visible_to(self._reader).vertices
        resolved = visible.selectExpr("row_key", f"{properties_expr} AS properties")
        return resolved.selectExpr(
            "row_key", *(f"{property_value(n)} AS {n}" for n in names)
        )

    def _enrich(self, edges: DataFrame, transaction: str) -> None:
        keys = edges.selectExpr("explode(array(out_key, in_key)) AS row_key").distinct()
        with Checkpoint(
            self._ends.lookup(keys).selectExpr("*", "true AS found")
        ) as endpoints:
            enriched = join_endpoints(
                edges, endpoints.rows, "left", key="row_key", ends=("out_key", "in_key")
            )
            both_found = "(src_found AND dst_found) IS TRUE AS both_found"
            self.triplets.append(enriched.selectExpr("*", both_found), transaction)

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume enriching the edges in the ``changes`` stream."""
        if not self._ends.exists():
            self._ends.replace(self._describe_ends())
        puts = changes.filter(
            f"kind = 'edge' AND op = 'put' AND {IS_VALID_CHANGE} AND {self._reader.sees()}"
        ).selectExpr("change_id", "row_key", "label", "out_key", "in_key")
        writers = {self.triplets: self._enrich}
        return start_foreach_batch_query(
            deduplicate_stream(puts, "change_id"), writers, self._checkpoint, interval
        )


class SearchAlerts:
    """Appends to ``alerts`` each put that matches a saved search and is visible to its owner."""

    def __init__(self, spark: SparkSession, location: str, searches: DataFrame):
        schema = (
            "search_id BIGINT, change_id BIGINT, kind STRING, row_key STRING, "
            "changed_at TIMESTAMP_NTZ"
        )
        self.alerts = AppendTable(spark, join_path(location, "alerts"), schema)
        self._checkpoint = join_path(location, "checkpoints", "alerts")
        self._searches = searches

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume matching the ``changes`` stream against the saved searches."""
        key = ["change_id", *ELEMENT_KEY, "changed_at"]
        puts = changes.filter(f"op = 'put' AND {IS_VALID_CHANGE}")
        puts = deduplicate_stream(
            puts.selectExpr(*key, "visibility", "properties"), "change_id"
        )

        def write_alerts(batch: DataFrame, transaction: str) -> None:
            matches = match_all_terms(
                explode_term_occurrences(batch, key), self._searches, key
            )
            self.alerts.append(matches, transaction)

        return start_foreach_batch_query(
            puts, {self.alerts: write_alerts}, self._checkpoint, interval
        )
