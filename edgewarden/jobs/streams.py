"""Streaming jobs that process all available log records and return the table they maintain.

Rerunning a job with the same ``output`` resumes where it stopped. With a trigger ``interval`` such
as ``'1 minute'``, the job runs indefinitely and processes new records as they arrive.
"""

from pyspark.sql import DataFrame, SparkSession

from edgewarden.jobs.inputs import (
    JOB_USER,
    MAIN_GRAPH,
    open_searches,
    open_store,
    output_location,
)
from edgewarden.search.documents import CONTENT, N_FIELDS
from edgewarden.sources.store import ELEMENT_KEY
from edgewarden.sources.tables import stream_table
from edgewarden.streaming.change_log import (
    ChangeIngestion,
    EdgeEnrichment,
    HourlyTraffic,
    SearchAlerts,
)
from edgewarden.streaming.live_views import LiveComponents, LiveDegrees, LiveIndex


def stream_change_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate the change log, quarantining invalid changes with a status."""
    ingestion = ChangeIngestion(spark, output_location(spark, output))
    ingestion.start(
        stream_table(spark, data_dir, "store_changes"), interval
    ).awaitTermination()
    ingested_changes = ingestion.accepted.read().union(ingestion.quarantine.read())
    return ingested_changes.selectExpr(
        "change_id", "kind", "op", "row_key", "status", "is_late"
    )


def stream_change_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count writes per hourly event-time window, and how many arrived over a day late."""
    traffic = HourlyTraffic(spark, output_location(spark, output))
    traffic.start(
        stream_table(spark, data_dir, "store_changes"), interval
    ).awaitTermination()
    return traffic.counts.read()


def stream_triplets(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich each streamed edge with the stored type and name of both endpoints."""
    store, reader = open_store(spark, data_dir, graph, user)
    enrichment = EdgeEnrichment(spark, output_location(spark, output), store, reader)
    enrichment.start(
        stream_table(spark, data_dir, "store_changes"), interval
    ).awaitTermination()
    return enrichment.triplets.read()


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert when a written element matches a saved search and is visible to its user."""
    search_alerts = SearchAlerts(
        spark, output_location(spark, output), open_searches(spark, data_dir)
    )
    search_alerts.start(
        stream_table(spark, data_dir, "store_changes"), interval
    ).awaitTermination()
    return search_alerts.alerts.read()


def stream_index_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the document index in sync with the store by applying changes as they arrive."""
    store, reader = open_store(spark, data_dir, graph, user)
    live_view = LiveIndex(spark, output_location(spark, output), store, reader)
    live_view.index.claim(graph, user)
    live_view.start(
        stream_table(spark, data_dir, "store_changes"), interval
    ).awaitTermination()
    return live_view.index.read().selectExpr(
        *ELEMENT_KEY, "visibility", "change_id", N_FIELDS, CONTENT
    )


def stream_live_degrees(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update vertex degrees as edges are added, moved, hidden and deleted."""
    store, reader = open_store(spark, data_dir, graph, user)
    live_view = LiveDegrees(spark, output_location(spark, output), store, reader)
    live_view.start(
        stream_table(spark, data_dir, "store_changes"), interval
    ).awaitTermination()
    return live_view.degrees.read()


def stream_components(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain connected components, merging them as new links arrive."""
    live_view = LiveComponents(spark, output_location(spark, output))
    live_view.start(
        stream_table(spark, data_dir, "member_links"), interval
    ).awaitTermination()
    return live_view.with_sizes()
