"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from edgewarden.jobs import all_jobs
from edgewarden.jobs.inputs import open_store
from edgewarden.jobs.sql import QUERIES
from edgewarden.operators.changes import IS_VALID_CHANGE
from edgewarden.plans import checkpoints
from edgewarden.sources import buckets, versions
from edgewarden.sources.tables import read_table, stream_table
from edgewarden.streaming import runner
from edgewarden.streaming.change_log import ChangeIngestion, HourlyTraffic
from edgewarden.streaming.live_views import LiveComponents, LiveIndex
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.odd_tables import (
    generate_edge_case_tables,
    write_parquet_file,
    write_parquet_tables,
)

STREAMING_JOBS = {
    name: job for name, job in all_jobs().items() if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_mid_batch_failure(spark, tmp_path, monkeypatch, name):
    tables = generate_edge_case_tables()
    output = str(tmp_path / "output")
    source_table = "member_links" if name == "stream_components" else "store_changes"
    rows = tables.pop(source_table)
    folder = write_parquet_tables(tmp_path, tables)
    monkeypatch.setattr(runner, "COMPACT_AFTER_BATCHES", 2)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2000)

    def write_batch(batch_id, batch):
        write_parquet_file(
            tmp_path / f"{source_table}.parquet" / f"{batch_id}.parquet",
            source_table,
            batch,
        )

    def run_and_compare():
        assert_same_rows(
            STREAMING_JOBS[name](spark, folder, output=output),
            query_duckdb(folder, QUERIES[name]),
        )

    def commit_then_fail(*args, create_marker=versions.create_marker):
        create_marker(*args)
        raise RuntimeError("power cut")

    write_batch(1, rows[: len(rows) // 8])
    run_and_compare()
    write_batch(2, rows[len(rows) // 10 :])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(versions, "create_marker", commit_then_fail)
        STREAMING_JOBS[name](spark, folder, output=output)
    run_and_compare()


def test_ingestion_deduplicates_before_shuffle(spark, tmp_path):
    rows = generate_edge_case_tables()["store_changes"]
    folder = write_parquet_tables(tmp_path, {"store_changes": rows + rows[:1] * 30_000})
    ingestion = ChangeIngestion(spark, str(tmp_path / "output"))
    query = ingestion.start(stream_table(spark, folder, "store_changes"))
    query.awaitTermination()
    dedup_state, _ = query.lastProgress.stateOperators
    assert dedup_state.numRowsTotal == len({row["change_id"] for row in rows})
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] < 10
    expected = (
        read_table(spark, folder, "store_changes").filter(IS_VALID_CHANGE).distinct()
    )
    assert_same_rows(ingestion.accepted.read().drop("status", "is_late"), expected)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    rows = generate_edge_case_tables()["store_changes"]
    folder = tmp_path / "store_changes.parquet"
    write_parquet_file(folder / "1.parquet", "store_changes", rows[:70])
    traffic = HourlyTraffic(spark, str(tmp_path / "output"))
    query = traffic.start(
        stream_table(spark, str(tmp_path), "store_changes"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_parquet_file(tmp_path / "complete", "store_changes", rows[70:])
        (tmp_path / "complete").rename(folder / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        traffic.counts.read(), query_duckdb(tmp_path, QUERIES["stream_change_windows"])
    )


def test_live_index_skips_redelivered_changes_without_streaming_state(
    spark, odd_dir, tmp_path
):
    view = LiveIndex(
        spark, str(tmp_path / "output"), *open_store(spark, odd_dir, "store", "root")
    )
    rows = generate_edge_case_tables()["store_changes"]
    for batch_id, batch in enumerate([rows, rows[::3]]):
        write_parquet_file(
            tmp_path / "store_changes.parquet" / f"{batch_id}.parquet",
            "store_changes",
            batch,
        )
        query = view.start(stream_table(spark, str(tmp_path), "store_changes"))
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    _, first_delta, second_delta = (
        spark.read.parquet(version.folder) for version in view.index.current()
    )
    assert not first_delta.isEmpty() and second_delta.isEmpty()


def test_merging_components_writes_only_roots_and_cleans_up_checkpoints(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        checkpoints, "shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    view = LiveComponents(spark, str(tmp_path / "output"))
    for batch_id, pairs in enumerate([[(n % 2, n) for n in range(200)], [(198, 199)]]):
        rows = [{"src": src, "dst": dst} for src, dst in pairs]
        write_parquet_file(
            tmp_path / "member_links.parquet" / f"{batch_id}.parquet",
            "member_links",
            rows,
        )
        view.start(
            stream_table(spark, str(tmp_path), "member_links")
        ).awaitTermination()
        assert not list((tmp_path / "scratch").iterdir())
    assert spark.read.parquet(view.forest.current()[-1].folder).count() == 2
    assert_same_rows(view.with_sizes(), [(n, 0, 200) for n in range(200)])
