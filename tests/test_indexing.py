import logging
from collections import Counter

import pytest

from edgewarden import read_store, resolve_reader
from edgewarden.jobs import indexing, maintenance, searching, streams
from edgewarden.jobs.sql import QUERIES
from edgewarden.search.documents import rebuild_index, build_store_documents
from edgewarden.search.index import IndexMismatchError, SearchIndex
from edgewarden.search.postings import compute_term_statistics
from edgewarden.sources.tables import read_table
from edgewarden.sources.versions import read_published
from tests.support.compare import assert_same_rows, make_df, query_duckdb
from tests.support.odd_tables import generate_edge_case_tables, write_parquet_tables


def drop_change_metadata(documents):
    return documents.drop("change_id", "batch_id")


@pytest.mark.parametrize("parallelism", [None, 3])
def test_full_sync_indexes_all_in_bounded_batches(
    spark, odd_dir, tmp_path, caplog, parallelism
):
    caplog.set_level(logging.INFO, "edgewarden")
    options = {"parallelism": parallelism, "batch_size": 20, "output": str(tmp_path)}
    indexing.index_sync_full(spark, odd_dir, **options)
    rows = indexing.index_sync_full(spark, odd_dir, **options).collect()
    expected_sql = """SELECT kind, row_key, label, out_key, in_key, visibility, n_fields, content
                  FROM index_documents WHERE moment = 'before'"""
    assert_same_rows([row[:-1] for row in rows], query_duckdb(odd_dir, expected_sql))
    batch_sizes = Counter((row.batch_id, row.kind) for row in rows)
    kind_counts = Counter(row.kind for row in rows)
    assert max(batch_sizes.values()) == 20 and len(batch_sizes) == len(
        {row.batch_id for row in rows}
    )
    assert (
        caplog.messages[-1]
        == f"indexed {kind_counts['vertex']} vertices and {kind_counts['edge']} edges"
    )


@pytest.mark.parametrize(
    "options",
    [
        {"graph": ""},
        {"graph": None},
        {"graph": "../x"},
        {"parallelism": 0},
        {"batch_size": "9"},
    ],
)
def test_rejects_invalid_arguments_before_reading(options):
    with pytest.raises(ValueError):
        indexing.index_sync_full(None, "nowhere", **options)


def test_sync_by_ids_leaves_other_documents_unchanged(spark, odd_dir, tmp_path):
    index = SearchIndex(spark, str(tmp_path / "index"))
    rebuild_index(
        index, read_store(spark, odd_dir), resolve_reader(spark, odd_dir, "guest")
    )
    expected = {row[:2]: row for row in drop_change_metadata(index.read()).collect()}
    keys = [("edge", f"e{n}") for n in range(30)]
    requests = make_df(spark, keys, "kind STRING, row_key STRING").selectExpr(
        "*", "1 AS request_id"
    )
    options = {"requests": requests, "parallelism": 2, "output": str(tmp_path)}
    for _ in range(2):
        indexing.index_sync_by_ids(spark, odd_dir, **options)
    root_docs = build_store_documents(
        read_store(spark, odd_dir), resolve_reader(spark, odd_dir, "root")
    )
    expected |= {
        row[:2]: row
        for row in drop_change_metadata(root_docs).collect()
        if row[:2] in keys
    }
    assert_same_rows(drop_change_metadata(index.read()), expected.values())


def test_incremental_sync_matches_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    output = str(tmp_path)
    index = SearchIndex(spark, str(tmp_path / "index"))
    indexing.index_sync_incremental(spark, odd_dir, output=output)
    assert indexing.index_sync_incremental(spark, odd_dir, output=output).isEmpty()
    assert len(index.history()) == 2
    maintenance.store_apply_changes(spark, odd_dir, output=output)
    rebuilt = build_store_documents(
        read_store(spark, output), resolve_reader(spark, odd_dir, "root")
    )
    assert_same_rows(drop_change_metadata(index.read()), drop_change_metadata(rebuilt))


def test_term_lookup_reads_only_matching_buckets(spark, odd_dir, tmp_path):
    indexing.inverted_index(spark, odd_dir, output=str(tmp_path))
    index = SearchIndex(spark, str(tmp_path / "index"))
    known_term = spark.sql("SELECT 'ärger' AS term")
    unknown_terms = spark.range(20_000).selectExpr("concat('unknown', id) AS term")
    same_bucket_terms = known_term.union(
        unknown_terms.filter("pmod(xxhash64(term), 8) = pmod(xxhash64('ärger'), 8)")
    )
    assert same_bucket_terms.count() > 1000
    expected = [
        row
        for row in query_duckdb(odd_dir, QUERIES["inverted_index"])
        if row[0] == "ärger"
    ]
    for postings in map(index.postings, (known_term, same_bucket_terms)):
        assert_same_rows(compute_term_statistics(postings), expected)
        assert len(postings.inputFiles()) == 1 < len(index.postings().inputFiles())
        assert not postings.filter(
            "visibility != '' AND array_max(entry_visibilities) != ''"
        ).isEmpty()


@pytest.mark.parametrize("way", ["incremental", "by ids", "streamed"])
def test_search_after_sync_matches_fresh_index(spark, odd_dir, tmp_path, way):
    tables = generate_edge_case_tables()
    output = str(tmp_path / "output")
    search_tables = {name: tables[name] for name in ("saved_searches", "user_auths")}
    no_store_dir, updated_dir = (
        write_parquet_tables(tmp_path / name, search_tables) for name in ("a", "b")
    )
    rows_before = searching.search_term_index(spark, odd_dir, output=output).collect()
    if way == "by ids":
        maintenance.store_apply_changes(spark, odd_dir, output=updated_dir)
        requests = read_table(spark, odd_dir, "store_changes").selectExpr(
            "*", "change_id AS request_id"
        )
        indexing.index_sync_by_ids(spark, updated_dir, requests=requests, output=output)
    elif way == "incremental":
        indexing.index_sync_incremental(spark, odd_dir, output=output)
    else:
        streams.stream_index_sync(spark, odd_dir, output=output)
    expected = [row[:4] for row in query_duckdb(odd_dir, QUERIES["search_after_sync"])]
    assert {row[:3] for row in rows_before} - {row[:3] for row in expected}
    assert_same_rows(
        searching.search_term_index(spark, no_store_dir, output=output), expected
    )
    SearchIndex(spark, f"{output}/index").compact(min_deltas=1)
    assert_same_rows(
        searching.search_term_index(spark, no_store_dir, output=output), expected
    )


def test_reapplying_same_changes_writes_nothing(spark, odd_dir, tmp_path):
    results = (
        searching.search_after_sync(spark, odd_dir, output=str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(*results)
    assert len(SearchIndex(spark, str(tmp_path / "index")).history()) == 2


def test_rejects_index_built_for_different_user_or_graph(spark, odd_dir, tmp_path):
    indexing.index_sync_full(spark, odd_dir, output=str(tmp_path))
    for job in (searching.search_term_index, indexing.index_sync_incremental):
        for overrides in ({"user": "nobody"}, {"graph": "numeric"}):
            with pytest.raises(IndexMismatchError):
                job(spark, odd_dir, output=str(tmp_path), **overrides)


def test_audit_passes_fresh_index_and_detects_all_drift_types(spark, odd_dir):
    fresh_index = build_store_documents(
        read_store(spark, odd_dir), resolve_reader(spark, odd_dir, "root")
    )
    assert indexing.index_drift_audit(spark, odd_dir, index=fresh_index).isEmpty()
    drift_types = {
        row.drift for row in indexing.index_drift_audit(spark, odd_dir).collect()
    }
    assert drift_types == {"missing", "orphaned", "stale", "duplicate"}


def test_published_repairs_target_only_drifted_keys_and_fix_all_drift(
    spark, odd_dir, tmp_path
):
    indexing.index_drift_repair(spark, odd_dir, output=str(tmp_path))
    repairs = read_published(spark, str(tmp_path / "repairs"))
    drifted_keys = indexing.index_drift_audit(spark, odd_dir).select("kind", "row_key")
    assert_same_rows(repairs.select("kind", "row_key").distinct(), drifted_keys)
    snapshot = read_table(spark, odd_dir, "index_snapshot")
    retained_docs = snapshot.join(
        repairs.filter("action = 'delete'"), "document_id", "anti"
    )
    repaired_index = retained_docs.unionByName(
        repairs.filter("action = 'put'").select(snapshot.columns)
    )
    assert indexing.index_drift_audit(spark, odd_dir, index=repaired_index).isEmpty()
