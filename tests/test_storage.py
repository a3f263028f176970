"""Tests that job outputs are complete, crash-safe and idempotent."""

import json
import logging
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from edgewarden import (
    Reader,
    Store,
    load_graph,
    read_store,
    resolve_reader,
    write_store,
)
from edgewarden.jobs import access, maintenance, sql_surface
from edgewarden.operators import importing, integrity
from edgewarden.operators.integrity import assign_unique_ids
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.settings import scoped_settings
from edgewarden.sources import buckets, versions
from edgewarden.sources.json_lines import export_store, import_store
from edgewarden.sources.versions import (
    AppendTable,
    KeyedTable,
    get_latest_folder,
    read_published,
)
from tests.support.compare import (
    assert_same_rows,
    assert_same_store,
    make_df,
    query_duckdb,
)
from tests.support.odd_tables import START, write_parquet_tables
from tests.support.scale import generate_random_edges, read_meter, shuffle_meter


def test_failed_write_leaves_previous_version_readable(spark, odd_dir, tmp_path):
    store = read_store(spark, odd_dir)
    write_store(store, str(tmp_path))
    failing_edges = store.edges.withColumn(
        "label", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        write_store(Store(store.vertices.limit(1), failing_edges), str(tmp_path))
    assert_same_store(read_store(spark, str(tmp_path)), store)


def test_keyed_table_merges_and_compacts(spark, tmp_path):
    schema = "key INT, value STRING"
    table = KeyedTable(spark, str(tmp_path / "odd, name"), schema, ["key"])
    assert table.read().isEmpty()
    table.replace(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema))
    table.merge(
        make_df(spark, [(2, "gone"), (3, "gone"), (4, "d")], schema), "value = 'gone'"
    )
    table.merge(make_df(spark, [(3, "back"), (4, "e")], schema), transaction="second")
    expected = [(1, "a"), (3, "back"), (4, "e")]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)
    assert len(table.current()) == 1 and table.has_applied("second")


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value BIGINT", ["id"])
    table.replace(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    for value in (1, 2, 3):
        table.merge(
            spark.range(value, 5).selectExpr("id", f"{value}L AS value"), "id = 1"
        )
        table.compact()
    assert [version.kind for version in table.current()] == ["full", "rollup"]
    assert_same_rows(table.lookup(spark.range(1, 5)), [(2, 2), (3, 3), (4, 3)])
    assert table.read().count() == 49_999


def test_append_table_compaction_bounds_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "PAGE_MARKERS", 8)
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    folder_counts = []
    for batch in range(16):
        table.append(spark.range(batch, batch + 2, numPartitions=1), f"writer_{batch}")
        table.compact()
        folder_counts.append(len(table.current()))
    assert (
        max(folder_counts) <= 4
        and max(folder_counts[1::2]) > 1
        and table.has_applied("writer_15")
    )
    assert_same_rows(
        table.read(), [(batch + offset,) for batch in range(16) for offset in (0, 1)]
    )


def test_export_overwrites_and_round_trips_and_import_rejects_corrupt_json(
    spark, odd_dir, tmp_path
):
    store = read_store(spark, odd_dir)
    export_store(store.transform(lambda df: df.limit(3)), str(tmp_path))
    export_store(store, str(tmp_path))
    assert_same_store(import_store(spark, str(tmp_path)), store)
    # Deliberately truncated JSON record.
    Path(get_latest_folder(spark, str(tmp_path)), "edges", "more.json").write_text(
        '{"row_key": "e'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        import_store(spark, str(tmp_path)).edges.collect()


@pytest.mark.parametrize(
    ("job", "log", "rejected"),
    [
        (
            maintenance.store_apply_changes,
            "store_changes",
            "SELECT change_id FROM changes WHERE status != 'accepted'",
        ),
        (
            maintenance.property_bulk_upsert,
            "property_updates",
            "SELECT DISTINCT update_id FROM property_updates "
            "WHERE kind || row_key || name IS NULL OR kind NOT IN ('vertex', 'edge')",
        ),
    ],
)
def test_applying_writes_is_idempotent(spark, odd_dir, tmp_path, job, log, rejected):
    output = str(tmp_path)
    job(spark, odd_dir, output=output)
    first_run_store = read_store(spark, output)
    (tmp_path / f"{log}.parquet").write_bytes(
        Path(odd_dir, f"{log}.parquet").read_bytes()
    )
    job(spark, output, output=output)
    assert_same_store(read_store(spark, output), first_run_store)
    quarantined = read_published(spark, f"{output}/quarantine").collect()
    assert_same_rows([row[:1] for row in quarantined], query_duckdb(odd_dir, rejected))


def test_upsert_leaves_unrelated_data_unchanged(spark, odd_dir, tmp_path):
    maintenance.property_bulk_upsert(spark, odd_dir, output=str(tmp_path))
    not_updated = "(e.name IN ('age', 'x')) IS NOT TRUE"
    other_properties = F.expr(
        f"filter(coalesce(properties, array()), e -> {not_updated})"
    )
    before, after = (
        read_store(spark, location).transform(
            lambda df: df.withColumn("properties", other_properties)
        )
        for location in (odd_dir, str(tmp_path))
    )
    assert_same_store(after, before)


@pytest.mark.parametrize(
    "job", [access.visibility_token_rename, maintenance.repair_edge_long_ids]
)
def test_repair_is_idempotent_and_preserves_other_columns(
    spark, odd_dir, tmp_path, job
):
    assert not job(spark, odd_dir, output=str(tmp_path)).isEmpty()
    assert job(spark, str(tmp_path)).isEmpty()
    unchanged_cols = (
        "kind",
        "row_key",
        "label",
        "out_key",
        "properties.value_text",
        "written_at",
    )
    assert_same_rows(
        read_store(spark, str(tmp_path)).elements().select(*unchanged_cols),
        read_store(spark, odd_dir).elements().select(*unchanged_cols),
    )


def test_save_copy_is_loadable_and_idempotent(spark, odd_dir, tmp_path):
    first_run = maintenance.graph_save_copy(
        spark, odd_dir, output=str(tmp_path)
    ).collect()
    assert_same_rows(
        maintenance.graph_save_copy(spark, odd_dir, output=str(tmp_path)), first_run
    )
    assert_same_rows(maintenance.graph_save_copy(spark, str(tmp_path)), first_run)
    with pytest.raises(ValueError):
        maintenance.graph_save_copy(spark, odd_dir, output=f"file:{odd_dir}/")


def test_assigns_unique_id_to_every_vertex(spark, odd_dir, tmp_path):
    rows = maintenance.assign_long_ids(spark, odd_dir, output=str(tmp_path)).collect()
    kept_id_sql = (
        "if(row_key = min(row_key) OVER (PARTITION BY long_id), long_id, NULL)"
    )
    expected = query_duckdb(
        odd_dir, f"SELECT row_key, {kept_id_sql} AS id, id IS NULL FROM store_vertices"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.id >= 0 if row.is_new else row.id == row.kept_id for row in rows)
    assert len({row.id for row in rows}) == len(rows)
    assert_same_rows(read_published(spark, str(tmp_path / "long_ids")), rows)


def test_id_collisions_are_resolved_independently_of_partitioning(spark, tmp_path):
    vertices = [{"row_key": f"v{n}", "long_id": n % 8 or None} for n in range(40)]
    edges = [{"out_long_id": 10 + n, "in_long_id": 30 + n} for n in range(20)]
    tables = {"store_vertices": vertices, "store_edges": edges}
    store = read_store(spark, write_parquet_tables(tmp_path, tables))
    rows = assign_unique_ids(store, id_bits=8).collect()
    new_ids = {row.id for row in rows if row.is_new}
    assert len(new_ids) == 33 and new_ids <= {0, 8, 9, *range(50, 256)}
    assert_same_rows(
        assign_unique_ids(store.transform(lambda df: df.repartition(5)), 8), rows
    )


def test_merge_same_as_vertices_writes_entity_mapping(spark, tmp_path):
    edges = [
        {"label": "same_as", "out_long_id": a, "in_long_id": b}
        for a, b in [(3, 2), (1, 2)]
    ]
    folder = write_parquet_tables(
        tmp_path, {"store_vertices": [], "store_edges": edges, "user_auths": []}
    )
    assert maintenance.merge_same_as_vertices(spark, folder, output=folder).isEmpty()
    assert_same_rows(
        read_published(spark, f"{folder}/entities"), [(n, 1, 3) for n in (1, 2, 3)]
    )


def test_recreating_sql_table_does_not_duplicate_rows(spark, odd_dir, tmp_path):
    first_run = sql_surface.sql_table_roundtrip(
        spark, odd_dir, output=str(tmp_path)
    ).collect()
    assert_same_rows(
        sql_surface.sql_table_roundtrip(spark, odd_dir, output=str(tmp_path)), first_run
    )
    with pytest.raises(ValueError):
        sql_surface.sql_table_roundtrip(spark, odd_dir, table="a; b")


def test_lookup_reads_one_bucket_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 5000)
    table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, value BIGINT", ["id"], for_lookups=True
    )
    table.replace(spark.range(10_000).selectExpr("id", "-id AS value"))
    result = table.lookup(spark.sql("SELECT 77 AS id"))
    assert_same_rows(result, [(77, -77)])
    assert (len(result.inputFiles()), len(table.read().inputFiles())) == (1, 16)


def test_finds_current_versions_without_listing_full_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "PAGE_MARKERS", 2)
    log = versions.VersionLog(spark, str(tmp_path))
    listed_names = set()
    commits = [
        ("full", "job"),
        *(("delta", f"w_{n}") for n in range(120)),
        ("rollup", "1"),
    ]
    for kind, transaction in [*commits, ("delta", "w_120")]:
        with log.commit(kind, transaction):
            pass

    def list_names_spy(spark, folder, list_names=versions.list_names):
        listed_names.update(names := list_names(spark, folder))
        return names

    monkeypatch.setattr(versions, "list_names", list_names_spy)
    assert [version.number for version in log.current()] == [1, 122, 123]
    assert log.has_applied("w_120") and not log.has_applied("w_121")
    assert len(listed_names) < 30 < len(log.history()) == 123


def test_replacing_managed_table_requires_opt_in_and_keeps_backup(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    session.sql(f"CREATE DATABASE shelf LOCATION '{tmp_path}/shelf'")
    session.sql("USE shelf")
    session.range(3).write.saveAsTable("key_values")
    with pytest.raises(ValueError, match="managed"):
        sql_surface.sql_table_roundtrip(session, odd_dir)
    pairs = sql_surface.sql_table_roundtrip(session, odd_dir, replace_managed=True)
    assert_same_rows(
        pairs.drop("total_rows"), query_duckdb(odd_dir, "SELECT * FROM kv_pairs")
    )
    [backup_table] = session.catalog.listTables(pattern="key_values_replaced_*")
    assert session.table(backup_table.name).count() == 3


def test_union_remaps_edge_endpoints_and_preserves_property_visibility(spark, tmp_path):
    def make_vertex(key, day, name, visibility, **fields):
        properties = [{"name": name, "value_text": key, "visibility": visibility}]
        return dict(
            row_key=key,
            written_at=START.replace(day=day),
            properties=properties,
            **fields,
        )

    stored_edge = {
        "row_key": "x",
        "out_key": "a",
        "in_key": "b",
        "out_long_id": 1,
        "in_long_id": 2,
    }
    tables = {
        "store_vertices": [
            make_vertex("a", 1, "age", "pii", long_id=1),
            make_vertex("b", 3, "n", "", long_id=2),
        ],
        "store_edges": [stored_edge],
        "numeric_vertices": [
            make_vertex("1", 2, "name", "vis1"),
            make_vertex("2", 2, "n", "vis22"),
        ],
        "numeric_edges": [{"row_key": "y", "out_key": "2", "in_key": "1"}],
        "user_auths": [{"user_name": "root", "auths": "pii"}],
    }
    output = str(tmp_path / "output")
    maintenance.graph_union_upsert(
        spark, write_parquet_tables(tmp_path, tables), output=output
    )
    merged = read_store(spark, output)
    endpoints = merged.edges.select("row_key", "out_key", "in_key")
    assert_same_rows(endpoints, [("x", "1", "b"), ("y", "b", "1")])
    vertex_properties = merged.vertices.selectExpr("row_key", "inline(properties)")
    assert_same_rows(
        vertex_properties.select("row_key", "name", "value_text", "visibility"),
        [("1", "age", "a", "pii"), ("1", "name", "1", "vis1"), ("b", "n", "b", "")],
    )


def test_snapshot_round_trips_graph(spark, odd_dir, tmp_path):
    maintenance.graph_save_snapshot(spark, odd_dir, output=str(tmp_path))
    reader = resolve_reader(spark, odd_dir, "root")
    graphs = (
        load_graph(read_store(spark, folder), reader)
        for folder in (odd_dir, str(tmp_path))
    )
    sorted_properties = F.sort_array(F.map_entries("properties"))
    assert_same_rows(
        *(
            graph.elements().withColumn("properties", sorted_properties)
            for graph in graphs
        )
    )


def test_integrity_audit_logs_count_per_violation(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "edgewarden")
    vertices = [{"row_key": key, "long_id": 1} for key in "ab"]
    tables = {"store_vertices": vertices, "store_edges": []}
    maintenance.store_integrity_audit(spark, write_parquet_tables(tmp_path, tables))
    assert caplog.messages == ["2 elements have the fault shared_id"]


def test_import_maps_rows_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    tables = {
        "customer": ([(1, "Ada"), (2, None)], "c_custkey BIGINT, c_name STRING"),
        "orders": (
            [(1, 1, "O"), (5, 9, "F")],
            "o_orderkey INT, o_custkey INT, o_orderstatus STRING",
        ),
        "lineitem": (
            [(1, 7), (1, 7), (1, None), (1, None)],
            "l_orderkey BIGINT, l_partkey BIGINT",
        ),
        "part": ([(7, "")], "p_partkey BIGINT, p_name STRING"),
    }
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    output = str(tmp_path / "output")
    first_run = maintenance.graph_import_tables(spark, folder, output=output)
    assert_same_rows(
        first_run, maintenance.graph_import_tables(spark, folder, output=output)
    )
    assert_same_rows(
        first_run.drop("id", "dst"),
        [
            ("vertex", "customer:1", None, "name", "Ada", "pii"),
            ("vertex", "customer:2", None, None, None, None),
            ("vertex", "order:1", None, "status", "O", ""),
            ("vertex", "order:5", None, "status", "F", ""),
            ("vertex", "part:7", None, "name", "", ""),
            ("edge", "customer:1>order:1", "placed", None, None, None),
            ("edge", "order:1>part:7", "contains", "lines", "2", ""),
        ],
    )
    graph = load_graph(read_store(spark, output, "sales"), Reader())
    assert graph.summary().first() == (5, 2)
    assert (
        graph.triplets().filter("row_key = src_row_key || '>' || dst_row_key").count()
        == 2
    )
    quarantined = sorted(read_published(spark, f"{output}/sales.quarantine").collect())
    assert [row.reason for row in quarantined] == [
        "null_end",
        "null_end",
        "unknown_end",
    ]
    assert json.loads(quarantined[-1].source_row)["o_custkey"] == 9


def import_graph_from_pairs(spark, n_vertices, pairs, folder):
    vertices = importing.VertexTable(spark.range(n_vertices), "id")
    edges = importing.EdgeTable(
        make_df(spark, pairs, "a INT, b INT"), "knows", "a", "b"
    )
    return importing.import_tables([vertices], [edges], str(folder), "people")


def test_import_resolves_endpoint_ids_without_extra_edge_shuffle(spark, tmp_path):
    pairs = generate_random_edges(2_000, 100_000)
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    with scoped_settings(spark, low_broadcast_threshold), shuffle_meter(
        spark
    ) as shuffle_metrics:
        store = import_graph_from_pairs(spark, 2_000, pairs, tmp_path)
    assert store.edges.count() == len(set(pairs))
    assert 0 < shuffle_metrics.rows < 1.5 * len(pairs)


def test_imported_edges_use_ids_regenerated_after_collisions(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(
        importing, "assign_unique_ids", partial(assign_unique_ids, id_bits=7)
    )
    monkeypatch.setattr(importing, "drawn_id", partial(integrity.drawn_id, id_bits=7))
    pairs = set(generate_random_edges(45, 300))
    store = import_graph_from_pairs(spark, 40, [*pairs, (1, None)], tmp_path)
    ids = {int(row.row_key): row.long_id for row in store.vertices.collect()}
    assert len(set(ids.values())) == 40
    assert store.vertices.filter(f"long_id != {importing.drawn_id('row_key')}").count()
    expected = [(ids[a], ids[b]) for a, b in pairs if a in ids and b in ids]
    assert_same_rows(store.edges.select("out_long_id", "in_long_id"), expected)


@pytest.mark.parametrize(("broken", "passes"), [([], 2), ([(1, None), (-1, 2)], 4)])
def test_import_limits_number_of_input_scans(spark, tmp_path, broken, passes):
    pairs = [*set(generate_random_edges(1_000, 5_000)), *broken]
    vertices = importing.VertexTable(materialize(spark.range(1_000)), "id")
    edges = importing.EdgeTable(
        materialize(make_df(spark, pairs, "a INT, b INT")), "knows", "a", "b"
    )
    with read_meter(spark) as read_metrics:
        importing.import_tables([vertices], [edges], str(tmp_path), "people")
    assert 0 < read_metrics.rows < passes * len(pairs) + 4.5 * 1_000


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_import_quarantines_each_occurrence_of_invalid_row_once(
    spark, tmp_path, threshold
):
    keys = make_df(spark, [(1,), (1,), (2,), (None,)], "id INT")
    tables = {
        "sound": [(1, 2), (1, 2), (2, 2)],
        "empty": [],
        "mixed": [(2, 1), (1, 9), (1, 9), (8, 9), (None, 9)],
        "blank": [(None, None), (None, None), (1, None)],
    }
    edges = [
        importing.EdgeTable(make_df(spark, rows, "a INT, b INT"), label, "a", "b")
        for label, rows in tables.items()
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        vertices = [importing.VertexTable(keys, "id")]
        store = importing.import_tables(vertices, edges, str(tmp_path), "people")
    assert_same_rows(store.vertices.select("row_key"), [("1",), ("2",)])
    assert_same_rows(store.edges.select("row_key"), [("1>2",), ("2>2",), ("2>1",)])
    assert_same_rows(
        read_published(spark, f"{tmp_path}/people.quarantine"),
        [
            *[("mixed", "unknown_end", '{"a":1,"b":9}')] * 2,
            ("mixed", "unknown_end", '{"a":8,"b":9}'),
            ("mixed", "null_end", '{"b":9}'),
            *[("blank", "null_end", "{}")] * 2,
            ("blank", "null_end", '{"a":1}'),
        ],
    )


@pytest.mark.parametrize("long_id", [None, 5])
def test_duplicate_vertices_share_id_unused_by_edge_endpoints(spark, long_id):
    id_exprs = (integrity.drawn_id("'a'", attempt) for attempt in (0, 1))
    first_id, retry_id = spark.range(1).selectExpr(*id_exprs).first()
    rows = [("a", None), ("a", None), ("b", long_id)]
    vertices = make_df(spark, rows, "row_key STRING, long_id BIGINT")
    edges = make_df(
        spark, [(first_id, None)] * 2, "out_long_id BIGINT, in_long_id BIGINT"
    )
    assigned_ids = assign_unique_ids(Store(vertices, edges))
    assert_same_rows(
        assigned_ids.filter("row_key = 'a'"), [("a", None, True, retry_id)] * 2
    )
