import logging
import re

import pytest
from pyspark.sql import functions as F

from edgewarden import PropertyGraph, Reader, load_graph, read_store, resolve_reader
from edgewarden.jobs import loading, sql_surface, transforms
from edgewarden.jobs.sql import QUERIES
from edgewarden.operators.integrity import find_faults
from edgewarden.operators.labels import label_normal_forms
from edgewarden.operators.loading import (
    InvalidKeys,
    load_edges,
    with_ids_from_properties,
)
from edgewarden.operators.neighbourhoods import extract_incoming_subgraph
from edgewarden.operators.preview import preview
from edgewarden.plans.checkpoints import Checkpoint
from edgewarden.plans.settings import scoped_settings
from edgewarden.sources.versions import read_published
from tests.support.compare import (
    assert_same_rows,
    make_df,
    make_graph,
    get_physical_plan,
    query_duckdb,
)
from tests.support.odd_tables import write_parquet_tables


@pytest.fixture(scope="module")
def lab(spark):
    people = [
        (1, "Ada", "professor"),
        (2, "Bo", "postdoc"),
        (3, None, "postdoc"),
        (4, "Cy", None),
    ]
    edges = [
        (1, 2, "mentors"),
        (1, 2, "funds"),
        (2, 3, "peer"),
        (3, 1, "cites"),
        (3, 9, "hosts"),
    ]
    return PropertyGraph.build(
        make_df(spark, people, "id BIGINT, name STRING, pos STRING"),
        make_df(spark, edges, "src BIGINT, dst BIGINT, relation STRING"),
        {"name": F.lit("nobody")},
    )


def test_defaults_apply_only_to_missing_vertices(lab):
    expected = [(1, "Ada"), (2, "Bo"), (3, None), (4, "Cy"), (9, "nobody")]
    assert_same_rows(lab.vertices.select("id", "name"), expected)
    assert_same_rows(lab.summary(), [(5, 5)])


def test_map_reverse_and_aggregate_messages(lab):
    mapped = (
        lab.map_vertices(name="upper(name)")
        .map_edges(size=F.length("relation"))
        .reverse()
    )
    aggregated_df = mapped.aggregate_messages(senders="max(src_name)", size="sum(size)")
    assert_same_rows(aggregated_df, [(1, "BO", 12), (2, None, 4), (3, "NOBODY", 10)])
    with pytest.raises(ValueError):
        lab.map_vertices(id="id + 1")
    with pytest.raises(ValueError):
        lab.map_edges(dst="src")


def test_mask_preserves_parallel_edges_and_ignores_duplicates_in_mask(spark):
    chain = make_graph(spark, [(1, 2), (1, 2), (2, 3), (3, 4)])
    masked = chain.mask(make_graph(spark, [(1, 2)] * 3 + [(3, 2), (3, 9)]))
    assert_same_rows(masked.vertices, [(1,), (2,), (3,)])
    assert_same_rows(masked.edges, [(1, 2), (1, 2)])


def test_filter_preserves_original_attributes_and_masks_by_endpoints(lab):
    filtered = lab.filter(
        lambda graph: graph.map_vertices(name="'x'").map_edges(
            relation="upper(relation)"
        ),
        vertex_predicate="pos IS NOT NULL",
        edge_predicate="relation = 'FUNDS' AND dst_pos = 'postdoc'",
    )
    assert_same_rows(
        filtered.vertices.select("id", "name"), [(1, "Ada"), (2, "Bo"), (3, None)]
    )
    assert_same_rows(filtered.edges, [(1, 2, "mentors"), (1, 2, "funds")])


def test_persist_and_unpersist(lab):
    assert lab.persist().edges.storageLevel.useDisk
    assert not lab.unpersist().edges.is_cached


def test_incoming_subgraph_keeps_properties_and_is_unchanged_by_full_graph_mask(
    spark, odd_dir
):
    graph = load_graph(read_store(spark, odd_dir), Reader("vis1", "vis22")).checkpoint()
    subgraph = extract_incoming_subgraph(graph, 2**60, 5).checkpoint()
    assert subgraph.edges.filter("size(properties) > 0").count() > 0
    assert_same_rows(subgraph.mask(graph).elements(), subgraph.elements())


def test_focus_target_is_configurable(spark, odd_dir):
    rows = transforms.graph_focus_mask_merge(
        spark, odd_dir, target=77, extra_vertex=99
    ).collect()
    [(in_degree,)] = query_duckdb(
        odd_dir, "SELECT count(*) FROM root_edges WHERE dst = 77"
    )
    assert [row.id for row in rows if row.is_target] == [77]
    assert 99 in {row.id for row in rows}
    assert sum(row.n_merged for row in rows) == in_degree


def test_dangling_edges_can_be_dropped(spark, odd_dir):
    root_reader = resolve_reader(spark, odd_dir, "root")
    ids_sql = "(SELECT id FROM root_vertices WHERE row_key IS NOT NULL)"
    assert_same_rows(
        load_graph(
            read_store(spark, odd_dir), root_reader, dangling="drop"
        ).edges.select("row_key"),
        query_duckdb(
            odd_dir,
            f"SELECT row_key FROM root_edges WHERE src IN {ids_sql} AND dst IN {ids_sql}",
        ),
    )


def test_load_logs_twenty_elements_per_kind_and_totals(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "edgewarden"):
        loading.graph_load(spark, odd_dir)
    [(n_vertices, n_edges)] = query_duckdb(odd_dir, QUERIES["graph_summary"])
    assert len(caplog.messages) == 41
    assert (
        caplog.messages[-1]
        == f"the graph has {n_edges} edges and {n_vertices} vertices"
    )


def test_preview_includes_all_elements_of_small_graph(lab):
    columns = {"row_key": "'key'", "properties": "map('b', 1, 'a', 2)"}
    preview_df = preview(
        lab.map_vertices(**columns).map_edges(label="relation", **columns)
    )
    assert_same_rows(
        preview_df.select("kind", "place", "property_names", "total"),
        [(kind, rank, "a,b", 5) for kind in ("vertex", "edge") for rank in range(1, 6)],
    )


def test_invalid_keys_fail_strict_load_and_are_quarantined_otherwise(
    spark, odd_dir, tmp_path
):
    with pytest.raises(InvalidKeys):
        loading.graph_load_numeric_keys(spark, odd_dir, strict=True)
    status_df = loading.graph_load_numeric_keys(spark, odd_dir, output=str(tmp_path))
    assert_same_rows(
        read_published(spark, str(tmp_path / "quarantine")).select("kind", "row_key"),
        status_df.filter("status = 'rejected'").select("kind", "row_key"),
    )


def test_views_expose_only_public_data_to_unknown_user(spark, odd_dir):
    labels_sql = """
        SELECT DISTINCT visibility || coalesce(entry.visibility, '')
        FROM (SELECT visibility, properties FROM edges
              UNION ALL SELECT visibility, properties FROM vertices)
        LATERAL VIEW explode(properties) AS name, entry"""
    visible_df = sql_surface.graph_sql_views(
        spark, odd_dir, user="stranger", sql=labels_sql
    )
    assert_same_rows(visible_df, [("",)])


def test_topology_only_query_prunes_properties_and_pushes_down_filters(
    spark, small_dir
):
    edges = load_edges(
        read_store(spark, small_dir), Reader("vis1"), None, label="bought"
    )
    scan = get_physical_plan(edges.select("src", "dst")).split("FileScan")[1]
    assert "properties" not in scan and "EqualTo(label,bought)" in scan


@pytest.mark.parametrize("audit", [label_normal_forms, find_faults])
def test_label_audits_do_not_read_property_values(spark, small_dir, audit):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        schemas = re.findall(
            "ReadSchema: (.*)", get_physical_plan(audit(read_store(spark, small_dir)))
        )
    assert schemas and not any("value_text" in schema for schema in schemas)


@pytest.fixture
def all_plans(monkeypatch):
    """Provide a function returning the physical plans of a result and all checkpoints written."""
    plans, original_init = [], Checkpoint.__init__

    def recording_init(self, df, **metrics):
        plans.append(get_physical_plan(df))
        original_init(self, df, **metrics)

    monkeypatch.setattr(Checkpoint, "__init__", recording_init)
    return lambda result: "\n".join([*plans, get_physical_plan(result)])


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (transforms.graph_filter_by_degree, {}),
        (transforms.graph_focus_mask_merge, {"target": 2**60, "extra_vertex": 5}),
    ],
)
def test_filters_scan_store_at_most_six_times(spark, odd_dir, all_plans, job, options):
    plans = all_plans(job(spark, odd_dir, **options))
    assert 0 < len(re.findall(r"FileScan parquet \[[^]]*long_id", plans)) <= 6


def test_load_does_not_aggregate_properties(spark, odd_dir, all_plans):
    plans = all_plans(load_graph(read_store(spark, odd_dir), Reader("vis1")).vertices)
    assert "Aggregate" in plans and not re.search("Aggregate.*properties", plans)


def test_stamp_properties_logs_preview_with_new_values(spark, odd_dir, caplog):
    caplog.set_level(logging.INFO, "edgewarden")
    transforms.graph_stamp_properties(spark, odd_dir, vertex_name="Stamp", edge_age=7)
    assert sum("'name': 'Stamp'" in message for message in caplog.messages) == 20
    assert sum("'age': '7'" in message for message in caplog.messages) == 20


def test_derives_long_ids_from_named_properties(spark, tmp_path):
    def make_element(key, *entries):
        fields = ("name", "value_text", "visibility")
        return {
            "row_key": key,
            "properties": [dict(zip(fields, entry)) for entry in entries],
        }

    large_id = 2**62 + 1
    tables = {
        "store_vertices": [
            make_element(
                "a", ("id", "7"), ("id", str(large_id)), ("id", "8", "secret")
            ),
            make_element("b", ("id", "2")),
            make_element("hidden id", ("id", "3", "secret")),
            make_element("no number", ("id", "4.0")),
            {"row_key": "no properties", "long_id": 5},
        ],
        "store_edges": [
            make_element("x", ("out", str(large_id)), ("in", "2")),
            make_element("y", ("in", "2")),
        ],
    }
    store = read_store(spark, write_parquet_tables(tmp_path, tables))
    graph = load_graph(
        with_ids_from_properties(store, Reader(), "id", "out", "in"), Reader()
    )
    assert_same_rows(
        graph.vertices.select("id", "row_key"), [(large_id, "a"), (2, "b")]
    )
    assert_same_rows(graph.edges.select("src", "dst"), [(large_id, 2)])
