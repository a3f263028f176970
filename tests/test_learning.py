import logging
import math
import random
from collections import Counter
from datetime import datetime
from statistics import mean

import pytest

from edgewarden.jobs import predictions
from edgewarden.learning.embeddings import embed_vertices
from edgewarden.learning.positions import POSITIONS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, make_graph, query_duckdb
from tests.support.odd_tables import generate_edge_case_tables, write_parquet_tables

CUTOFF = datetime.fromisoformat(predictions.CUTOFF)


@pytest.fixture
def reported(caplog):
    """Return a callable that parses the metric at the end of the latest log message."""
    caplog.set_level(logging.INFO, "edgewarden")
    return lambda: float(caplog.messages[-1].split()[-1])


def test_position_accuracy_beats_majority_class_baseline(spark, medium_dir, reported):
    rows = predictions.predict_member_position(spark, medium_dir).collect()
    held_out = [row for row in rows if row.split == "test"]
    accuracy = mean(row.predicted == row.actual for row in held_out)
    assert (
        accuracy
        > max(Counter(row.actual for row in held_out).values()) / len(held_out) + 0.25
    )
    assert reported() == pytest.approx(accuracy)


def test_held_out_positions_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    label_map = dict(zip(POSITIONS, POSITIONS[1:] + POSITIONS[:1]))
    tables["members"] = [
        row if row["member_id"] % 5 else {**row, "pos": label_map.get(row["pos"])}
        for row in tables["members"]
    ]
    rows = predictions.predict_member_position(spark, odd_dir).collect()
    perturbed_df = predictions.predict_member_position(
        spark, write_parquet_tables(tmp_path, tables)
    )
    assert sorted(row.id for row in rows) == sorted(
        brute_force.read_member_graph(odd_dir)[0]
    )
    assert all((row.split == "unlabelled") == (row.actual is None) for row in rows)
    assert {row.predicted for row in rows} <= set(POSITIONS)
    assert_same_rows(
        perturbed_df.select("id", "predicted"),
        [(row.id, row.predicted) for row in rows],
    )


def test_link_prediction_recall_exceeds_threshold(spark, medium_dir, reported):
    rows = predictions.predict_links(spark, medium_dir).collect()
    predicted_links = {(row.id, row.candidate) for row in rows}
    first_linked_sql = """SELECT a, b, min(linked_at) FROM (
        SELECT unnest([src, dst]) AS a, unnest([dst, src]) AS b, linked_at FROM member_links)
        WHERE a != b AND linked_at IS NOT NULL GROUP BY ALL"""
    pairs = query_duckdb(medium_dir, first_linked_sql)
    train_ids = {a for a, _, linked_at in pairs if linked_at < CUTOFF}
    test_links = [
        (a, b)
        for a, b, linked_at in pairs
        if linked_at >= CUTOFF and {a, b} <= train_ids
    ]
    assert reported() == pytest.approx(
        mean(pair in predicted_links for pair in test_links)
    )
    assert reported() > 0.35


def test_link_predictions_match_brute_force_on_pre_cutoff_links(
    spark, odd_dir, as_if_large
):
    train_links = query_duckdb(
        odd_dir, f"SELECT src, dst FROM member_links WHERE linked_at < '{CUTOFF}'"
    )
    train_pairs = {pair for a, b in train_links if a != b for pair in ((a, b), (b, a))}
    expected = brute_force.top_partners(
        train_pairs, 10, lambda size: int(10**9 / math.log(size)), train_pairs
    )
    assert_same_rows(
        predictions.predict_links(spark, odd_dir),
        [
            (id, rank, candidate, score / 10**9)
            for id, candidate, score, rank in expected
        ],
    )


def test_rating_rmse_beats_mean_baseline(spark, medium_dir, reported):
    rows = predictions.predict_ratings(spark, medium_dir).collect()
    mean_rating = mean(row.actual for row in rows)
    rmse = math.sqrt(mean((row.predicted - row.actual) ** 2 for row in rows))
    assert rmse < 0.85 * math.sqrt(
        mean((mean_rating - row.actual) ** 2 for row in rows)
    )
    assert reported() == pytest.approx(rmse)


def test_post_cutoff_ratings_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    for edge in tables["store_edges"]:
        for entry in filter(None, edge["properties"] or []):
            if edge["written_at"] >= CUTOFF and entry["value_text"] in (
                "1",
                "2",
                "4",
                "5",
            ):
                entry["value_text"] = "3"
    rows = predictions.predict_ratings(spark, odd_dir).drop("actual").collect()
    perturbed_df = predictions.predict_ratings(
        spark, write_parquet_tables(tmp_path, tables)
    )
    assert rows and all(1 <= row.predicted <= 5 for row in rows)
    assert sorted(perturbed_df.drop("actual").collect()) == sorted(rows)


def test_embeddings_cluster_by_community_despite_shared_hub(spark, as_if_large):
    rng = random.Random(8)
    edges = [(n, n - n % 20 + rng.randrange(20)) for n in range(120) for _ in range(4)]
    graph = make_graph(spark, edges + [(n, 999) for n in range(120)], ids=[500])
    vectors = dict(embed_vertices(graph).collect())
    assert all(math.hypot(*vector) == pytest.approx(1) for vector in vectors.values())
    for id in range(120):
        other_ids = (other_id for other_id in range(120) if other_id != id)
        assert (
            min(other_ids, key=lambda v: math.dist(vectors[id], vectors[v])) // 20
            == id // 20
        )


def test_every_loaded_vertex_has_an_embedding(spark, odd_dir):
    assert_same_rows(
        predictions.vertex_embeddings(spark, odd_dir, dimensions=8).selectExpr(
            "id", "size(embedding)"
        ),
        query_duckdb(odd_dir, "SELECT id, 8 FROM root_vertices"),
    )
