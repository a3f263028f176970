"""Tests for the skew handling and fault tolerance utilities."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from edgewarden import NotConverged, PropertyGraph
from edgewarden.algorithms.spreading import make_relaxation_step
from edgewarden.plans import adjacency as layout
from edgewarden.plans import checkpoints
from edgewarden.plans.checkpoints import (
    Checkpoint,
    frees_scratch,
    materialize,
    shared_folder,
)
from edgewarden.plans.iteration import run_until_converged
from edgewarden.plans.joins import salted_join, tiled_join
from edgewarden.plans.ranking import top_per_group
from edgewarden.plans.settings import scoped_settings
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.scale import shuffle_meter

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    left = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    right = spark.range(400).selectExpr("int(id DIV 2) AS key", "id AS value")
    salted = salted_join(left, right, "key", how, spread="id")
    assert_same_rows(salted, left.join(right, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    right = spark.range(30_000).selectExpr("id AS key")
    with scoped_settings(spark, FIXED_PARTITIONS):
        assert get_max_partition_fraction(left.join(right, "key")) > 0.33
        assert (
            get_max_partition_fraction(salted_join(left, right, "key", spread="id"))
            < 0.1
        )


def test_salted_join_balances_two_sided_skew_without_losing_rows(spark):
    key_template = (
        "CASE WHEN id % 3 = 0 THEN {} WHEN id < 400 THEN 4 ELSE id END AS key"
    )
    left = spark.range(9000).selectExpr("id AS a", key_template.format(500))
    right = spark.range(9000).selectExpr("id AS b", key_template.format(502))
    checksum = "count(*)", "sum(hash(a, b))"
    with scoped_settings(spark, FIXED_PARTITIONS):
        joined = salted_join(left, right, "key", spread="a", other_spread="b")
        expected = left.join(right, "key")
        assert_same_rows(joined.selectExpr(*checksum), expected.selectExpr(*checksum))
        assert get_max_partition_fraction(joined.filter("key != 4")) < 0.12


def build_graph_with_hub(spark, n_vertices):
    edges = spark.range(0, n_vertices, 1, 2).selectExpr(
        "string(id) AS row_key",
        "id AS src",
        f"if(id % 3 = 0, 7, {n_vertices} - id) AS dst",
    )
    return PropertyGraph(spark.range(n_vertices).selectExpr("id", "-id AS mark"), edges)


def test_triplets_balance_hub_skew_without_shuffling_per_vertex_counts(spark):
    with scoped_settings(spark, FIXED_PARTITIONS):
        with shuffle_meter(spark) as small_metrics:
            triplets = build_graph_with_hub(spark, 60_000).triplets()
        with shuffle_meter(spark) as large_metrics:
            build_graph_with_hub(spark, 600_000).triplets()
        assert 0 < large_metrics.rows < 1.1 * small_metrics.rows
        assert get_max_partition_fraction(triplets) < 0.1


@pytest.mark.parametrize("n_edges", [0, 6000])
def test_triplets_match_plain_joins_with_hubs_nulls_and_duplicate_ids(
    spark, as_if_large, n_edges
):
    edges = spark.range(n_edges).selectExpr(
        "string(nullif(id DIV 2, 3)) AS row_key",
        "if(id % 5 = 0, NULL, id) AS src",
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN id WHEN 2 THEN id + 1 END AS dst",
    )
    vertices = spark.range(5100).selectExpr(
        "nullif(id % 5000, 9) AS id", "nullif(id, 6) AS mark"
    )
    expected = edges
    for endpoint in ("src", "dst"):
        expected = expected.join(
            vertices.toDF(endpoint, f"{endpoint}_mark"), endpoint, "left"
        )
    assert_same_rows(
        PropertyGraph(vertices, edges).triplets().select(expected.columns), expected
    )


def test_tiled_self_join_distributes_group_across_partitions(spark, as_if_large):
    left = spark.range(300).selectExpr("id AS a", "1 AS grp", "300 AS size")
    right = left.withColumnRenamed("a", "b")
    with scoped_settings(spark, FIXED_PARTITIONS):
        pairs = tiled_join(left, right, "grp", size="size", spread="b")
        assert pairs.count() == pairs.distinct().count() == 300 * 300
        assert get_max_partition_fraction(pairs) < 0.15


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_k = top_per_group(
        spark.range(1000).selectExpr("id", "id % 2 AS parity"), "parity", "id", 2
    )
    assert_same_rows(top_k, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "Partial" in get_physical_plan(top_k)


def test_hub_splits_into_bounded_adjacency_lists_without_losing_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "LIST_LINKS", 100)
    edges = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id + 1 AS dst"
    )
    checkpoint = Checkpoint(edges)
    with layout.adjacency_of(checkpoint) as adjacency:
        assert adjacency.lists.selectExpr("max(size(_links))").first()[0] < 150
        grouped = adjacency.scatter(spark.range(2)).groupBy("id")
        assert_same_rows(
            grouped.agg(F.count("*"), F.count("link")), [(0, 2001, 2000), (1, 2, 1)]
        )


def test_iteration_recovers_from_cache_eviction(spark):
    edges = spark.range(12).selectExpr("id AS src", "id + 1 AS dst")
    with layout.adjacency_of(edges) as adjacency:
        relaxation_step = make_relaxation_step(adjacency, {"hops": "hops + 1"})

        def clear_cache_and_step(state):
            spark.catalog.clearCache()
            return relaxation_step(state)

        initial_state = spark.range(1).selectExpr("id", "0 AS hops", "true AS changed")
        final_state = run_until_converged(
            initial_state, clear_cache_and_step, "changed"
        )
    assert_same_rows(final_state.drop("changed"), [(n, n) for n in range(13)])


@pytest.mark.parametrize(
    ("threshold", "fits"), [("-1", False), ("7k", False), ("1MB", True)]
)
def test_salted_join_respects_session_broadcast_threshold(spark, threshold, fits):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = salted_join(spark.range(10**6), spark.range(1000), "id", spread="id")
        assert ("Broadcast" in get_physical_plan(joined)) == fits


def test_broadcast_decision_uses_actual_size_after_explode(spark):
    exploded = spark.range(10).selectExpr(
        "explode(sequence(id * 9000, id * 9000 + 8999)) AS id"
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        large_join = salted_join(spark.range(10**6), exploded, "id", spread="id")
        small_join = salted_join(
            spark.range(10**6), exploded.filter("id < 5"), "id", spread="id"
        )
        assert "Broadcast" not in get_physical_plan(
            large_join
        ) and "Broadcast" in get_physical_plan(small_join)


def test_hot_key_detection_does_not_recompute_upstream_join(spark, as_if_large):
    joined = (
        spark.range(100).join(spark.range(50), "id").selectExpr("id", "id % 2 AS key")
    )
    spark.sparkContext.setJobGroup("planning", "planning")
    result = salted_join(joined, spark.range(2).toDF("key"), "key", spread="id")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    assert result.count() == 50


def test_mask_balances_skewed_parallel_edges_without_row_keys(spark, as_if_large):
    edges = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 1, id) AS src",
        "if(id % 3 = 0, 2, -id) AS dst",
        "xxhash64(id) AS weight",
    )
    graph = PropertyGraph(spark.range(3), edges)
    aqe_settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with scoped_settings(spark, aqe_settings):
        assert (
            get_max_partition_fraction(
                graph.mask(graph).edges.filter("weight != spark_partition_id()")
            )
            < 0.1
        )


def test_adjacency_leaves_caller_session_unchanged(spark):
    original_conf = spark.conf.getAll
    with layout.adjacency_of(
        spark.range(3).selectExpr("id AS src", "id AS dst")
    ) as adjacency:
        messages = adjacency.scatter(adjacency.senders())
        assert spark.conf.getAll == original_conf != messages.sparkSession.conf.getAll
        assert Checkpoint(messages).rows.sparkSession is spark


def test_frees_scratch_deletes_unreferenced_checkpoints(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(checkpoints, "shared_folder", lambda spark: str(tmp_path))

    @frees_scratch
    def materialize_twice(df):
        return materialize(materialize(df))

    @frees_scratch
    def materialize_then_raise():
        raise KeyError(materialize_twice(spark.range(3)))

    with pytest.raises(KeyError):
        materialize_then_raise()
    assert not list(tmp_path.iterdir())
    assert (
        frees_scratch(
            lambda: materialize_twice(materialize_twice(spark.range(3)))
        )().count()
        == 3
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_settings_are_restored_when_scopes_exit_out_of_order(spark):
    key = "spark.sql.shuffle.partitions"
    first = scoped_settings(spark, {key: 3})
    second = scoped_settings(spark, {key: 5})
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key) == "8"


def test_iteration_discards_all_but_last_checkpoint(spark, monkeypatch):
    discard_calls = []
    original_discard = Checkpoint.discard
    monkeypatch.setattr(
        Checkpoint, "discard", lambda self: discard_calls.append(original_discard(self))
    )

    def decrement(state):
        return state.selectExpr("greatest(id - 1, 0) AS id")

    assert_same_rows(
        run_until_converged(spark.range(10, 11), decrement, "id > 0"), [(0,)]
    )
    assert len(discard_calls) == 2
    with pytest.raises(NotConverged):
        run_until_converged(spark.range(10, 11), decrement, "id > 0", max_steps=9)


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint_dir = shared_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in Checkpoint(spark.range(3)).rows.inputFiles()
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
