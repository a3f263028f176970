import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from edgewarden.llm import jobs
from edgewarden.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_docs_df


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-5)
    positions = permutation.positions(range(size))
    assert (
        sorted(positions)
        == permutation.row_numbers(positions).tolist()
        == list(range(size))
    )


def test_permutation_is_pseudorandom_and_depends_on_seed():
    row_numbers = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(row_numbers), seed).positions(row_numbers)
        for seed in (0, 1)
    )
    assert (
        abs(
            np.corrcoef([row_numbers, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15)
    assert large_permutation.row_numbers(
        large_permutation.positions([10**15 - 1])
    ).tolist() == [10**15 - 1]
    with pytest.raises(ValueError):
        large_permutation.positions([-1])


def test_job_assigns_shard_and_slot_by_permuted_rank(spark, small_dir, sample_texts):
    rows = collect_by_id(jobs.shuffled_shards(spark, small_dir))
    positions = FeistelPermutation(len(sample_texts)).positions(
        range(len(sample_texts))
    )
    for doc_id, position in zip(sorted(sample_texts), positions):
        text_bytes = sample_texts[doc_id].encode()
        slot, shard = divmod(position, 16)
        assert rows[doc_id][1:] == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "rows",
            shard,
            slot,
            None,
        )


def test_edge_case_and_duplicate_rows_shard_evenly_regardless_of_partitioning(spark):
    rows = [(doc_id, text) for doc_id in (None, 7, 7) for text in EDGE_CASE_TEXTS]
    docs = make_docs_df(spark, rows, "shard", "place", "partition").selectExpr(
        "*", "map(1, 2) AS tags"
    )
    baseline, repartitioned = (
        assign_shards(df, 5).collect() for df in (docs, docs.repartition(7))
    )
    assert Counter(map(str, baseline)) == Counter(map(str, repartitioned))
    assert sorted(5 * row.slot + row.shard for row in baseline) == list(
        range(len(rows))
    )
    assert all(
        (row.doc_id is None) == (row.row_number >= 2 * len(EDGE_CASE_TEXTS))
        for row in baseline
    )
    assert assign_shards(make_docs_df(spark, [])).count() == 0


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(167))
