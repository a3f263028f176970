import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from edgewarden.llm import jobs
from edgewarden.llm.decontamination import find_contamination
from edgewarden.llm.wu_manber import WuManber
from edgewarden.plans import checkpoints
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_docs_df, make_prose


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def make_brute_force_search(items):
    ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        tokens = tokenize(item)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            ids_by_ngram[tuple(tokens[start : start + 10])].add(item_id)

    def search(text):
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if ids := ids_by_ngram.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        return len(tokens), len(hit_positions), sorted(map(str, matched_ids - {None}))

    return search


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_wu_manber_finds_every_occurrence(length):
    text = np.random.default_rng(length).integers(0, 3, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[::97], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*WuManber(patterns).find(text))) == list(map(tuple, expected))
    assert not len(WuManber(patterns).find(text[: length - 1])[0])


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_edge_cases_match_brute_force_for_any_benchmark_part_size(spark, part_bytes):
    item = make_prose(30, 1)
    items = [
        (10, item),
        (9, item),
        (9, item),
        (2, "ONE"),
        (3, None),
        (4, "?!"),
        (None, "汉字かな"),
    ]
    fragments = [" ".join(item.split()[:5]), " ".join(item.split()[5:14])]
    long_text = f"{make_prose(400_000, 2)} {item}"
    texts = [
        *EDGE_CASE_TEXTS,
        *fragments,
        item,
        item.upper().replace(" ", ",\n"),
        long_text,
    ]
    rows = [*enumerate(texts), (None, item), (3, "one")]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    docs = make_docs_df(spark, rows, "row", "n_hit", "known_spans")
    results = find_contamination(docs, benchmark, part_bytes=part_bytes).collect()
    assert len(results) == len(rows)
    search = make_brute_force_search(items)
    for row in results:
        assert (row.n_words, row.n_hit, row.item_ids) == search(row.text)
        assert row.n_hit == sum(end - start for start, end in row.hit_spans)
        assert row.contaminated == (row.n_hit > 0) and row.row == "clash"


def test_only_hits_are_checkpointed_between_benchmark_parts(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(checkpoints, "shared_folder", lambda spark: str(tmp_path))
    items = [(seed, make_prose(12, seed)) for seed in range(9)]
    leaked_text = " ".join(item for _, item in items)
    docs = make_docs_df(
        spark,
        enumerate(
            [leaked_text] * 50 + [make_prose(2000, seed) for seed in range(10, 60)]
        ),
    )
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    grouped = find_contamination(docs, benchmark, part_bytes=250).groupBy(
        "hit_spans", "item_ids"
    )
    assert sorted(grouped.count().collect()) == [
        ([], [], 50),
        ([(0, 108)], list("012345678"), 50),
    ]
    (checkpoint_path,) = tmp_path.iterdir()
    assert spark.read.parquet(str(checkpoint_path)).count() == 1


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id BIGINT, text STRING")
    assert find_contamination(make_docs_df(spark, [(1, "a b")]), benchmark).first()[
        2:4
    ] == (2, 0)
    assert find_contamination(make_docs_df(spark, []), benchmark).count() == 0


def test_job_matches_brute_force(spark, small_dir, sample_texts):
    search = make_brute_force_search(
        jobs.read_corpus_table(spark, small_dir, "benchmark").collect()
    )
    rows = collect_by_id(jobs.benchmark_contamination(spark, small_dir))
    assert any(row.contaminated for row in rows.values())
    for doc_id, text in sample_texts.items():
        n_words, n_hit, item_ids = search(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[doc_id][1:] == (n_words, n_hit, len(item_ids), digest, n_hit > 0)
