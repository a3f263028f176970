from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from edgewarden.llm import jobs
from edgewarden.llm.arrays import Ragged
from edgewarden.llm.count_tree import CountTree
from edgewarden.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_docs_df,
    make_prose,
    split,
    words,
)


def shingles(text):
    tokens = split(text, lower=True)
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, 1) if tokens else 0)
    }


def find_similar_pairs(sets, percent=80):
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            yield a, b


def brute_force_clusters(texts, percent=80):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in find_similar_pairs(sets, percent):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = {
            key: low if value == high else value for key, value in component_ids.items()
        }
    return {(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in texts}


def test_count_tree_prunes_without_false_negatives():
    rng = np.random.default_rng(0)
    pools = rng.integers(-(2**62), 2**62, (30, 100))
    sets = [
        np.sort(rng.choice(pool, rng.integers(80, 100), False))
        for pool in [*pools] * 20
    ]
    tree = CountTree(Ragged.of_lists(pa.array(sets)))
    full_mask = np.ones(600, bool)
    for query in sets[:40]:
        overlaps = [len(np.intersect1d(query, other)) for other in sets]
        sizes = [len(query) + len(other) for other in sets]
        expected = [i for i in range(600) if 9 * overlaps[i] >= 4 * sizes[i]]
        assert sorted(tree.similar(query, Fraction(4, 5), full_mask)[0]) == expected
        assert len(tree.candidates(query, Fraction(4, 5), full_mask)) <= 20


@pytest.fixture(scope="module")
def texts():
    base_text = make_prose(120, 0)
    chain_words = words(400, 1)
    long_text = make_prose(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        *(
            apply_random_edits(
                apply_random_edits(base_text, 2, seed % 9), seed % 3, seed + 50
            )
            for seed in range(60)
        ),
        *(
            apply_random_edits(base_text, 1 + seed % 4, seed + 200)
            for seed in range(40)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(words(count, 3)) for count in (84, 104, 130, 8, 9)),
        *(
            f"{make_prose(60, 4)} {make_prose(seed % 20, seed + 9)}"
            for seed in range(40)
        ),
        long_text,
        apply_random_edits(long_text, 300, 1),
    ]
    return dict(enumerate(texts))


@pytest.mark.parametrize("percent, tile_sets", [(80, 200), (80, 4), (50, 7)])
def test_groups_match_brute_force(spark, as_if_large, texts, percent, tile_sets):
    docs = make_docs_df(spark, texts.items(), "node", "doc", "digest", "component_id")
    groups = near_duplicate_groups(
        docs, threshold=percent / 100, tile_sets=tile_sets
    ).collect()
    assert {row[:3] for row in groups} == brute_force_clusters(texts, percent)
    assert all(row.is_first == (row.doc_id == row.component_id) for row in groups)


def test_join_pairs_and_link_counts_match_brute_force(spark, as_if_large, texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    canonical_ids = {
        a: min(b for b in sets if a == b or set_a and set_a == sets[b])
        for a, set_a in sets.items()
    }
    similar_pairs = list(find_similar_pairs(sets))
    n_links = Counter(doc_id for pair in similar_pairs for doc_id in pair)
    members, pairs = jaccard_join(
        make_docs_df(spark, texts.items(), "class_id", "src"), tile_sets=9
    )
    assert sorted(members.collect()) == [
        (a, len(sets[a]), canonical_ids[a], n_links[a]) for a in sets
    ]
    assert sorted(pairs.collect()) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in similar_pairs
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_join_counts_rows_with_null_and_duplicate_ids(spark):
    text = make_prose(100, 0)
    rows = [(4, text), (4, text), (4, "other"), (None, f"{text} more"), (None, None)]
    members, pairs = jaccard_join(make_docs_df(spark, rows))
    expected = [
        (4, 96, 4, 2),
        (4, 96, 4, 2),
        (4, 1, 4, 0),
        (None, 97, None, 2),
        (None, 0, None, 0),
    ]
    assert Counter(members.collect()) == Counter(expected)
    assert pairs.collect() == [(4, None, 96, 96 / 97)]
    assert all(df.isEmpty() for df in jaccard_join(make_docs_df(spark, [])))


def test_dedup_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = make_prose(100, 0)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (4, "other"),
        (7, apply_random_edits(text, 1, 1)),
        (None, None),
    ]
    deduplicated = drop_near_duplicates(
        make_docs_df(spark, rows, "row", "place")
    ).collect()
    assert sorted((row[:2] for row in deduplicated), key=str) == [
        (4, "other"),
        (4, text),
        (None, None),
    ]
    assert near_duplicate_groups(make_docs_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_dir, sample_texts):
    groups = jobs.near_duplicates(spark, small_dir).collect()
    assert {row[:3] for row in groups} == brute_force_clusters(sample_texts)
