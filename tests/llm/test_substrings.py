import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewarden.llm import jobs
from edgewarden.llm.substrings import remove_repeated_spans
from edgewarden.llm.suffix_automaton import (
    Passage,
    SuffixAutomaton,
    find_repeated_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    make_prose,
    split,
)


def expected_kept_words(texts, window=20):
    seen_ngrams, kept_words_by_doc = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return kept_words_by_doc


@settings(deadline=None)
@given(st.text("ab", max_size=30), st.text("abc", max_size=30), st.integers(1, 6))
def test_matching_statistics_match_brute_force(reference, query, limit):
    automaton = SuffixAutomaton([Passage(0, 0, 0, " ".join(reference).encode())])
    automaton = SuffixAutomaton.from_bytes(automaton.to_bytes())
    statistics = automaton.matching_statistics(split(" ".join(query)), limit)
    for end, (length, first_end) in enumerate(statistics, 1):
        lengths = range(min(limit, end) + 1)
        assert length == max(n for n in lengths if query[end - n : end] in reference)
        assert first_end == reference.index(query[end - length : end]) + length - 1


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("ab", max_size=30), max_size=6), st.integers(1, 6))
def test_find_repeated_spans_matches_brute_force(sequences, window):
    texts = dict(enumerate(map(" ".join, sequences)))
    passages = [Passage(doc_id, 0, 7, text.encode()) for doc_id, text in texts.items()]
    spans = find_repeated_spans(passages[::-1] * 2, window)
    removed_positions = {
        (doc_id, i) for doc_id, _, start, end in spans for i in range(start, end)
    }
    for doc_id, kept_words in expected_kept_words(texts, window).items():
        indexed_words = enumerate(split(texts[doc_id]), 7)
        assert [
            word for i, word in indexed_words if (doc_id, i) not in removed_positions
        ] == kept_words


@pytest.mark.parametrize(
    "window, shard_bytes, broadcast_bytes",
    [(20, 1 << 20, 1 << 20), (20, 1 << 20, 0), (20, 1000, 1500), (5, 0, 0)],
)
def test_all_execution_strategies_match_brute_force(
    spark, as_if_large, window, shard_bytes, broadcast_bytes
):
    passage = make_prose(70, 0)
    long_text = make_prose(9000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        apply_random_edits(passage, 1, 0),
        *(
            f"{make_prose(n % 30, n + 5)}\n{passage}  {make_prose(n % 7, n)}"
            for n in range(40)
        ),
        *(apply_random_edits(passage, 2, seed) for seed in range(20)),
        *(make_prose(150, seed, vocabulary=2) for seed in range(12)),
        *(" ".join(passage.split()[:count]) for count in (19, 20, 21)),
        make_prose(3, 99) + f" {make_prose(3, 98)}" * 20,
        long_text,
        apply_random_edits(long_text, 200, 1),
    ]
    texts = dict(enumerate(texts))
    docs = make_docs_df(
        spark, reversed(texts.items()), "doc", "spans", "row", "kept", "n_words"
    )
    options = {"shard_bytes": shard_bytes, "broadcast_bytes": broadcast_bytes}
    rows = collect_by_id(remove_repeated_spans(docs, window=window, **options))
    for doc_id, kept_words in expected_kept_words(texts, window).items():
        row = rows[doc_id]
        assert split(row.kept_text) == kept_words and row.spans == "clash"
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(split(row.text)),
            len(kept_words),
        )
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
        assert row.n_removed or row.kept_text == row.text


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "x\ty a b c\nz"),
        (5, "a b c"),
        (5, "a b c"),
        (6, "d e f"),
        (6, "d e f "),
    ]
    results = remove_repeated_spans(make_docs_df(spark, rows), window=3).collect()
    actual = sorted((row.doc_id or 0, row.kept_text.strip()) for row in results)
    assert actual == [(0, "x\ty z"), (5, "a b c"), (5, "a b c"), (6, ""), (6, "d e f")]
    assert remove_repeated_spans(make_docs_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_dir, sample_texts):
    rows = collect_by_id(jobs.repeated_substrings(spark, small_dir))
    for doc_id, kept_words in expected_kept_words(sample_texts).items():
        n_words = len(split(sample_texts[doc_id]))
        digest = hashlib.sha256(b" ".join(kept_words)).hexdigest()
        assert rows[doc_id][1:] == (n_words, n_words - len(kept_words), digest)
