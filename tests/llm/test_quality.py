import re
from collections import Counter

import pytest

from edgewarden.llm import jobs
from edgewarden.llm.quality import Rule, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_prose,
    split,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_chars = len(b"".join(words).decode())
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    repetitive_texts = [
        make_prose(count, count, vocabulary=2) for count in (8, 9, 30, 90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a\n \na\n \na \n#|",
        "z " * 9,
        make_prose(150_000, 1),
    ]
    rows = collect_by_id(
        apply_quality_rules(
            make_docs_df(spark, enumerate(texts), "words", "n", "at", "kept")
        )
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            rows[doc_id][name] for name in COUNT_COLUMNS
        ) == brute_force_counts(text)
    assert rows[0].failed_rules == ["word_count"] and rows[0].kept is False
    assert rows[0].words == "clash"


def test_job_matches_brute_force(spark, small_dir, sample_texts):
    rows = collect_by_id(jobs.quality_verdicts(spark, small_dir))
    for doc_id, text in sample_texts.items():
        row = rows[doc_id]
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force_counts(text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_filter_results_agree_with_quality_labels(spark, medium_dir):
    labels = jobs.read_corpus_table(spark, medium_dir, "labels")
    joined = jobs.quality_verdicts(spark, medium_dir).join(labels, "doc_id")
    results = joined.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(results.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.3


def test_bounds_are_inclusive_and_every_row_is_evaluated(spark):
    docs = make_docs_df(spark, [(None, "a# b"), (1, "a# b#"), (1, "a# b#"), (2, "#")])
    results = apply_quality_rules(
        docs, [Rule("symbols_per_word", at_most=0.5, from_words=2)]
    )
    assert [row.kept for row in results.collect()] == [True, False, False, True]
    assert apply_quality_rules(docs, []).filter("kept").count() == 4
    assert apply_quality_rules(make_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        apply_quality_rules(docs, [Rule("unheard_of", at_most=1)])


def test_plan_has_no_python_udf_or_shuffle_and_splits_once(spark, small_dir):
    filtered = apply_quality_rules(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).filter("kept")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("split(") == 1
