from collections import Counter
from math import log10

import numpy as np
import pytest

from edgewarden.llm import exchange, jobs, neighbours
from edgewarden.llm.class_model import fit_class_model, score_documents
from edgewarden.llm.exchange import (
    find_best_moves,
    class_counts,
    exchange_classes,
    log_likelihood,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, make_prose, split


def tokens(text):
    return [*split(text, lower=True), b""]


def test_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).poisson(3, (14, 14)) ** 2
    classes = exchange_classes(bigrams, 4, tolerance=1e-12)
    final_likelihood = log_likelihood(class_counts(bigrams, classes, 4))
    assert classes[0] == 0 and classes[1:].min() > 0
    for word, target in np.ndindex(13, 3):
        reassigned = np.where(np.arange(14) == word + 1, target + 1, classes)
        assert (
            log_likelihood(class_counts(bigrams, reassigned, 4))
            <= final_likelihood + 1e-6
        )


def test_words_with_same_contexts_share_a_class(spark):
    texts = [
        f"{a} {b} {c}"
        for a in ("a", "the")
        for b in ("cat", "dog")
        for c in ("ran", "sat")
    ]
    model = fit_class_model(make_docs_df(spark, enumerate(texts)), n_classes=4)
    classes = model.classes_of([b"a", b"cat", b"ran", b"the", b"dog", b"sat"]).tolist()
    assert classes[:3] == classes[3:] and sorted(classes[:3]) == [1, 2, 3]


def test_best_move_gains_match_recomputed_likelihood():
    rng = np.random.default_rng(0)
    sequence = rng.integers(14, size=200)
    classes = rng.integers(1, 4, 14)
    bigrams = np.bincount(14 * np.roll(sequence, 1) + sequence, minlength=196).reshape(
        14, 14
    )
    one_hot = np.eye(4)[classes]
    class_bigrams = class_counts(bigrams, classes, 4)
    moves = find_best_moves(
        bigrams @ one_hot,
        bigrams.T @ one_hot,
        bigrams.diagonal(),
        classes,
        class_bigrams,
    )
    for word, (target, gain) in enumerate(zip(*moves)):
        candidates = (
            np.where(np.arange(14) == word, class_id, classes) for class_id in (1, 2, 3)
        )
        likelihoods = [
            log_likelihood(class_counts(bigrams, candidate, 4))
            for candidate in candidates
        ]
        assert (
            likelihoods[target - 1]
            == pytest.approx(log_likelihood(class_bigrams) + gain)
            == max(likelihoods)
        )


def test_less_frequent_words_are_classified_by_context(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_TOKENS", 20_000)
    # The synthetic words share a suffix, so only their context distinguishes them.
    nouns, verbs = ([f"{i}{pos_tag}ing" for i in range(800)] for pos_tag in "nv")
    texts = [
        *(f"the {noun} fell" for noun in nouns),
        *(f"we {verb} it" for verb in verbs),
    ] * 20
    model = fit_class_model(make_docs_df(spark, enumerate(texts)), n_classes=7)
    noun_classes, verb_classes = (
        model.classes_of([w.encode() for w in words]) for words in (nouns, verbs)
    )
    assert set(noun_classes).isdisjoint(verb_classes)


def test_scores_match_brute_force_for_any_broadcast_limit(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        make_prose(100_000, 1, vocabulary=300),
        make_prose(300, 2),
    ]
    model = fit_class_model(
        make_docs_df(spark, enumerate(train_texts)), n_classes=5, clustered_words=20
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    eval_texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "one unseen",
        train_texts[-2],
        make_prose(300, 3),
    ]
    vocabulary = list(
        {*counts, *(token for text in eval_texts for token in tokens(text))}
    )
    class_by_token = dict(zip(vocabulary, model.classes_of(vocabulary).tolist()))

    def get_transitions(text):
        return [
            (class_by_token[a], class_by_token[b], b)
            for a, b in zip([b"", *tokens(text)], tokens(text))
        ]

    class_bigrams = Counter(
        transition[:2] for text in train_texts for transition in get_transitions(text)
    )
    class_totals = Counter(class_by_token[token] for token in counts.elements())
    class_vocab_sizes = Counter(map(class_by_token.get, counts))
    docs = make_docs_df(spark, [(None, text) for text in eval_texts], "row", "score")
    for limit in (0, 50, 10_000):
        rows = score_documents(
            docs, model, keep=("text", "row"), broadcast_words=limit
        ).collect()
        assert len(rows) == len(eval_texts)
        for row in rows:
            frequencies = [counts[token] for token in tokens(row.text)]
            base_score = sum(
                log10((n + 1) / (counts.total() + len(counts) + 1)) for n in frequencies
            )
            score = sum(
                log10((class_bigrams[a, b] + 1) / (class_totals[a] + 5))
                + log10(
                    (counts[word] + 1) / (class_totals[b] + class_vocab_sizes[b] + 1)
                )
                for a, b, word in get_transitions(row.text)
            )
            assert row[2:6] == pytest.approx(
                (len(frequencies), sum(map(bool, frequencies)), base_score, score)
            )


def test_empty_tables(spark):
    model = fit_class_model(make_docs_df(spark, []), n_classes=10)
    assert score_documents(make_docs_df(spark, []), model).count() == 0
    assert score_documents(make_docs_df(spark, [(1, "a b")]), model).first() == (
        1,
        3,
        0,
        0,
        -3,
        10,
    )


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, small_dir, sample_texts
):
    rows = jobs.language_model_scores(spark, small_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(sample_texts) > len(held_out) > 0
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)


@pytest.mark.parametrize("n_tokens", [300, 30_000])
def test_pruning_skips_words_and_matches_exhaustive_search(monkeypatch, n_tokens):
    rng = np.random.default_rng(0)
    true_classes = np.cumsum(rng.choice([0, 1, 1, 1, 2], n_tokens)) % 5
    sequence = true_classes + 5 * rng.integers(40, size=n_tokens)
    bigrams = np.bincount(
        200 * np.roll(sequence, 1) + sequence, minlength=200**2
    ).reshape(200, 200)
    classes = np.append(rng.integers(1, 6, 20), 1 + np.arange(20, 200) % 5)
    one_hot = np.eye(6)[classes]
    class_bigrams = class_counts(bigrams, classes, 6)
    inputs = (
        bigrams @ one_hot,
        bigrams.T @ one_hot,
        bigrams.diagonal(),
        classes,
        class_bigrams,
    )
    evaluated = []
    exhaustive_search = exchange._try_every_class
    monkeypatch.setattr(
        exchange,
        "_try_every_class",
        lambda *a: evaluated.extend(a[3]) or exhaustive_search(*a),
    )
    assert np.array_equal(find_best_moves(*inputs), exhaustive_search(*inputs))
    assert 0 < len(evaluated) < 150


def make_cyclic_word_inputs(n_classes, classes):
    """Build ``find_best_moves`` arguments where each true class is followed only by the next."""
    true_classes = np.arange(len(classes)) % n_classes
    bigrams = 3.0 * ((true_classes[:, None] + 1) % n_classes == true_classes)
    one_hot = np.eye(n_classes + 1)[classes]
    class_bigrams = class_counts(bigrams, classes, n_classes + 1)
    return (
        bigrams @ one_hot,
        bigrams.T @ one_hot,
        bigrams.diagonal(),
        classes,
        class_bigrams,
    )


def test_pruning_skips_converged_words_with_sparse_class_bigrams(monkeypatch):
    classes = 1 + np.arange(400) % 8
    evaluated = []
    exhaustive_search = exchange._try_every_class
    monkeypatch.setattr(
        exchange,
        "_try_every_class",
        lambda *a: evaluated.extend(a[3]) or exhaustive_search(*a),
    )
    targets, gains = find_best_moves(*make_cyclic_word_inputs(8, classes))
    assert np.array_equal(targets, classes) and not gains.any()
    assert not evaluated


def test_pruning_limits_candidate_classes_for_misassigned_words(monkeypatch):
    true_classes = 1 + np.arange(1500) % 30
    inputs = make_cyclic_word_inputs(
        30, np.append(np.roll(true_classes[:300], 7), true_classes[300:])
    )
    expected = exchange._try_every_class(*inputs)
    call_sizes, n_log_n = [], exchange._n_log_n
    monkeypatch.setattr(
        exchange, "_n_log_n", lambda n: call_sizes.append(n.size) or n_log_n(n)
    )
    moves = find_best_moves(*inputs)
    assert np.array_equal(moves, expected) and np.array_equal(moves[0], true_classes)
    assert sum(call_sizes) < 30 * len(true_classes)
