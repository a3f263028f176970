"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. All
counts cover the whole training corpus. The vocabulary stays distributed; tasks receive only a
hash and a class for each individually clustered word, and a bounded number of word counts.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, mix64
from edgewarden.llm.batches import Columns, map_slices, with_computed_columns
from edgewarden.llm.exchange import exchange_classes
from edgewarden.llm.neighbours import BigramCounts
from edgewarden.llm.words import split_words
from edgewarden.plans.checkpoints import Checkpoint, ShuffleCleanupCheckpoint

# Limit the length of seed words and broadcast words so that both sets have a bounded size.
_IS_SHORT = "octet_length(word) <= 48"
_N_SUFFIX_BUCKETS = 512
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score", "perplexity")


def _tokenize_batch(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct tokens and each text's token ids. End-of-text is the empty token."""
    words = split_words(texts, lower=True)
    encoded = words.spellings.to_bytes().dictionary_encode()
    token_ids = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
    )
    distinct = pa.concat_arrays(
        [encoded.dictionary, pa.array([b""], pa.large_binary())]
    )
    return distinct, Ragged(token_ids, lengths_to_offsets(words.counts + 1))


def _previous_tokens(values: np.ndarray) -> np.ndarray:
    """Return each token's predecessor. End-of-text also acts as the next text's start token."""
    return np.roll(values, 1)


def _hashes(words: pa.Array) -> np.ndarray:
    flat = Ragged.of_bytes(words)
    keys = concat_ranges(np.full(len(flat), 256), flat.lengths, 256) + flat.values
    return np.diff(
        lengths_to_offsets(mix64(keys.view(np.uint64)).view(np.int64))[flat.offsets]
    )


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    flat = Ragged.of_bytes(words)
    padded = np.pad(flat.values, (2, 0)).astype(np.uint64)
    last = padded[flat.offsets[1:] + 1]
    second_last = padded[flat.offsets[1:]]
    buckets = (
        mix64(last + 256 * np.where(flat.lengths > 1, second_last, 0))
        % _N_SUFFIX_BUCKETS
    )
    return buckets.astype(np.int64)


class _ClusteringUnits:
    """Maps words to clustering units: one per word in ``hashes``, then one per suffix bucket."""

    def __init__(self, hashes: np.ndarray):
        self._hashes, self._units = np.unique(hashes, return_index=True)
        self.size = len(hashes) + _N_SUFFIX_BUCKETS

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word, falling back to its suffix bucket."""
        hashes = _hashes(words)
        # Search in sorted order for CPU cache locality.
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int64)
        indices[order] = np.searchsorted(self._hashes[:-1], hashes[order])
        suffix_units = self.size - _N_SUFFIX_BUCKETS + _suffix_buckets(words)
        return np.where(
            self._hashes[indices] == hashes, self._units[indices], suffix_units
        )


class ClassModel(NamedTuple):
    """A fitted model. ``vocabulary`` holds each token (``word``, as bytes) and its count ``n``."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    units: _ClusteringUnits
    unit_classes: np.ndarray
    # log10 P(class | previous class), indexed by [previous class, class].
    transitions: np.ndarray
    # Per-class denominator of P(word | class); the numerator is the word's count plus one.
    emission_totals: np.ndarray

    def classes_of(self, words: list[bytes]) -> np.ndarray:
        """Return the class of each lowercased word, including out-of-vocabulary words."""
        return self.unit_classes[self.units.of(pa.array(words, pa.large_binary()))]


def _count_words(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distinct, tokens = _tokenize_batch(batch["text"])
            yield distinct, np.bincount(tokens.values)

    partial_counts = map_slices(texts, count_tokens, "word BINARY, n BIGINT")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _compute_histogram(
    df: DataFrame, to_bins: Callable[[pa.Array], np.ndarray], n_bins: int
) -> np.ndarray:
    """Map the only column of ``df`` to bins in ``[0, n_bins)`` and return the count per bin."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_bins, np.int64)
        for batch in batches:
            np.add.at(counts, to_bins(batch[0]), 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    bins, totals = (
        map_slices(df, count, "cell INT, n BIGINT").groupBy("cell").sum("n").toArrow()
    )
    histogram = np.zeros(n_bins, np.int64)
    histogram[bins.to_numpy()] = totals.to_numpy()
    return histogram


def _select_clustering_units(
    vocabulary: DataFrame, n_seeds: int, min_count: int
) -> tuple[_ClusteringUnits, np.ndarray]:
    """Return the units and their initial groups: one per seed word, the rest by suffix bucket."""
    candidates = vocabulary.filter(f"octet_length(word) > 0 AND {_IS_SHORT}")
    top_words = candidates.orderBy(F.desc("n"), "word").take(n_seeds)
    seeds = _hashes(pa.array([b"", *(bytes(row.word) for row in top_words)]))

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ((_hashes(batch[0]), _suffix_buckets(batch[0])) for batch in batches)

    frequent_words = vocabulary.filter(F.col("n") >= min_count).select("word")
    word_keys = map_slices(
        frequent_words, compute_keys, "hash BIGINT, ending SMALLINT"
    ).toArrow()
    hashes, buckets = (column.to_numpy() for column in word_keys.sort_by("hash"))
    is_non_seed = ~np.isin(hashes, seeds)
    suffix_groups = len(seeds) + np.append(
        buckets[is_non_seed], np.arange(_N_SUFFIX_BUCKETS)
    )
    return _ClusteringUnits(np.append(seeds, hashes[is_non_seed])), np.append(
        np.arange(len(seeds)), suffix_groups
    )


def fit_class_model(
    docs: DataFrame,
    *,
    n_classes: int = 64,
    clustered_words: int = 1000,
    min_count: int = 20,
    tolerance: float = 1e-4,
) -> ClassModel:
    """Count all tokens and bigrams in the ``text`` column and fit classes by exchange clustering.

    Classes are initialized from a small bigram matrix over the ``clustered_words`` most frequent
    words (ties broken lexicographically) and the suffix buckets of all others. Distributed passes
    then individually reassign those words and every word seen at least ``min_count`` times, with
    no cap on their number. Rarer words are reassigned by suffix bucket, which also gives
    out-of-vocabulary words a class. Clustering identifies words by 64-bit hashes.
    Both factors use add-one smoothing, and each class reserves one count for unseen words.

    Null text is treated as empty, duplicate rows all count, and empty input gives a uniform model.
    """
    texts = docs.select("text")
    vocabulary = ShuffleCleanupCheckpoint(
        _count_words(texts), n_tokens="coalesce(sum(n), 0)"
    )
    units, groups = _select_clustering_units(
        vocabulary.rows, clustered_words, min_count
    )

    def to_unit_ids(column: pa.Array) -> np.ndarray:
        distinct, tokens = _tokenize_batch(column)
        return units.of(distinct)[tokens.values]

    with BigramCounts(
        texts, to_unit_ids, units.size, vocabulary.metrics["n_tokens"]
    ) as bigrams:
        group_bigrams = bigrams.class_counts(groups, groups.max() + 1)
        initial_classes = exchange_classes(group_bigrams, n_classes, tolerance)[groups]
        classes, class_bigrams = bigrams.exchange(initial_classes, n_classes, tolerance)
    words = vocabulary.rows.select("word")
    words_per_class = _compute_histogram(
        words, lambda batch: classes[units.of(batch)], n_classes
    )
    return ClassModel(
        vocabulary.rows,
        vocabulary.metrics["n_tokens"],
        vocabulary.count,
        units,
        classes,
        np.log10((class_bigrams + 1) / (class_bigrams + 1).sum(axis=1, keepdims=True)),
        class_bigrams.sum(axis=0) + words_per_class + 1,
    )


def _frequent_word_condition(vocabulary: DataFrame, limit: int) -> str:
    """Return a SQL predicate matching at most ``limit`` of the most frequent short words."""
    histogram = (
        vocabulary.filter(_IS_SHORT)
        .groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .take(limit)
    )
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoffs = [row.n for row, total in zip(histogram, running_totals) if total <= limit]
    return f"n >= {cutoffs[-1]} AND {_IS_SHORT}" if cutoffs else "false"


def _score_frequent_words(
    df: DataFrame, model: ClassModel, frequent_words: DataFrame
) -> DataFrame:
    """Add partial scores for ``text`` using ``frequent_words``, and list its ``rare_words``."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(frequent_words.toArrow())
    units = model.units
    unit_classes = model.unit_classes
    transition_scores = model.transitions - np.log10(model.emission_totals)

    def make_scorer() -> Callable:
        words = broadcast_vocab.value["word"].combine_chunks().cast(pa.large_binary())
        counts = np.append(broadcast_vocab.value["n"].to_numpy(), 0)

        def score_batch(texts: pa.Array) -> Columns:
            distinct, tokens = _tokenize_batch(texts)
            classes = unit_classes[units.of(distinct)][tokens.values]
            train_counts = counts[pc.index_in(distinct, words).fill_null(-1).to_numpy()]
            is_rare = (train_counts == 0)[tokens.values]
            n_rare, count_part, class_part = (
                Ragged(values, tokens.offsets).sums()
                for values in (
                    is_rare.astype(np.int64),
                    np.log10(train_counts + 1)[tokens.values],
                    transition_scores[_previous_tokens(classes), classes],
                )
            )
            rare_words = distinct.take(tokens.values[is_rare])
            rare_by_text = pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), rare_words
            )
            return (
                tokens.lengths,
                tokens.lengths - n_rare,
                count_part,
                class_part,
                rare_by_text,
            )

        return score_batch

    partial_schema = "count_part DOUBLE, class_part DOUBLE, rare_words ARRAY<BINARY>"
    return with_computed_columns(
        df, make_scorer, f"n_tokens BIGINT, n_known BIGINT, {partial_schema}", "text"
    )


def score_documents(
    docs: DataFrame,
    model: ClassModel,
    *,
    keep: tuple[str, ...] = ("doc_id",),
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Return ``keep`` plus ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``perplexity``.

    ``score`` is the log10 probability of the whole text under the model, ``base_score`` is the same
    under an add-one unigram model, and ``n_known`` counts the tokens seen in training. Up to
    ``broadcast_words`` frequent words are broadcast to avoid join skew, and the rest are looked up
    with a join. This setting does not affect the results.

    Null or empty text has only the end-of-text token. Each row is scored independently, regardless
    of id or length, and empty input gives empty output. Columns not in ``keep`` are dropped, as are
    those in ``keep`` whose names collide with the output columns.
    """
    is_frequent = _frequent_word_condition(model.vocabulary, broadcast_words)
    passthrough = F.struct(
        *(name for name in keep if name not in _SCORE_COLUMNS)
    ).alias("kept")
    partial_scores = _score_frequent_words(
        docs.select(passthrough, "text"), model, model.vocabulary.filter(is_frequent)
    )
    partial_scores = Checkpoint(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.rows.selectExpr("row", "explode(rare_words) AS word")
        .join(model.vocabulary.filter(f"NOT ({is_frequent})"), "word")
        .groupBy("row")
        .agg(F.expr("count(*) AS rare_known"), F.expr("sum(log10(n + 1)) AS rare_part"))
    )
    count_part = "count_part + coalesce(rare_part, 0)"
    scores = partial_scores.rows.join(rare_scores, "row", "left").selectExpr(
        "kept.*",
        "n_tokens",
        "n_known + coalesce(rare_known, 0) AS n_known",
        f"{count_part} - n_tokens * log10({model.n_tokens + model.n_distinct + 1}) AS base_score",
        f"{count_part} + class_part AS score",
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
