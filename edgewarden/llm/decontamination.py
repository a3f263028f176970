"""Benchmark contamination detection in a corpus, using word-level Wu-Manber search."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.llm.arrays import SPANS_TYPE, Ragged, flatten_spans, group_spans_by_row
from edgewarden.llm.batches import Columns, with_computed_columns
from edgewarden.llm.sieve import split_by_bloom_filter
from edgewarden.llm.words import PUNCTUATION, Words, split_words
from edgewarden.llm.wu_manber import WuManber
from edgewarden.plans.checkpoints import ShuffleCleanupCheckpoint
from edgewarden.plans.joins import salted_join

_MATCHES_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, hit_spans {SPANS_TYPE}, item_ids ARRAY<STRING>"
)
_TEXT_KEY = "unhex(sha2(row.text, 256)) AS text_key"


class _WindowIndex:
    """An index of sliding windows over benchmark items, encoded as sequences of word ids.

    Each window length has its own matcher, so short items do not reduce the others' shift distance.
    """

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].to_pylist()
        words = split_words(items["text"].combine_chunks(), PUNCTUATION, lower=True)
        encoded = words.spellings.to_bytes().dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        self._searches: list[tuple[WuManber, Ragged]] = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            starts = words.run_starts(length).take(item_indices)
            windows = word_ids[starts.values[:, None] + np.arange(length)]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            postings = np.unique(
                [pattern_ids.ravel(), item_indices[starts.row_numbers()]], axis=1
            )
            items_by_pattern = Ragged.of_rows(postings[1], postings[0], len(patterns))
            self._searches.append((WuManber(patterns), items_by_pattern))

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield match starts, match ends and ``(text, item)`` pairs for each window length."""
        vocab_indices = pc.index_in(words.spellings.to_bytes(), self._vocabulary)
        word_ids = vocab_indices.fill_null(len(self._vocabulary)).to_numpy()
        for matcher, items_by_pattern in self._searches:
            starts, patterns = matcher.find(word_ids)
            texts = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.offsets[texts + 1]
            texts, patterns = np.unique([texts[in_bounds], patterns[in_bounds]], axis=1)
            items = items_by_pattern.take(patterns)
            pairs = np.column_stack([np.repeat(texts, items.lengths), items.values])
            yield starts[in_bounds], starts[in_bounds] + matcher.length, np.unique(
                pairs, axis=0
            )

    def search(
        self, texts: pa.Array, known_spans: pa.Array, known_items: pa.Array
    ) -> Columns:
        """Search ``texts`` and merge the hits with those from other benchmark partitions."""
        words = split_words(texts, PUNCTUATION, lower=True)
        spans = [flatten_spans(known_spans, words.offsets)]
        items_by_text = defaultdict(set)
        for starts, ends, pairs in self._occurrences(words):
            spans.append((starts, ends))
            for text_index, item_index in pairs.tolist():
                items_by_text[text_index].add(self._item_ids[item_index])
        item_ids = [
            sorted({*(known_ids or ()), *items_by_text.get(text_index, ())} - {None})
            for text_index, known_ids in enumerate(known_items.to_pylist())
        ]
        hit_spans, n_hit = group_spans_by_row(
            *map(np.concatenate, zip(*spans)), words.offsets
        )
        return words.counts, n_hit, hit_spans, item_ids


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more tables of about ``part_bytes`` each."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_parts = math.ceil(total_bytes / part_bytes)
    for part in range(n_parts):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_parts) == part
        ).toArrow()


def _search_benchmark_partition(
    df: DataFrame, items: pa.Table, window: int
) -> DataFrame:
    """Search each ``row.text`` for ``items`` and merge the results with the row's known hits."""
    broadcast_items = df.sparkSession.sparkContext.broadcast(items)
    inputs = ("row.text", "known_spans", "known_items")
    results = with_computed_columns(
        df,
        lambda: _WindowIndex(broadcast_items.value, window).search,
        _MATCHES_SCHEMA,
        *inputs,
    )
    return results.drop("known_spans", "known_items")


def _join_known_hits(rows: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """Left join ``hits`` on the text hash. Only rows that pass a Bloom filter are shuffled."""
    if hits is None:
        null_columns = F.lit(None).cast(SPANS_TYPE), F.lit(None).cast("ARRAY<STRING>")
        return rows.select("row", *null_columns).toDF(
            "row", "known_spans", "known_items"
        )
    candidates, unmatched = split_by_bloom_filter(
        rows.selectExpr("row", _TEXT_KEY), hits, ["text_key"]
    )
    joined = salted_join(candidates, hits, "text_key", "left", spread=None)
    return joined.drop("text_key").unionByName(_join_known_hits(unmatched))


def _merge_hits(
    results: DataFrame, previous: ShuffleCleanupCheckpoint | None
) -> ShuffleCleanupCheckpoint:
    """Merge new and previous hits into a checkpoint of one row per text, replacing ``previous``."""
    hits = results.filter("n_hit > 0").selectExpr(
        _TEXT_KEY, "hit_spans AS known_spans", "item_ids AS known_items"
    )
    if previous is None:
        return ShuffleCleanupCheckpoint(hits.distinct())
    aggregates = (
        F.flatten(F.collect_set(name)).alias(name) for name in hits.columns[1:]
    )
    with previous:
        return ShuffleCleanupCheckpoint(
            hits.unionByName(previous.rows).groupBy("text_key").agg(*aggregates)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    part_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to ``docs``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Any
    ``window`` consecutive words of a benchmark item match; shorter items must match in full.
    ``hit_spans`` are the maximal half-open ranges of matched word positions, ``n_hit`` counts the
    words they cover, and ``item_ids`` lists the matched items as sorted strings.

    The benchmark (``item_id``, ``text``) is sized and broadcast in partitions of about
    ``part_bytes`` of text, with one corpus scan each. A single partition needs no shuffle. With
    several, only the hits are checkpointed, and the last scan joins them back to their documents.

    Null or empty text has no words, in either table. Items are deduplicated, and an item with a
    null id still matches but is not listed. Each row of ``docs`` is checked independently,
    regardless of id or length. An empty benchmark matches nothing. Existing columns with the same
    names as the output columns are overwritten.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    input_docs = docs.drop("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    rows = input_docs.select(F.struct("*").alias("row"))
    texts = _join_known_hits(input_docs.select(F.struct("text").alias("row")))
    partitions = _partition_benchmark(benchmark, part_bytes)
    items, hits = next(partitions), None
    for next_items in partitions:
        hits = _merge_hits(_search_benchmark_partition(texts, items, window), hits)
        items = next_items
    results = _search_benchmark_partition(
        _join_known_hits(rows, hits and hits.rows), items, window
    )
    return results.selectExpr("row.*", "* EXCEPT (row)", "n_hit > 0 AS contaminated")
