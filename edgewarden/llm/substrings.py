"""Exact substring deduplication using sharded suffix automata, keeping the first occurrence.

Matching every document against every shard's automaton would be quadratic, so each window of words
is first routed to the only shard that can contain an earlier copy of it:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter n-grams. Equal windows have
   equal anchors, so a window whose anchor occurs nowhere else is unique.
2. A shared anchor is assigned to the shard of its *owner*, the first document that contains it.
   Consecutive windows routed to the same shard form a passage.
3. Owner passages of the hottest shards, up to a size limit, are built into automata and broadcast.
   Those shards hold the large duplicate groups, and their passages are matched map-side.
4. Unresolved passages are shuffled by shard, and each task builds the shard's automaton
   incrementally as it matches them. Oversized shards are split by individual window.

Hashes are used only for routing; the automata compare the actual words, so the result is exact.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.llm.arrays import SPANS_TYPE, Ragged, flatten_spans, group_spans_by_row
from edgewarden.llm.batches import (
    Columns,
    batch_rows,
    map_slices,
    iter_tuples,
    with_computed_columns,
)
from edgewarden.llm.ordering import DOC_KEY, doc_key_columns, pack_documents
from edgewarden.llm.sieve import split_by_bloom_filter
from edgewarden.llm.suffix_automaton import (
    Passage,
    SuffixAutomaton,
    find_repeated_spans,
)
from edgewarden.llm.words import rolling_hashes, split_words
from edgewarden.plans.checkpoints import Checkpoint, ShuffleCleanupCheckpoint

# A long owner document gets one shard per chunk of this many words.
_WORDS_PER_CHUNK = 2048
# Maximum number of hot shards considered for broadcast.
_MAX_BROADCAST_SHARDS = 2000
# Size of the per-task cache of emitted windows, used to resolve their duplicates map-side.
_CACHE_BYTES = 8 * 1024 * 1024
_POSITION_SCHEMA = "doc BIGINT, twin BIGINT, start BIGINT"
_RESULT_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")


def _find_anchors(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return one row per run of consecutive windows (``first`` to ``last``) sharing an anchor."""
    ngrams_per_window = window - anchor_words + 1

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"])
            windows = words.run_starts(window)
            if not len(windows.values):
                continue
            hashes = rolling_hashes(words.hashes(), anchor_words)
            sort_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
            min_keys = sort_keys[: len(hashes) - ngrams_per_window + 1].copy()
            for offset in range(1, ngrams_per_window):
                np.minimum(
                    min_keys, sort_keys[offset : offset + len(min_keys)], out=min_keys
                )
            anchor_pos = (min_keys[windows.values] & 0xFFFFFFFF).view(np.int64)
            firsts = np.flatnonzero(np.diff(anchor_pos, prepend=-1))
            lasts = np.append(firsts[1:], len(anchor_pos)) - 1
            rows = np.searchsorted(windows.offsets, firsts, "right") - 1
            row_offsets = windows.offsets[rows]
            doc_keys = (batch[name].take(rows) for name in DOC_KEY)
            yield hashes[anchor_pos[firsts]].view(
                np.int64
            ), *doc_keys, firsts - row_offsets, lasts - row_offsets

    return map_slices(
        texts,
        compute_anchors,
        "anchor BIGINT, doc BIGINT, twin BIGINT, first INT, last INT",
    )


def _route_windows_to_shards(
    texts: DataFrame, window: int, anchor_words: int
) -> Checkpoint:
    """Map window ranges to shards for each document with shared anchors."""
    with Checkpoint(_find_anchors(texts, window, anchor_words)) as anchors:
        shard_expr = f"xxhash64(min(doc), min(first) DIV {_WORDS_PER_CHUNK}) AS shard"
        agg_exprs = map(F.expr, ("count(*) AS n", "min(doc) AS owner", shard_expr))
        owners_df = (
            anchors.rows.groupBy("anchor").agg(*agg_exprs).filter("n > 1").drop("n")
        )
        with ShuffleCleanupCheckpoint(owners_df) as shared_anchors:
            route_expr = "struct(first, last, shard, doc = owner AS is_owner)"
            return ShuffleCleanupCheckpoint(
                anchors.rows.join(shared_anchors.rows, "anchor")
                .groupBy(*DOC_KEY)
                .agg(F.expr(f"sort_array(collect_set({route_expr})) AS routes"))
            )


def _passages(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Extract a passage for each maximal run of consecutive windows routed to the same shard."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc, text_hash, text, doc_routes in zip(*batch.columns):
                words = text.as_buffer().to_pybytes().split()
                first, last, shard, is_owner = map(
                    np.asarray, doc_routes.values.flatten()
                )
                breaks = 1 + np.flatnonzero(
                    (shard[1:] != shard[:-1]) | (first[1:] > last[:-1] + 1)
                )
                for begin, end in zip([0, *breaks], [*breaks, len(first)]):
                    passage_text = b" ".join(
                        words[first[begin] : last[end - 1] + window]
                    )
                    position = doc.as_py(), text_hash.as_py(), int(first[begin])
                    yield int(shard[begin]), bool(
                        is_owner[begin]
                    ), *position, passage_text

    schema = f"shard BIGINT, is_owner BOOLEAN, {_POSITION_SCHEMA}, text BINARY"
    routed_df = split_by_bloom_filter(texts, routes, DOC_KEY).candidates.join(
        routes, DOC_KEY
    )
    return map_slices(
        routed_df, lambda batches: batch_rows(extract_passages(batches)), schema
    )


def _build_hot_shard_automata(
    passages: DataFrame, shards: DataFrame, byte_budget: int
) -> dict[int, bytes]:
    """Build serialized automata for the hottest shards from up to ``byte_budget`` of owner text."""
    ranked_df = shards.filter(F.col("owned") <= byte_budget).orderBy(
        F.expr("owned - demand"), "shard"
    )
    hot_shards = []
    for row in ranked_df.take(_MAX_BROADCAST_SHARDS):
        if row.owned <= byte_budget:
            hot_shards.append((row.shard,))
            byte_budget -= row.owned
    hot_shards_df = F.broadcast(
        passages.sparkSession.createDataFrame(hot_shards, "shard BIGINT")
    )
    passages_by_shard = defaultdict(list)
    for shard, _, *fields in (
        passages.filter("is_owner").join(hot_shards_df, "shard").collect()
    ):
        passages_by_shard[shard].append(Passage(*fields[:-1], bytes(fields[-1])))
    return {
        shard: SuffixAutomaton(group).to_bytes()
        for shard, group in passages_by_shard.items()
    }


def _match_by_broadcast(
    passages: DataFrame, automata: dict[int, bytes], window: int
) -> DataFrame:
    """Match passages against the broadcast ``automata`` and route the remainder to their shards.

    Each output row is either an unresolved passage or, if its text is null, a span to remove.
    """
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)

    def match_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        automaton_cache: dict[int, SuffixAutomaton] = {}
        seen, seen_bytes = {}, 0
        for shard, is_oversized, *fields in iter_tuples(batches):
            passage = Passage(*fields)
            doc, text_hash, start, text = passage
            words = text.split()
            spans, unresolved_starts = [], range(start, start + len(words) - window + 1)
            if shard in broadcast_automata.value:
                if shard not in automaton_cache:
                    automaton_cache[shard] = SuffixAutomaton.from_bytes(
                        broadcast_automata.value[shard]
                    )
                spans, unresolved_starts = automaton_cache[shard].match(passage, window)
            for first, last in _iter_consecutive_ranges(
                unresolved_starts, singly=is_oversized
            ):
                segment = b" ".join(words[first - start : last - start + window])
                if seen.get(segment, (doc, text_hash, first)) < (doc, text_hash, first):
                    spans.append((first, last + window))
                    continue
                if seen_bytes > _CACHE_BYTES:
                    seen, seen_bytes = {}, 0
                seen[segment], seen_bytes = (doc, text_hash, first), seen_bytes + len(
                    segment
                )
                target_shard = (
                    xxhash.xxh3_64_intdigest(segment) >> 1 if is_oversized else shard
                )
                yield target_shard, doc, text_hash, first, last + window, segment
            yield from (
                (doc ^ text_hash, doc, text_hash, *span, None) for span in spans
            )

    schema = f"shard BIGINT, {_POSITION_SCHEMA}, end BIGINT, text BINARY"
    input_df = passages.select("shard", "is_crowded", *Passage._fields)
    return map_slices(
        input_df, lambda batches: batch_rows(match_passages(batches)), schema
    )


def _iter_consecutive_ranges(
    starts: range | list[int], singly: bool
) -> Iterator[tuple[int, int]]:
    """Yield ``(first, last)`` per run of consecutive integers, or per integer if ``singly``."""
    first = None
    for i, start in enumerate(starts):
        first = start if first is None else first
        if singly or i + 1 == len(starts) or starts[i + 1] > start + 1:
            yield first, start
            first = None


def _match_by_shard(routed_df: DataFrame, window: int) -> DataFrame:
    """Build each shard's automaton from its unresolved passages and return all spans to remove."""

    def match_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(iter_tuples(batches), itemgetter(0)):
            passages = set()
            for _, doc, text_hash, start, end, text in rows:
                if text is None:
                    yield doc, text_hash, start, end
                else:
                    passages.add(Passage(doc, text_hash, start, text))
            if sum(passage.text.count(b" ") + 1 for passage in passages) > window:
                yield from find_repeated_spans(passages, window)

    sorted_df = routed_df.repartition("shard").sortWithinPartitions("shard")
    return map_slices(
        sorted_df,
        lambda batches: batch_rows(match_passages(batches)),
        f"{_POSITION_SCHEMA}, end BIGINT",
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    shard_bytes: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return ``(doc, twin, spans)`` for documents that repeat earlier text. Spans may overlap."""
    with _route_windows_to_shards(texts, window, anchor_words) as routes:
        passages = ShuffleCleanupCheckpoint(_passages(texts, routes.rows, window))
    shard_sizes_df = passages.rows.groupBy("shard").agg(
        F.expr("sum(length(text)) AS demand"),
        F.expr("sum(length(text)) FILTER (WHERE is_owner) AS owned"),
    )
    with passages, ShuffleCleanupCheckpoint(shard_sizes_df) as shards:
        automata = _build_hot_shard_automata(
            passages.rows, shards.rows, broadcast_bytes
        )
        oversized_df = shards.rows.filter(F.col("demand") > shard_bytes)
        flags_df = oversized_df.selectExpr("shard", "true AS is_crowded")
        flagged_df = passages.rows.join(flags_df, "shard", "left")
        spans = _match_by_shard(
            _match_by_broadcast(flagged_df, automata, window), window
        )
        doc_spans_df = spans.groupBy(*DOC_KEY).agg(
            F.expr("collect_set(struct(start, end)) AS spans")
        )
        return ShuffleCleanupCheckpoint(doc_spans_df).rows


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    text_bytes = Ragged.of_bytes(texts)
    words = split_words(texts)
    removed_spans, n_removed = group_spans_by_row(
        *flatten_spans(spans, words.offsets), words.offsets
    )
    starts, ends = flatten_spans(removed_spans, words.offsets)
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(text_bytes.values))[ends]
    byte_ends = np.minimum(next_word_starts, text_bytes.offsets[rows + 1])
    keep_mask = np.ones(len(text_bytes.values), bool)
    lengths = text_bytes.lengths
    for row, start, end in zip(rows.tolist(), byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
        lengths[row] -= end - start
    deduplicated = Ragged(
        text_bytes.values[keep_mask], np.append(0, np.cumsum(lengths))
    )
    return words.counts, n_removed, removed_spans, deduplicated.to_bytes()


def remove_repeated_spans(
    docs: DataFrame,
    *,
    window: int = 20,
    shard_bytes: int = 1024 * 1024,
    broadcast_bytes: int = 1024 * 1024,
) -> DataFrame:
    """Deduplicate passages, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a run of ``window`` words that also starts earlier in the input, either in a document
    with a smaller ``doc_id`` or in the same document. ``removed_spans`` holds the maximal half-open
    ranges of removed word indices. ``kept_text`` omits those words and their trailing whitespace.

    ``broadcast_bytes`` limits the text built into broadcast automata, and ``shard_bytes`` limits
    the text per automaton built in a task; neither affects the results. Only texts that contain a
    duplicate passage or its original are shuffled.

    Null text stays null, and texts shorter than ``window`` words are unchanged. A null id is
    treated as the largest id. Rows with the same id and text are one document and get the same
    result; other rows that share an id are ordered by a hash of their text. Empty input produces
    empty output. Existing columns with the output names are replaced.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    texts = docs.select(*doc_key_columns(), "text").filter("text IS NOT NULL")
    spans = _find_repeated_spans(
        texts, window, (window + 1) // 2, shard_bytes, broadcast_bytes
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        pack_documents(docs.drop(*_RESULT_COLUMNS)), spans, DOC_KEY
    )
    joined_df = candidates_df.join(spans, DOC_KEY, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    schema = (
        f"n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}, kept BINARY"
    )
    return with_computed_columns(
        joined_df, lambda: _remove_spans, schema, "row.text", "spans"
    ).selectExpr(
        "row.*",
        *_RESULT_COLUMNS[:-1],
        "if(row.text IS NULL, NULL, string(kept)) AS kept_text",
    )
