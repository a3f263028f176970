"""Bigram counts as a distributed table, and exchange clustering of any number of words on it."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewarden.llm.batches import Columns, map_slices, iter_tuples
from edgewarden.llm.exchange import (
    find_best_moves,
    select_compatible_moves,
    log_likelihood,
)
from edgewarden.plans.checkpoints import ShuffleCleanupCheckpoint
from edgewarden.plans.packing import pack_arrays, unpack_arrays

# Words are dealt into blocks that cover about this many tokens, and a task holds one at a time.
BLOCK_TOKENS = 1_000_000
# So many slices of text, or partial counts of a block, are added up at once.
_SLICES, _PARTS = 8, 64
# Tasks send counts between up to this many classes as they are; larger ones are summed first.
_SMALL_CLASS_COUNT = 128
_SCHEMA = "block INT, followers BINARY, predecessors BINARY"

# Ascending keys, each a word's row in the high bits and a neighbour in the low, and their counts.
_Pairs = tuple[np.ndarray, np.ndarray]


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    parts = np.diff(keys, prepend=0), counts
    return pack_arrays(
        part.astype(np.min_scalar_type(part.max(initial=0))) for part in parts
    )


def _unpack_counts(packed: bytes) -> _Pairs:
    gaps, counts = unpack_arrays(packed)
    keys = gaps.astype(np.int64)
    return np.cumsum(keys, out=keys), counts


def _added(parts: Iterable[_Pairs]) -> _Pairs:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order].astype(np.int64), starts)


class _BlockLayout:
    """Word ``w`` is row ``w // n_blocks`` of block ``w % n_blocks``."""

    def __init__(self, n_words: int, n_tokens: int):
        self.n_words = n_words
        self.n_blocks = min(n_tokens // BLOCK_TOKENS + 1, n_words)
        self._bits, self._n_rows = n_words.bit_length(), -(-n_words // self.n_blocks)

    def pack(self, words: np.ndarray, neighbours: np.ndarray) -> list[bytes]:
        """For each block, how often its words occur with each neighbour."""
        rows, blocks = np.divmod(np.arange(self.n_words), self.n_blocks)
        keys = ((blocks * self._n_rows + rows) << self._bits)[words] | neighbours
        keys, counts = np.unique(keys, return_counts=True)
        firsts = np.arange(self.n_blocks + 1) * self._n_rows << self._bits
        bounds = pairwise(np.searchsorted(keys, firsts))
        return [
            _pack_counts(keys[a:b] - first, counts[a:b])
            for first, (a, b) in zip(firsts, bounds)
        ]

    def unpack(self, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, neighbour and count of each pair in a block."""
        keys, counts = _unpack_counts(packed)
        rows = keys >> self._bits
        keys &= (1 << self._bits) - 1
        return rows, keys, counts

    def words(self, block: int) -> np.ndarray:
        """The word of each row."""
        return np.arange(block, self.n_words, self.n_blocks)


def _sum_block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block, rows in groupby(iter_tuples(batches), lambda row: row[0]):
        totals = [(np.zeros(0, np.int64), np.zeros(0, np.uint8))] * 2
        for some in batched(rows, _PARTS):
            _, *sides = zip(*some)
            totals = [
                _added([total, *map(_unpack_counts, side)])
                for total, side in zip(totals, sides)
            ]
        yield [block], *([_pack_counts(*total)] for total in totals)


class BigramCounts(ShuffleCleanupCheckpoint):
    """How often each word stands before and after each other, one row per block of words.

    ``words_of`` turns texts into numbers below ``n_words``, with a 0 after each text.
    """

    def __init__(
        self,
        texts: DataFrame,
        words_of: Callable[[pa.Array], np.ndarray],
        n_words: int,
        n_tokens: int,
    ):
        self._layout = layout = _BlockLayout(n_words, n_tokens)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for some in batched((words_of(batch[0]) for batch in batches), _SLICES):
                second = np.concatenate(some, dtype=np.int64)
                first = np.roll(second, 1)
                blocks = np.arange(layout.n_blocks)
                yield blocks, layout.pack(first, second), layout.pack(second, first)

        dealt = (
            map_slices(texts, count, _SCHEMA)
            .repartition("block")
            .sortWithinPartitions("block")
        )
        super().__init__(map_slices(dealt, _sum_block_counts, _SCHEMA))

    def class_counts(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """How often each class is followed by each other."""
        layout = self._layout

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals = np.zeros(n_classes**2, np.int64)
            for block, packed in iter_tuples(batches):
                rows, followers, counts = layout.unpack(packed)
                firsts = classes[layout.words(block)].astype(np.int64) * n_classes
                np.add.at(
                    totals, firsts[rows] + classes[followers], counts.astype(np.int64)
                )
            yield np.flatnonzero(totals), totals[totals > 0]

        partial = map_slices(
            self.rows.select("block", "followers"), count, "cell BIGINT, n BIGINT"
        )
        if n_classes > _SMALL_CLASS_COUNT:
            partial = partial.groupBy("cell").sum("n")
        cells, counts = (column.to_numpy() for column in partial.toArrow())
        return np.bincount(cells, counts, n_classes**2).reshape(n_classes, n_classes)

    def _moves(self, classes: np.ndarray, between: np.ndarray) -> list[np.ndarray]:
        """The words to move in one sweep, with their targets and gains, the best first."""
        layout, n_classes = self._layout, len(between)

        def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block, *sides in iter_tuples(batches):
                words, contexts = layout.words(block), []
                for rows, neighbours, counts in map(layout.unpack, sides):
                    cells = rows * n_classes + classes[neighbours]
                    by_class = np.bincount(cells, counts, len(words) * n_classes)
                    contexts.append(by_class.reshape(-1, n_classes))
                is_repeat = words[rows] == neighbours
                repeats = np.bincount(rows[is_repeat], counts[is_repeat], len(words))
                targets, gains = find_best_moves(
                    *contexts, repeats, classes[words], between
                )
                moves = (gains > 0) & (words > 0)
                yield words[moves], targets[moves], gains[moves], contexts[0][
                    moves
                ].sum(axis=1)

        moves = map_slices(
            self.rows, propose, "word BIGINT, target INT, gain DOUBLE, n DOUBLE"
        )
        ranked = moves.toArrow().sort_by(
            [("gain", "descending"), ("word", "ascending")]
        )
        words, targets, gains, counts = (column.to_numpy() for column in ranked)
        chosen = select_compatible_moves(classes[words], targets, counts, between)
        return [words[chosen], targets[chosen], gains[chosen]]

    def exchange(
        self, classes: np.ndarray, n_classes: int, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Better ``classes`` and their counts, once a sweep gains at most ``tolerance`` per token.

        In a sweep the tasks find the best class of every word. Moves made together can spoil each
        other, so those of much changed classes wait for a later sweep. The rest are halved, keeping
        the best, until a recount shows more than that gain or a quarter of what they promised.
        So the likelihood never falls.
        """
        classes = classes.astype(np.min_scalar_type(n_classes))
        between = self.class_counts(classes, n_classes)
        gain = np.inf
        least_gain = tolerance * between.sum()
        while gain > least_gain:
            words, targets, gains = self._moves(classes, between)
            n_moves, gain = len(words), 0.0
            while n_moves and not gain:
                moved = classes.copy()
                moved[words[:n_moves]] = targets[:n_moves]
                recounted = self.class_counts(moved, n_classes)
                reached = log_likelihood(recounted) - log_likelihood(between)
                if reached > least_gain or 4 * reached >= gains[:n_moves].sum():
                    classes, between, gain = moved, recounted, reached
                n_moves //= 2
        return classes, between
