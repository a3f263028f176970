"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. A cheap greedy longest-match tokenization can therefore be
verified pair by pair, and only words that fail verification need the full merge algorithm.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from edgewarden.llm.arrays import Ragged

_NO_MERGE = np.iinfo(np.int32).max
# The number of vectorized steps grows with the longest word, so words above this length skip
# speculation and are merged individually.
_LONG_WORD_BYTES = 128

# Token ids, in order within each word, and the word index of each token.
_Tokens = tuple[np.ndarray, np.ndarray]


class MergeTable:
    """A byte-level BPE vocabulary and its merge rules, highest priority first."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        self._size = max(vocabulary.values()) + 1
        self._byte_tokens = np.array([vocabulary[bytes([byte])] for byte in range(256)])
        triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self._left, self._right, self._merged = (
            np.array(triples, np.int64).reshape(-1, 3).T.copy()
        )
        ranks = np.arange(len(merges))
        # Rank of the merge that creates each token, or -1 for single-byte tokens.
        self._birth = np.full(self._size, -1)
        self._birth[self._merged] = ranks
        max_input_ranks = np.maximum(self._birth[self._left], self._birth[self._right])
        if (self._birth[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge of tokens made before it"
            )
        self._pairs = pd.Index(self._left * self._size + self._right)

        # Only propose a token if BPE-encoding its own bytes produces that token.
        reachable = np.zeros(self._size, bool)
        reachable[self._byte_tokens] = True
        for rank in np.flatnonzero(
            self._stay_apart(self._left, self._right, ranks)
        ).tolist():
            left, right, merged = triples[rank]
            reachable[merged] = reachable[left] and reachable[right]
        self._build_trie(
            {text: token for text, token in vocabulary.items() if reachable[token]}
        )

    def _build_trie(self, tokens: Mapping[bytes, int]) -> None:
        """Build the token trie. Edge ``n - 1``, keyed ``parent * 256 + byte``, leads to node ``n``."""
        prefixes = sorted(
            {text[:end] for text in tokens for end in range(len(text) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._node_tokens = np.array([tokens.get(prefix, -1) for prefix in prefixes])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each start, bounded by its limit, and its end offset."""
        tokens = np.empty_like(starts)
        ends = np.empty_like(starts)
        active = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        offsets = starts
        while len(active):
            nodes = self._edges.get_indexer(nodes * 256 + data[offsets]) + 1
            offsets = offsets + 1
            matches = self._node_tokens[nodes]
            is_token = matches >= 0
            tokens[active[is_token]], ends[active[is_token]] = (
                matches[is_token],
                offsets[is_token],
            )
            is_active = (nodes > 0) & (offsets < limits[active])
            active = active[is_active]
            nodes = nodes[is_active]
            offsets = offsets[is_active]
        return tokens, ends

    def propose(self, words: Ragged) -> Ragged:
        """Tokenize each word by greedy longest match."""
        offsets = words.offsets[:-1].copy()
        limits = words.offsets[1:]
        rows = np.flatnonzero(offsets < limits)
        steps: list[_Tokens] = [(rows[:0], rows[:0])]
        while len(rows):
            tokens, offsets[rows] = self._longest_tokens(
                words.values, offsets[rows], limits[rows]
            )
            steps.append((tokens, rows))
            rows = rows[offsets[rows] < limits[rows]]
        return Ragged.of_rows(*map(np.concatenate, zip(*steps)), len(words))

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge below ``rank_limit`` crosses.

        Merges are undone in reverse order, replacing the more recently created token with its half
        at the boundary. Each pair exposed there must rank after the merge that was just undone.
        Ties go to the leftmost merge.
        """
        is_separate = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_separate[pairs[crosses_boundary]] = False
            last_rank = np.maximum(self._birth[left], self._birth[right])
            is_active = ~crosses_boundary & (last_rank >= 0)
            pairs, left, right, last_rank = (
                x[is_active] for x in (pairs, left, right, last_rank)
            )
            splits_right = self._birth[right] == last_rank
            rank_limit = last_rank + splits_right
            left = np.where(splits_right, left, self._right[last_rank])
            right = np.where(splits_right, self._left[last_rank], right)
        return is_separate

    def verify(self, proposed: Ragged) -> np.ndarray:
        """Return a mask of rows whose proposed tokens match the exact BPE encoding."""
        tokens = proposed.values
        rows = proposed.row_numbers()
        pairs = np.flatnonzero(rows[:-1] == rows[1:])
        is_separate = self._stay_apart(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NO_MERGE)
        )
        return np.bincount(rows[pairs[~is_separate]], minlength=len(proposed)) == 0

    def merge(self, words: Ragged) -> Ragged:
        """Run exact BPE, applying each word's leftmost highest-priority merge at every step."""
        tokens = self._byte_tokens[words.values]
        rows = words.row_numbers()
        finished: list[_Tokens] = [(rows[:0], rows[:0])]
        while len(tokens):
            is_word_start = np.diff(rows, prepend=-1) > 0
            word_starts = np.flatnonzero(is_word_start)
            ranks = np.append(self._ranks(tokens[:-1], tokens[1:]), _NO_MERGE)
            ranks[word_starts - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                (ranks << 32) | np.arange(len(ranks)), word_starts
            )
            has_merge = (best >> 32) < _NO_MERGE
            is_active = has_merge[np.cumsum(is_word_start) - 1]
            finished.append((tokens[~is_active], rows[~is_active]))
            positions = best[has_merge] & 0xFFFFFFFF
            tokens[positions] = self._merged[ranks[positions]]
            is_active[positions + 1] = False
            tokens, rows = tokens[is_active], rows[is_active]
        return Ragged.of_rows(*map(np.concatenate, zip(*finished)), len(words))

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Run exact BPE on one word in near-linear time, using a heap over a linked list."""
        byte_tokens = self._byte_tokens[word]
        ranks = self._ranks(byte_tokens[:-1], byte_tokens[1:]).tolist()
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE)
        # -1 marks a token consumed by a merge and also serves as the sentinel at both ends.
        tokens = [*byte_tokens.tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (
                tokens[pos] != self._left[rank]
                or tokens[right_pos] != self._right[rank]
            ):
                continue
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair_key = tokens[left] * self._size + tokens[right]
                if min(tokens[left], tokens[right]) >= 0 and pair_key in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(pair_key), left))
        return np.array([token for token in tokens if token >= 0])

    def encode(self, words: Ragged) -> Ragged:
        """Encode each row of bytes as token ids."""
        short_rows = np.flatnonzero(words.lengths <= _LONG_WORD_BYTES)
        proposed = self.propose(words.take(short_rows))
        is_valid = self.verify(proposed)
        accepted = proposed.take(np.flatnonzero(is_valid))
        merged = self.merge(words.take(short_rows[~is_valid]))
        parts: list[_Tokens] = [
            (accepted.values, np.repeat(short_rows[is_valid], accepted.lengths)),
            (merged.values, np.repeat(short_rows[~is_valid], merged.lengths)),
        ]
        for row in np.flatnonzero(words.lengths > _LONG_WORD_BYTES):
            tokens = self._merge_long(words[row])
            parts.append((tokens, np.full(len(tokens), row)))
        return Ragged.of_rows(*map(np.concatenate, zip(*parts)), len(words))
