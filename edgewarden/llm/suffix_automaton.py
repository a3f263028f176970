"""Word-level suffix automaton for finding repeated n-grams and computing matching statistics."""

import pickle
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Words are never empty, so this sentinel prevents matches from crossing passage boundaries.
_PASSAGE_SEPARATOR = b""


class Passage(NamedTuple):
    """A contiguous sequence of words from a document. Passages sort in corpus order."""

    doc: int
    twin: int
    start: int
    text: bytes


class SuffixAutomaton:
    """Index of every n-gram in the reference passages and where its first occurrence ends."""

    def __init__(self, reference: Iterable[Passage]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._depth = [0]
        self._first_end = [-1]
        self._passages: list[tuple] = []
        self._offsets = [0]
        self._last, seen = 0, set()
        for passage in sorted(reference):
            if passage.text not in seen:
                seen.add(passage.text)
                self.append(passage.text.split())
                self._passages.append(tuple(passage))
                self._offsets.append(self._depth[self._last])

    def to_bytes(self) -> bytes:
        """Serialize the automaton to compact bytes that tasks can deserialize lazily."""
        return pickle.dumps(vars(self))

    @staticmethod
    def from_bytes(data: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of ``to_bytes``."""
        automaton = SuffixAutomaton(())
        vars(automaton).update(pickle.loads(data))
        return automaton

    def append(self, words: Sequence[bytes]) -> list[int]:
        """Append ``words`` and return the longest previously seen suffix length at each word."""
        transitions = self._moves
        link = self._link
        depth = self._depth
        first_end = self._first_end
        last, lengths = self._last, [0] * (len(words) + 1)
        for i, word in enumerate([*words, _PASSAGE_SEPARATOR]):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            first_end.append(depth[state])
            depth.append(depth[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state < 0:
                continue
            lengths[i] = depth[state] + 1 if depth[state] < i else i + 1
            target = transitions[state][word]
            if depth[target] == depth[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            first_end.append(first_end[target])
            depth.append(depth[state] + 1)
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        self._last = last
        return lengths[:-1]

    def matching_statistics(
        self, words: Sequence[bytes], limit: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(length, first_end)`` for the longest match ending at each word.

        Matches are capped at ``limit`` words. ``first_end`` is where the first occurrence ends.
        """
        transitions = self._moves
        link = self._link
        depth = self._depth
        first_end = self._first_end
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = depth[state]
            state = transitions[state].get(word, 0)
            if length < limit:
                length += state > 0
            elif depth[link[state]] >= limit:
                state = link[state]
            yield length, first_end[state]

    def match(
        self, passage: Passage, window: int
    ) -> tuple[list[tuple[int, int]], list[int]]:
        """Match each n-gram of ``window`` words in ``passage`` against the reference.

        Returns the maximal spans covered by n-grams that occur earlier in the reference, and the
        start positions of n-grams missing from it. Both are word offsets within the document.
        """
        rank = bisect_left(self._passages, passage)
        boundary = self._offsets[rank]
        # A passage that is part of the reference can also match its own earlier words.
        in_reference = self._passages[rank : rank + 1] == [passage]
        spans: list[tuple[int, int]] = []
        unmatched_starts: list[int] = []
        statistics = self.matching_statistics(passage.text.split(), window)
        for i, (length, first_end) in enumerate(statistics):
            end = passage.start + i + 1
            if length < window:
                if i + 1 >= window:
                    unmatched_starts.append(end - window)
            elif first_end < boundary + in_reference * i:
                should_merge = spans and spans[-1][1] >= end - window
                spans.append((spans.pop()[0] if should_merge else end - window, end))
        return spans, unmatched_starts


def find_repeated_spans(
    passages: Iterable[Passage], window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(doc, twin, start, end)`` spans covering every repeated n-gram of ``window`` words.

    Each passage is matched against an automaton of the preceding passages, and only unseen n-grams
    are added. The automaton therefore grows with the amount of distinct text rather than the
    number of near-duplicates.
    """
    automaton, seen = SuffixAutomaton(()), set()
    for doc, twin, start, text in sorted(set(passages)):
        words = text.split()
        if len(words) < window:
            continue
        if text in seen:
            yield doc, twin, start, start + len(words)
            continue
        is_repeat = bytearray(len(words) - window + 1)
        if seen:
            statistics = automaton.matching_statistics(words, window)
            is_repeat[:] = [length == window for length, _ in statistics][window - 1 :]
        seen.add(text)
        for first, end in _find_flag_ranges(is_repeat, False):
            lengths = automaton.append(words[first : end + window - 1])
            is_repeat[first:end] = [
                length >= window for length in lengths[window - 1 :]
            ]
        for first, end in _find_flag_ranges(is_repeat, True):
            yield doc, twin, start + first, start + end + window - 1


def _find_flag_ranges(flags: bytearray, value: bool) -> list[tuple[int, int]]:
    """Return the maximal half-open ranges where ``flags`` equals ``value``."""
    return [
        match.span() for match in re.finditer(b"\x01+" if value else b"\x00+", flags)
    ]
