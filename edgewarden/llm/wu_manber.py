"""Vectorized Wu-Manber multi-pattern search over integer sequences."""

import numpy as np

from edgewarden.llm.arrays import GOLDEN_RATIO_64, concat_ranges, mix64

_BLOCK_SIZE = 2
# Segments of this length are scanned in lockstep, so each shift is a single vectorized operation.
_SEGMENT_LENGTH = 256


def _hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * GOLDEN_RATIO_64
    return mix64(hashes)


class WuManber:
    """Finds all occurrences of equal-length ``patterns``, given as the rows of a matrix.

    The last block of the search window indexes a shift table, which gives how far the window can
    advance without missing a match. When the shift is zero, the block's hash selects a bucket of
    candidate patterns with the same suffix hash, which are then verified against the text.
    """

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SIZE, self.length)
        self._table_bits = min(max(patterns.size.bit_length() + 2, 8), 24)
        self._shifts = np.full(
            1 << self._table_bits, self.length - self._block + 1, np.int16
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hashes(blocks) >> (64 - self._table_bits)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Combine the suffix slot with a prefix hash so large buckets can be binary searched."""
        suffix = rows[:, -self._block :]
        prefix = rows[:, : -self._block]
        return (self._slots(suffix) << 32) | (_hashes(prefix) >> 32)

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows, where the scan hits a zero shift."""
        n_starts = len(text) - self.length + 1
        starts = np.arange(0, n_starts, _SEGMENT_LENGTH)
        limits = np.minimum(starts + _SEGMENT_LENGTH, n_starts)
        last_block = np.arange(self.length - self._block, self.length)
        candidate_starts = [starts[:0]]
        while len(starts):
            shifts = self._shifts[self._slots(text[starts[:, None] + last_block])]
            candidate_starts.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            in_bounds = starts < limits
            starts = starts[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_starts)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and pattern indices of all matches, including overlaps."""
        candidate_starts = self._stops(text)
        windows = text[candidate_starts[:, None] + np.arange(self.length)]
        keys = self._bucket_keys(windows)
        bucket_starts = np.searchsorted(self._keys, keys, "left")
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        window_indices = np.repeat(np.arange(len(candidate_starts)), bucket_sizes)
        pattern_indices = self._by_key[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[window_indices] == self._patterns[pattern_indices]).all(
            axis=1
        )
        return candidate_starts[window_indices[is_match]], pattern_indices[is_match]
