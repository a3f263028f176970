"""Vectorized word splitting and 64-bit word and n-gram hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from edgewarden.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Spark regex that matches a whitespace-delimited word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """The words in a batch. Text ``i`` spans word indices ``[offsets[i], offsets[i + 1])``."""

    spellings: Ragged
    offsets: np.ndarray
    # Byte offset of each word, relative to the start of the first text in the batch.
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks."""
        word_bytes = self.spellings.values
        bounds = self.spellings.offsets
        padded = np.concatenate([word_bytes, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(word_bytes), "<u8", padded, strides=(1,))
        n_chunks = (self.spellings.lengths + 7) >> 3
        chunk_starts = concat_ranges(bounds[:-1], n_chunks, 8)
        remaining = (np.repeat(bounds[1:], n_chunks) - chunk_starts).view(np.uint64)
        trimmed_chunks = chunks[chunk_starts] << (64 - 8 * np.minimum(remaining, 8))
        return Ragged(
            mix64(trimmed_chunks ^ (remaining * GOLDEN_RATIO_64)),
            lengths_to_offsets(n_chunks),
        ).sums()

    def run_starts(self, length: int) -> Ragged:
        """Return, per text, the starting word index of each n-gram of ``length`` words."""
        n_ngrams = np.maximum(self.counts - length + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], n_ngrams), lengths_to_offsets(n_ngrams)
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split ``texts`` on ``separators``. ``lower`` lowercases ASCII only; nulls yield no words."""
    flat = Ragged.of_bytes(texts)
    raw = flat.values.tobytes().lower() if lower else flat.values.tobytes()
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(raw.translate(is_word_byte), bool)
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[flat.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    words = Ragged(word_bytes, lengths_to_offsets(ends - starts))
    return Words(words, np.searchsorted(starts, flat.offsets), starts)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` word hashes."""
    n_windows = max(len(hashes) - length + 1, 0)
    window_hashes = np.full(n_windows, length, np.uint64)
    for offset in range(length):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)
