"""Array helpers for processing a single Arrow batch within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``lengths[i]`` values starting at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @staticmethod
    def of_bytes(column: pa.Array, dtype: type | str = np.uint8) -> "Ragged":
        """Build from a string or binary column viewed as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def of_lists(column: pa.Array) -> "Ragged":
        """Build from a numeric list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return Ragged(column.flatten().to_numpy(), lengths_to_offsets(lengths))

    @staticmethod
    def of_rows(values: np.ndarray, row_indices: np.ndarray, n_rows: int) -> "Ragged":
        """Group ``values`` by ``row_indices``, preserving their order within each row."""
        lengths = np.bincount(row_indices, minlength=n_rows)
        return Ragged(
            values[np.argsort(row_indices, kind="stable")], lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def regroup(self, offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows from ``offsets[i]`` up to ``offsets[i + 1]`` into row ``i``."""
        return Ragged(self.values, self.offsets[offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row. All rows must be non-empty."""
        return np.add.reduceat(self.values, self.offsets[:-1])

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary column."""
        buffers = (
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def flatten_spans(
    column: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a span column into starts and ends, each shifted by its row's offset."""
    spans = column.flatten()
    shift = np.repeat(offsets[:-1], column.value_lengths().fill_null(0).to_numpy())
    return (
        spans.field("start").to_numpy() + shift,
        spans.field("end").to_numpy() + shift,
    )


def group_spans_by_row(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Invert ``flatten_spans``, returning each row's merged spans and their total length."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    # Pad each row by one position so that spans never merge across row boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(starts + row_indices, ends + row_indices)
    bounds = np.searchsorted(starts, padded_offsets)
    shift = np.repeat(padded_offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays([starts - shift, ends - shift], ["start", "end"])
    covered_lengths = np.diff(lengths_to_offsets(ends - starts)[bounds])
    return (
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
        covered_lengths,
    )
