"""A file format for token ids, bit-packed at the minimum width for the vocabulary.

All numbers are little-endian. A file consists of, in order:

- blocks of whole documents, with ids packed LSB-first and padded to a multiple of eight ids;
- the block table: each block's byte offset and token offset, plus an end sentinel (2 x int64);
- the document table: id, whether the id is not null, and number of tokens (int64, bool, int64);
- the trailer: block count, document count, bits per id (3 x int64), and ``MAGIC``.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from edgewarden.llm.arrays import Ragged, lengths_to_offsets
from edgewarden.llm.piece_cache import ID_TYPE

MAGIC = b"EWTOKEN1"

_TRAILER_FORMAT = "<qqq8s"
_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("first_token", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def _iter_byte_overlaps(bit_width: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lane, byte, shift)`` for each overlapping id and byte in a group of eight ids."""
    for lane in range(8):
        for byte in range(lane * bit_width // 8, ((lane + 1) * bit_width + 7) // 8):
            yield lane, byte, 8 * byte - lane * bit_width


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ``ids`` at ``bit_width`` bits each (1 to 32), zero-padded to a multiple of eight ids."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bit_width):
        raise ValueError(f"an id does not fit into {bit_width} bits")
    lanes = np.pad(ids.astype(ID_TYPE), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bit_width), np.uint8)
    for lane, byte, shift in _iter_byte_overlaps(bit_width):
        part = lanes[:, lane] >> shift if shift >= 0 else lanes[:, lane] << -shift
        packed[:, byte] |= part.astype(np.uint8)
    return packed.tobytes()


def unpack(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack complete groups of eight ids produced by ``pack``, including any padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bit_width)
    lanes = np.zeros((len(packed), 8), ID_TYPE)
    for lane, byte, shift in _iter_byte_overlaps(bit_width):
        part = packed[:, byte].astype(ID_TYPE)
        lanes[:, lane] |= part << shift if shift >= 0 else part >> -shift
    return lanes.ravel() & ((1 << bit_width) - 1)


class TokenFileWriter:
    """Writes blocks to ``stream`` incrementally, then the index tables on ``finish``."""

    def __init__(self, stream: pa.NativeFile, bit_width: int):
        self._stream, self._bits = stream, bit_width
        self._blocks = [(0, 0)]
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self.n_tokens = 0

    def add_block(self, doc_ids: pa.Array, ids: Ragged) -> None:
        """Append a block of documents, each of which must have at least one token."""
        self._stream.write(pack(ids.values, self._bits))
        self.n_tokens += len(ids.values)
        self._blocks.append((self._stream.tell(), self.n_tokens))
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            ids.lengths,
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))

    def finish(self) -> None:
        """Write the index tables and the trailer, which are required to read the file."""
        documents = np.concatenate(self._documents)
        trailer = struct.pack(
            _TRAILER_FORMAT, len(self._blocks) - 1, len(documents), self._bits, MAGIC
        )
        self._stream.write(
            np.array(self._blocks, _BLOCK_DTYPE).tobytes()
            + documents.tobytes()
            + trailer
        )


class TokenFile:
    """Random-access reader for an open token file that fetches only the bytes it needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        n_blocks, n_documents, self.bits, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        block_table_bytes = (n_blocks + 1) * _BLOCK_DTYPE.itemsize
        table_bytes = block_table_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        tables = file.read_at(table_bytes, trailer_offset - table_bytes)
        self._blocks = np.frombuffer(tables[:block_table_bytes], _BLOCK_DTYPE)
        self._documents = np.frombuffer(tables[block_table_bytes:], _DOCUMENT_DTYPE)
        self._starts = lengths_to_offsets(self._documents["n_tokens"])
        self.n_tokens = int(self._starts[-1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``, relative to the start of this file."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"the file has the tokens from 0 up to {self.n_tokens}")
        block_starts = self._blocks["first_token"]
        parts = [np.empty(0, ID_TYPE)]
        while start < end:
            block = np.searchsorted(block_starts, start, "right") - 1
            count = int(min(end, block_starts[block + 1])) - start
            group, first_lane = divmod(start - int(block_starts[block]), 8)
            n_bytes = (first_lane + count + 7) // 8 * self.bits
            data = self._file.read_at(
                n_bytes, self._blocks["offset"][block] + group * self.bits
            )
            parts.append(unpack(data, self.bits)[first_lane : first_lane + count])
            start += count
        return np.concatenate(parts)

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, Ragged]]:
        """Yield each block's document ids, their token offsets in the file, and their tokens."""
        for first, last in pairwise(
            np.searchsorted(self._starts, self._blocks["first_token"])
        ):
            documents = self._documents[first:last]
            starts = self._starts[first : last + 1]
            doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
            ids = self.tokens(int(starts[0]), int(starts[-1]))
            yield doc_ids, starts[:-1], Ragged(ids, starts - starts[0])
