"""Compact binary serialization of numeric arrays, for rows that are shuffled, cached or written."""

import io
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Headers for an array (dtype and length) and a byte plane (compressed size).
_ARRAY = struct.Struct("<3sI")
_PLANE = struct.Struct("<I")


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize one-dimensional ``arrays`` with lossless compression.

    Uses byte stream splitting: the first bytes of all values are compressed together, then the
    second, and so on. Signs, exponents and unused digits compress well even if no value repeats.
    """
    parts, codec = [], pa.Codec("zstd", 1)
    for array in map(np.ascontiguousarray, arrays):
        parts.append(_ARRAY.pack(array.dtype.str.encode(), len(array)))
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            compressed = codec.compress(plane.copy(), asbytes=True)
            parts += _PLANE.pack(len(compressed)), compressed
    return b"".join(parts)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays``."""
    buffer = io.BytesIO(packed)
    arrays = []
    codec = pa.Codec("zstd")
    while header := buffer.read(_ARRAY.size):
        dtype, length = _ARRAY.unpack(header)
        array = np.empty(length, dtype.decode())
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            (size,) = _PLANE.unpack(buffer.read(_PLANE.size))
            plane[:] = np.frombuffer(
                codec.decompress(buffer.read(size), length), np.uint8
            )
        arrays.append(array)
    return arrays
