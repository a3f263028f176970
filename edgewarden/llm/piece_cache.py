"""A token id cache that avoids re-encoding repeated pieces of text."""

from collections.abc import Callable

import pyarrow as pa

from edgewarden.llm.arrays import Ragged

# Token ids in memory and in binary columns: little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_MAX_PIECE_BYTES = 32


class PieceCache:
    """Caches the token ids of the first ``capacity`` distinct short pieces, without eviction.

    ``encode`` maps a list of pieces to one row of ids per piece. Each entry uses about 150 bytes.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], Ragged], capacity: int = 300_000
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, pieces: Ragged) -> Ragged:
        """Encode each row of bytes as token ids, using cached results where available."""
        dict_array = pieces.to_bytes().dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if cache_misses:
            new_ids = self._encode([distinct[i] for i in cache_misses])
            new_ids = Ragged(new_ids.values.astype(ID_TYPE), new_ids.offsets).to_bytes()
            for i, ids in zip(cache_misses, new_ids.to_numpy(zero_copy_only=False)):
                encoded[i] = ids
                if (
                    len(self._known) < self._capacity
                    and len(distinct[i]) <= _MAX_PIECE_BYTES
                ):
                    self._known[distinct[i]] = ids
        return Ragged.of_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices), ID_TYPE
        )
