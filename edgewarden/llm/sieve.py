"""Bloom filter pre-filtering to avoid shuffling wide rows that cannot match in a join."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit cells in the filter. Bounds the broadcast size for any number of keys.
_CELLS = 1 << 20


class BloomSplit(NamedTuple):
    """A DataFrame split into possible matches and definite non-matches."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> BloomSplit:
    """Split ``rows`` without shuffling them, using a Bloom filter on ``join_keys`` of ``keys_df``.

    The filter saturates beyond roughly ten million keys, raising the false positive rate.
    Always follow it with an exact join.
    """
    key_hash = f"xxhash64({', '.join(join_keys)})"
    cell = F.expr(f"pmod({key_hash}, {_CELLS})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift})))" for shift in (40, 50)
    )
    bloom_df = keys_df.groupBy(cell.alias("_cell")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = rows.withColumn("_cell", cell).join(
        F.broadcast(bloom_df), "_cell", "left"
    )
    may_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return BloomSplit(
        *(
            joined_df.filter(cond).drop("_cell", "_bits")
            for cond in (may_match, ~may_match)
        )
    )
