"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.llm.arrays import GOLDEN_RATIO_64, mix64
from edgewarden.llm.batches import with_computed_columns
from edgewarden.llm.ordering import compute_partition_offsets
from edgewarden.plans.checkpoints import Checkpoint

_N_ROUND_KEYS = 8
# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class FeistelPermutation:
    """A keyed, invertible permutation of ``range(size)`` with random access.

    The Feistel network permutes a domain of even bit width, at most four times ``size``.
    Out-of-range results are fed back through the network until they are in range (cycle walking).
    """

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self._half = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half) - 1
        seed_hash = mix64(np.array([seed % 2**64], np.uint64))
        self._keys = mix64(
            seed_hash
            + GOLDEN_RATIO_64 * np.arange(1, _N_ROUND_KEYS + 1, dtype=np.uint64)
        )

    def positions(self, row_numbers: Sequence[int]) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys)

    def row_numbers(self, positions: Sequence[int]) -> np.ndarray:
        """Map shuffled positions back to their original row numbers."""
        return self._walk(positions, self._keys[::-1])

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & self._mask)
        # Swap the halves back so that reversing the round keys inverts the network.
        return (right << self._half) | left

    def _walk(self, indices: Sequence[int], round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        active = np.arange(len(values))
        while len(active):
            values[active] = self._network(values[active], round_keys)
            active = active[values[active] >= self.size]
        return values.view(np.int64)


def _add_row_numbers(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a global ``row_number`` assigned by ``order``, and its row count."""
    temp_names = [f"column_{i}" for i in range(len(df.columns))]
    sort_keys = [
        *(F.asc_nulls_last(name) for name in order),
        F.xxhash64(*_get_hashable_columns(df)),
    ]
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .toDF(*temp_names)
    )
    # Checkpoint to fix the range boundaries, so counting and numbering see the same partitions.
    checkpoint = Checkpoint(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    indexed_df = checkpoint.rows.withColumn(
        "partition", F.shiftright("place", _ROW_BITS)
    )
    row_number = F.col("partition_start") + F.col("place") % (1 << _ROW_BITS)
    numbered_df = indexed_df.join(
        compute_partition_offsets(indexed_df), "partition"
    ).select(*temp_names, row_number)
    return numbered_df.toDF(*df.columns, "row_number"), checkpoint.count


def _get_hashable_columns(df: DataFrame) -> list[str]:
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [
        f"`{name.replace('`', '``')}`" for name in names if df.columns.count(name) == 1
    ]


def assign_shards(
    df: DataFrame,
    n_shards: int = 16,
    *,
    seed: int = 0,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``row_number``, shuffled ``position``, ``shard`` and ``slot`` columns to ``df``.

    Rows are numbered from 0 by ``order``, and a ``FeistelPermutation`` maps each number to a
    position. ``shard`` is ``position % n_shards`` and ``slot`` is ``position // n_shards``. Shard
    sizes differ by at most one row and slots are contiguous. The result depends only on the data
    and the seed, not on partitioning, and any slot's row number can be computed without the table.

    Nulls sort last. Ties are broken by a hash of the columns that Spark can hash; rows equal in
    all of those are numbered in arbitrary order. No rows are dropped, and empty input produces
    empty output. Existing columns with the output names are replaced.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    numbered_df, n_rows = _add_row_numbers(
        df.drop("row_number", "position", "shard", "slot"), order
    )
    permutation = FeistelPermutation(n_rows, seed)

    def make_assigner() -> Callable:
        def assign_batch(row_numbers: pa.Array) -> tuple[np.ndarray, ...]:
            positions = permutation.positions(row_numbers.to_numpy())
            return positions, positions % n_shards, positions // n_shards

        return assign_batch

    return with_computed_columns(
        numbered_df,
        make_assigner,
        "position BIGINT, shard INT, slot BIGINT",
        "row_number",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to ``<path>/shard=<n>``. Sorting a shard's files by name gives slot order.

    Rows are range-partitioned by shard and slot, so a shard can be far larger than one task can write.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
