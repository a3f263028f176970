"""Hash-bucketed tables with one folder per bucket, so key lookups can prune folders.

The bucket count is a power of two based on table size. With ``n`` buckets, the bucket id is
``n + hash % n``, so the id alone determines which hashes the bucket contains.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewarden.sources.files import join_path, list_names

BUCKET_BYTES = 64 * 1024 * 1024
_MAX_BUCKETS = 1 << 20
_PREFIX = "bucket="


def choose_bucket_count(n_bytes: int) -> int:
    """Return the number of buckets for a table of ``n_bytes`` bytes."""
    return min(1 << (max(n_bytes - 1, 0) // BUCKET_BYTES).bit_length(), _MAX_BUCKETS)


def write_buckets(
    rows: DataFrame, folder: str, key: Sequence[str], n_buckets: int
) -> None:
    """Write ``rows`` bucketed by ``key`` and sorted by ``key`` within each file."""
    bucket = f"{n_buckets} + pmod(xxhash64({', '.join(key)}), {n_buckets}) AS bucket"
    # Unlike a plain repartition, rebalancing splits a bucket skewed by a hot key.
    rebalanced = rows.selectExpr("*", bucket).hint("rebalance", "bucket")
    rebalanced.sortWithinPartitions("bucket", *key).write.partitionBy("bucket").parquet(
        folder
    )


def collect_key_hashes(keys: DataFrame) -> list[int]:
    """Collect the distinct hashes of key-only rows, modulo the maximum bucket count."""
    hashes = keys.selectExpr(f"pmod(xxhash64(*), {_MAX_BUCKETS})").distinct()
    return [key_hash for (key_hash,) in hashes.collect()]


def list_buckets(spark: SparkSession, folder: str) -> list[int]:
    """Return the bucket ids in ``folder``, or an empty list if the table is not bucketed."""
    names = (name for name in list_names(spark, folder) if name.startswith(_PREFIX))
    return [int(name.removeprefix(_PREFIX)) for name in names]


def prune_bucket_folders(
    folder: str, buckets: Sequence[int], hashes: Collection[int]
) -> list[str]:
    """Return the bucket folders matching ``hashes``, or ``[folder]`` for an unbucketed table."""
    if not buckets:
        return [folder]
    n_buckets = 1 << (buckets[0].bit_length() - 1)
    target_ids = {n_buckets + key_hash % n_buckets for key_hash in hashes}
    return [
        join_path(folder, f"{_PREFIX}{bucket}")
        for bucket in buckets
        if bucket in target_ids
    ]
