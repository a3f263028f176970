"""Joins that keep partitions balanced when join keys are skewed.

A side is broadcast only if it is known to be small. Otherwise, hot keys are salted when they can be
detected by sampling a stored table, and left to Spark's adaptive skew join when detecting them
would mean computing a join or an aggregation twice.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql
from edgewarden.plans.settings import SHUFFLE_PARTITIONS
from edgewarden.plans.sizes import (
    fits_broadcast,
    has_small_inputs,
    has_plan_node,
    input_bytes,
    with_known_size,
)

# Maximum number of keys to salt; any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Key frequencies are estimated from this many bytes or this fraction of the input, whichever is
# larger. The estimate only affects salting; the join itself processes every row.
PROFILE_BYTES = 256 * 1024 * 1024
PROFILE_SHARE = 0.0001
# Hash buckets per shuffle partition for counting pooled keys. Two joins add at most 8 extra salt
# values per partition, so keys that share a hot bucket grow the replicated side by up to about 3%.
SLOTS_PER_PARTITION = 256
# Approximate number of rows per tile when splitting a group for a self-join.
TILE_ROWS = 256

_SALT, _OTHER_SALT = "_salt", "_other_salt"
_SHUFFLING_STEPS = ("JOIN", "AGGREGATE", "DISTINCT_LIKE", "WINDOW")


class HotKeys:
    """The keys that would fill over a quarter of a partition, and the number of salts for each.

    ``keys`` must contain only the join key columns. It may combine the keys of ``n_joins`` joins
    on the same rows, so that a single pass profiles them all.

    With ``pooled``, keys are counted and salted by hash bucket, so a task stores and shuffles one
    count per bucket regardless of key cardinality. Every key in a hot bucket is then replicated,
    which is safe only if the replicated side has one row per key.
    """

    def __init__(self, keys: DataFrame, n_joins: int = 1, pooled: bool = False):
        partitions = int(keys.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        self._n_slots = SLOTS_PER_PARTITION * partitions if pooled else None
        self._types = [data_type for _, data_type in keys.dtypes]
        fraction = min(
            1.0, max(PROFILE_BYTES / max(input_bytes(keys), 1), PROFILE_SHARE)
        )
        observation = Observation()
        top_keys = (
            keys.sample(fraction, seed=0)
            .groupBy(F.expr(self._hash(keys.columns)))
            .count()
            .observe(observation, F.expr("sum(count) AS total"))
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        is_complete = len(top_keys) < MAX_HOT_KEYS
        total = (
            sum(count for _, count in top_keys)
            if is_complete
            else observation.get["total"]
        )
        rows_per_salt = max(total / n_joins / (4 * partitions), 2)
        self.pieces = {
            key: math.ceil(n / rows_per_salt)
            for key, n in top_keys
            if n > rows_per_salt
        }

    def _hash(self, columns: Sequence[str]) -> Sql:
        casts = (
            f"CAST({column} AS {data_type})"
            for column, data_type in zip(columns, self._types)
        )
        hashed = f"xxhash64({', '.join(casts)})"
        return f"pmod({hashed}, {self._n_slots})" if self._n_slots else hashed

    def salt(
        self,
        skewed: DataFrame,
        repeated: DataFrame,
        keys: Sequence[str],
        spread: Sql,
        name: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Add salt column ``name``: one salt per ``skewed`` row, all salts per ``repeated`` row."""
        if not self.pieces:
            return skewed, repeated
        key_hash = self._hash(keys)
        is_hot = (
            f"{key_hash} IN ({', '.join(f'{hot_key}L' for hot_key in self.pieces)})"
        )
        salt_counts = f"map({', '.join(f'{hot_key}L, {n}' for hot_key, n in self.pieces.items())})"
        n_salts = f"if({is_hot}, {salt_counts}[{key_hash}], 1)"
        return (
            skewed.selectExpr("*", f"pmod(hash({spread}), {n_salts}) AS {name}"),
            repeated.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS {name}"),
        )


def _detect_hot_keys(
    keys: DataFrame, n_joins: int = 1, pooled: bool = False
) -> HotKeys | None:
    """Detect hot keys, or return None if computing ``keys`` takes more than a scan."""
    return (
        None
        if has_plan_node(keys, *_SHUFFLING_STEPS)
        else HotKeys(keys, n_joins, pooled)
    )


def _with_reliable_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if Spark might significantly underestimate their size."""
    return with_known_size(rows) if has_small_inputs(rows) else rows


def _join_on_salts(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salt_cols = [column for column in (_SALT, _OTHER_SALT) if column in rows.columns]
    return rows.join(other, [*keys, *salt_cols], how).drop(*salt_cols)


def _adaptive_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if ``other`` fits, or else one whose skewed partitions AQE can split."""
    if fits_broadcast(other):
        return rows.join(F.broadcast(other), keys, how)
    if has_plan_node(other, *_SHUFFLING_STEPS):
        # AQE only splits sides shuffled for the join itself, so hide any existing partitioning.
        other = other.withColumns({key: F.greatest(key, key) for key in keys})
    return _join_on_salts(rows, other, keys, how)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread: Sql | None,
    other_spread: Sql | None = None,
    profile: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Inner or left equi-join ``rows``, whose keys may be skewed, with ``other``.

    The rows of each hot key are distributed across several tasks, and only the matching rows of
    ``other`` are replicated. The salt is deterministic, so a retried task partitions its rows the
    same way.

    Args:
        spread: columns of ``rows`` that vary within a key and are hashed to produce the salt. If
            None, the adaptive skew join is used, which can split even identical rows.
        other_spread: the same for ``other``, if its keys may also be skewed. Inner joins only.
        profile: a stored table with a key distribution similar to ``rows``, or its ``HotKeys``.
    """
    if how not in ("inner", "left") or (other_spread and how != "inner"):
        raise ValueError(f"this {how!r} join cannot be salted")
    keys = [on] if isinstance(on, str) else list(on)
    other = _with_reliable_size_estimate(other)
    if spread is None or has_small_inputs(other):
        return _adaptive_join(rows, other, keys, how)

    hot_keys = rows if profile is None else profile
    hot_keys = (
        hot_keys
        if isinstance(hot_keys, HotKeys)
        else _detect_hot_keys(hot_keys.selectExpr(*keys))
    )
    other_hot_keys = _detect_hot_keys(other.selectExpr(*keys)) if other_spread else None
    if hot_keys is not None:
        rows, other = hot_keys.salt(rows, other, keys, spread, _SALT)
    if other_hot_keys is not None:
        other, rows = other_hot_keys.salt(other, rows, keys, other_spread, _OTHER_SALT)
    is_profiled = hot_keys is not None and (
        other_hot_keys is not None or not other_spread
    )
    return (_join_on_salts if is_profiled else _adaptive_join)(rows, other, keys, how)


def join_endpoints(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    *,
    key: str = "id",
    ends: tuple[str, str] = ("src", "dst"),
    unique_keys: bool = False,
) -> DataFrame:
    """Join each edge to both of its vertices, adding ``src_<column>`` and ``dst_<column>``.

    ``ends`` are the edge columns that reference the vertex ``key``. Both joins work like
    ``salted_join``. If edges have a ``row_key``, salting distributes even parallel edges;
    otherwise the adaptive skew join handles them. Set ``unique_keys`` if vertex keys are unique;
    this makes hot key detection cheaper and does not change the result.
    """
    spread = "row_key" if "row_key" in edges.columns else ", ".join(ends)
    attributes = [column for column in vertices.columns if column != key]
    vertices, hot_keys = _with_reliable_size_estimate(vertices), None
    if not has_small_inputs(vertices):
        endpoint_keys = edges.selectExpr(f"explode(array({', '.join(ends)}))")
        hot_keys = _detect_hot_keys(endpoint_keys, n_joins=2, pooled=unique_keys)
    for prefix, endpoint in zip(("src", "dst"), ends):
        prefixed_cols = (f"`{column}` AS `{prefix}_{column}`" for column in attributes)
        lookup = vertices.selectExpr(f"{key} AS {endpoint}", *prefixed_cols)
        if hot_keys is None:
            edges = _adaptive_join(edges, lookup, [endpoint], how)
        else:
            edges = _join_on_salts(
                *hot_keys.salt(edges, lookup, [endpoint], spread, _SALT),
                [endpoint],
                how,
            )
    return edges


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, *, size: str, spread: Sql
) -> DataFrame:
    """Run a many-to-many equi-join, splitting large keys across multiple tasks.

    Both sides must have the key's row count in column ``size``. ``right`` is split into tiles by
    the hash of ``spread``, so each shuffled row of ``left`` matches about ``TILE_ROWS`` rows.
    """
    n_tiles = f"CAST(ceil({size} / {TILE_ROWS}) AS INT)"
    replicated = left.selectExpr(
        "*", f"explode(sequence(0, {n_tiles} - 1)) AS _tile"
    ).drop(size)
    tiled = right.selectExpr("*", f"pmod(hash({spread}), {n_tiles}) AS _tile").drop(
        size
    )
    # Pin the partition count: AQE would coalesce by input size, even though the output is larger.
    partitions = int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    replicated, tiled = (
        side.repartition(partitions, on, "_tile") for side in (replicated, tiled)
    )
    return replicated.join(tiled, [on, "_tile"]).drop("_tile")
