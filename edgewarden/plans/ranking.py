"""Deduplication and top-N selection without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql

# The largest window group limit that Spark applies before the shuffle.
MAX_PER_GROUP = 1000


def least_per_key(rows: DataFrame, keys: Sequence[str], order_by: Sql) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each key. Tied rows must be identical.

    Each column is aggregated separately so that Spark can prune unused columns.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    aggregates = [
        F.expr(f"min_by(`{column}`, {order_by}) AS `{column}`") for column in value_cols
    ]
    return rows.groupBy(*keys).agg(*aggregates)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_by: Sql) -> DataFrame:
    """Return the whole row with the largest ``order_by`` per key. Tied rows must be identical."""
    value_cols = ", ".join(
        f"`{column}`" for column in rows.columns if column not in keys
    )
    latest = rows.groupBy(*keys).agg(
        F.expr(f"max_by(struct({value_cols}), {order_by}) AS _latest")
    )
    return latest.selectExpr(*keys, "_latest.*")


def top_per_group(
    rows: DataFrame, partition_by: Sql, order_by: Sql, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, ranked from 1 in ``place``.

    Each task emits at most ``limit`` rows per group, regardless of the group's size.
    """
    if not 1 <= limit <= MAX_PER_GROUP:
        raise ValueError(
            f"the limit must lie between 1 and {MAX_PER_GROUP}, not {limit}"
        )
    row_number = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
    )
    return rows.selectExpr("*", row_number).filter(f"place <= {limit}")
