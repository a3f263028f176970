"""DataFrame size estimation for broadcast and repartitioning decisions."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewarden.plans.checkpoints import materialize

# Below this much input per core, a scan may have fewer row groups than there are cores.
ROW_GROUP_BYTES = 32 * 1024 * 1024


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def has_plan_node(rows: DataFrame, *node_types: str) -> bool:
    """Check whether the analyzed plan of ``rows`` has any of ``node_types``, such as ``JOIN``."""
    plan = rows._jdf.queryExecution().analyzed()
    patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return any(
        plan.containsPattern(patterns.withName(node_type)) for node_type in node_types
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Whether the tables behind ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` has small inputs and no join or generator that could fan them out."""
    return has_small_inputs(rows) and not has_plan_node(rows, "JOIN", "GENERATE")


def with_known_size(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with a known size, for a join side often much smaller than its inputs.

    The rows are materialized unless the inputs are already small and the plan has no generator,
    whose output size Spark does not estimate. If the result is small enough to broadcast, the
    other side of the join avoids a shuffle.
    """
    is_small = has_small_inputs(rows) and not has_plan_node(rows, "GENERATE")
    return rows if is_small else materialize(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``rows`` is within the session's threshold."""
    rows = with_known_size(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before costly per-row work; skip large inputs."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if input_bytes(rows) < cores * ROW_GROUP_BYTES
        else rows
    )
