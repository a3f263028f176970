"""Minimum-value propagation along edges, used by shortest paths and connected components."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql
from edgewarden.plans.adjacency import RECEIVER, Adjacency, own
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.iteration import (
    NotConverged,
    Step,
    iterate_with_checkpoints,
    run_until_converged,
)
from edgewarden.plans.sessions import bind_to_session

# Switch to delta iteration once the state has at least this many rows and at most this fraction of
# them is still changing.
FREEZE_ROWS, FREEZE_SHARE = 500_000, 0.01


def make_relaxation_step(
    adjacency: Adjacency, message_exprs: Mapping[str, Sql]
) -> Step:
    """Build a superstep over ``(id, *message_exprs, changed)`` that keeps each vertex's minimum values.

    ``message_exprs`` maps each value column to the message a ``changed`` vertex sends over a ``link``.
    """
    min_exprs = {
        name: f"min(if(link IS NULL, {name}, {expr}))"
        for name, expr in message_exprs.items()
    }
    changed = " OR ".join(
        f"NOT {expr} <=> min({own(name)})" for name, expr in min_exprs.items()
    )
    receiver = F.expr(f"{RECEIVER} AS id")
    aggregates = [
        F.expr(f"{expr} AS {name}")
        for name, expr in {**min_exprs, "changed": changed}.items()
    ]
    return (
        lambda state: adjacency.scatter(state, "changed")
        .groupBy(receiver)
        .agg(*aggregates)
    )


def _finish_with_delta_iteration(
    adjacency: Adjacency, state: DataFrame, step: Step, max_steps: int | None
) -> DataFrame:
    """Iterate to convergence on only the rows that improve on ``state``, which stays cached in place.

    The last supersteps on a high-diameter graph touch few vertices, so this keeps shuffles small.
    """
    value_columns = [
        column for column in state.columns if column not in ("id", "changed")
    ]
    is_improved = " OR ".join(
        f"NOT least({name}, was.{name}) <=> was.{name}" for name in value_columns
    )
    min_exprs = [f"least({name}, was.{name}) AS {name}" for name in value_columns]
    snapshot = state.selectExpr("id", f"struct({', '.join(value_columns)}) AS was")
    snapshot = bind_to_session(adjacency.lists.sparkSession, snapshot)
    snapshot = snapshot.repartition("id").sortWithinPartitions("id").persist()

    def update_delta(delta: DataFrame) -> DataFrame:
        joined = step(delta).join(snapshot.hint("merge"), "id", "left")
        return joined.filter(is_improved).selectExpr("id", *min_exprs, "changed")

    try:
        delta = run_until_converged(
            state.filter("changed"), update_delta, "changed", max_steps
        )
    finally:
        snapshot.unpersist()
    return materialize(state.join(delta, "id", "left_anti").union(delta))


def propagate_minimum(
    adjacency: Adjacency,
    seeds: DataFrame,
    message_exprs: Mapping[str, Sql],
    max_steps: int | None = None,
) -> DataFrame:
    """Return the converged ``(id, *message_exprs)`` for vertices reachable from ``seeds``."""
    step = make_relaxation_step(adjacency, message_exprs)
    initial_state = seeds.selectExpr("id", *message_exprs, "true AS changed")
    for state, remaining_steps in iterate_with_checkpoints(
        initial_state, step, active="changed", max_steps=max_steps
    ):
        n_active = state.metrics["active"]
        if not n_active:
            return state.rows.drop("changed")
        if state.count >= FREEZE_ROWS and n_active <= FREEZE_SHARE * state.count:
            with state:
                return _finish_with_delta_iteration(
                    adjacency, state.rows, step, remaining_steps
                ).drop("changed")
    raise NotConverged(
        f"{n_active} vertices were still changing after {max_steps} supersteps"
    )
