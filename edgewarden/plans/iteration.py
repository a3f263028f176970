"""Iterative DataFrame computations with periodic checkpointing."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from edgewarden.functions.sql import Sql
from edgewarden.plans.checkpoints import Checkpoint

STEPS_PER_CHECKPOINT = 4

Step = Callable[[DataFrame], DataFrame]


class NotConverged(RuntimeError):
    """Raised when a computation reaches its step limit before converging."""


def iterate_with_checkpoints(
    state: DataFrame,
    step: Step,
    *,
    active: Sql = "true",
    max_steps: int | None = None,
    steps_per_checkpoint: int = STEPS_PER_CHECKPOINT,
) -> Iterator[tuple[Checkpoint, int | None]]:
    """Apply ``step`` until no row is ``active`` or ``max_steps`` is reached.

    Yields each checkpoint, whose ``active`` metric counts the active rows, and the number of steps
    remaining. Several steps run as one Spark job between checkpoints, so ``step`` must be safe to
    apply to a converged state. Each checkpoint replaces the previous one; after an executor loss,
    only the steps since the last checkpoint are recomputed.
    """
    if max_steps is not None and max_steps < 0:
        raise ValueError(f"the step limit cannot be negative: {max_steps}")
    remaining, previous = max_steps, None
    while True:
        n_steps = steps_per_checkpoint
        if remaining is not None:
            n_steps = min(n_steps, remaining)
            remaining -= n_steps
        for _ in range(n_steps):
            state = step(state)
        current = Checkpoint(state, active=f"count_if({active})")
        if previous is not None:
            previous.discard()
        yield current, remaining
        if remaining == 0 or not current.metrics["active"]:
            return
        previous, state = current, current.rows


def run_until_converged(
    state: DataFrame,
    step: Step,
    active: Sql,
    max_steps: int | None = None,
    steps_per_checkpoint: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Apply ``step`` until no row is ``active``, or raise ``NotConverged`` after ``max_steps``."""
    *_, (last, _) = iterate_with_checkpoints(
        state,
        step,
        active=active,
        max_steps=max_steps,
        steps_per_checkpoint=steps_per_checkpoint,
    )
    if last.metrics["active"]:
        last.discard()
        raise NotConverged(
            f"{last.metrics['active']} rows were still changing at the step limit"
        )
    return last.rows


def run_steps(
    state: DataFrame,
    step: Step,
    max_steps: int | None,
    active: Sql = "true",
    steps_per_checkpoint: int = STEPS_PER_CHECKPOINT + 1,
) -> DataFrame:
    """Apply ``step`` up to ``max_steps`` times, stopping early once no row is ``active``."""
    *_, (last, _) = iterate_with_checkpoints(
        state,
        step,
        active=active,
        max_steps=max_steps,
        steps_per_checkpoint=steps_per_checkpoint,
    )
    return last.rows
