"""Pregel-style vertex programs that pass messages along edges."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewarden.graph import Expression, PropertyGraph, as_column
from edgewarden.plans.adjacency import RECEIVER, adjacency_of
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch
from edgewarden.plans.grid import grid_of
from edgewarden.plans.iteration import STEPS_PER_CHECKPOINT, run_steps

# Active-edge predicate for each direction whose message expressions can read both endpoints.
_IS_ACTIVE = {
    "out": "src__active_out",
    "in": "dst__active_in",
    "either": "src__active_either OR dst__active_either",
    "both": "src__active_both AND dst__active_both",
}
_DIRECTIONS = [*_IS_ACTIVE, "changed"]


@dataclass(frozen=True)
class VertexProgram:
    """The expressions that define a superstep computation, each a Column or SQL string.

    Attributes:
        start: a vertex's initial ``value``, computed from its attributes.
        update: the new value of a vertex that received a message, computed from ``id``, ``value``
            and ``message``.
        merge: an aggregate that combines each vertex's ``message`` rows and skips nulls.
        to_dst: an edge's message to its destination, or null for none, computed from ``src``,
            ``dst``, ``src_value``, ``dst_value`` and the edge's attributes.
        to_src: like ``to_dst``, but sent to the edge's source.
        first_message: if given, delivered to every vertex before the first superstep.
    """

    start: Expression
    update: Expression
    merge: Expression
    to_dst: Expression | None = None
    to_src: Expression | None = None
    first_message: Expression | None = None


def _orient_edges(edges: DataFrame, program: VertexProgram) -> DataFrame:
    """Return each edge oriented from sender to receiver, once per message direction."""
    forward = program.to_dst is not None
    backward = program.to_src is not None
    orientations = ["src, dst, true"] * forward + ["dst, src, false"] * backward
    stack_expr = f"stack({len(orientations)}, {', '.join(orientations)}) AS (_from, _to, forward)"
    oriented = edges.selectExpr(stack_expr, "* EXCEPT (src, dst)")
    return oriented.withColumnsRenamed({"_from": "src", "_to": "dst"})


def _build_initial_state(vertices: DataFrame, program: VertexProgram) -> DataFrame:
    state = vertices.withColumn("value", as_column(program.start))
    if program.first_message is not None:
        state = state.withColumn("message", as_column(program.first_message))
        state = state.withColumn("value", as_column(program.update))
    return state.selectExpr("id", "value", "true AS active")


def _build_messages_with_state(
    scattered: DataFrame, program: VertexProgram
) -> DataFrame:
    """Return ``(id, value, message)`` rows: one per message, plus one with each vertex's own value."""
    attributes = [
        n
        for n in scattered.schema["link"].dataType.names
        if n not in ("dst", "forward")
    ]
    triplets = scattered.selectExpr(
        "link.forward AS _forward",
        "if(link.forward, id, far) AS src",
        "if(link.forward, far, id) AS dst",
        "if(link.forward, value, far_value) AS src_value",
        "if(link.forward, far_value, value) AS dst_value",
        *(f"link.`{name}`" for name in attributes),
    )

    def build_message(
        endpoint: str, message_expr: Expression | None, is_receiver: str
    ) -> Column:
        is_state_row = F.isnull("_forward") & F.lit(endpoint == "dst")
        return F.struct(
            F.col(endpoint).alias("id"),
            is_state_row.alias("is_own"),
            F.when(is_state_row, F.col("dst_value")).alias("value"),
            F.when(
                F.expr(is_receiver),
                None if message_expr is None else as_column(message_expr),
            ).alias("message"),
        )

    to_dst = build_message("dst", program.to_dst, "_forward")
    to_src = build_message("src", program.to_src, "NOT _forward")
    return triplets.select(F.inline(F.array(to_dst, to_src))).filter(
        "is_own OR message IS NOT NULL"
    )


def _apply_vertex_update(
    state: DataFrame, program: VertexProgram, is_active: str
) -> DataFrame:
    updated = F.when(F.expr("has_mail"), as_column(program.update)).otherwise(
        F.expr("value")
    )
    state = state.withColumn("updated", updated)
    other_columns = "* EXCEPT (value, has_mail, message, updated)"
    return state.selectExpr(other_columns, "updated AS value", f"{is_active} AS active")


def _run_on_changes(
    edges: DataFrame,
    initial_state: DataFrame,
    program: VertexProgram,
    max_supersteps: int | None,
) -> DataFrame:
    """Run ``program`` with only changed vertices sending messages, and return the final state."""
    aggregates = (
        F.expr("first(value, true) AS value"),
        F.expr("count(message) > 0 AS has_mail"),
        as_column(program.merge).alias("message"),
    )
    with adjacency_of(_orient_edges(edges, program)) as adjacency:

        def superstep(state: DataFrame) -> DataFrame:
            scattered = adjacency.scatter(state, "active").selectExpr(
                "id", "value", "link", f"{RECEIVER} AS far", "NULL AS far_value"
            )
            aggregated = (
                _build_messages_with_state(scattered, program)
                .groupBy("id")
                .agg(*aggregates)
            )
            return _apply_vertex_update(aggregated, program, "NOT updated <=> value")

        return run_steps(
            initial_state, superstep, max_supersteps, "active", STEPS_PER_CHECKPOINT
        )


def _build_triplet_messages(
    triplets: DataFrame, program: VertexProgram, directions: Sequence[str]
) -> DataFrame:
    """Return ``(id, run, message)`` rows sent by active edges; ``run`` indexes into ``directions``."""
    message_exprs = {"dst": program.to_dst, "src": program.to_src}
    message_columns = []
    for run_index, direction in enumerate(directions):
        value_columns = {
            f"{endpoint}_value": F.col(f"{endpoint}__value_{direction}")
            for endpoint in message_exprs
        }
        # A filter would be pushed down to one endpoint, preventing shuffle reuse between the two.
        message_structs = {
            f"_to_{endpoint}_{direction}": F.struct(
                F.col(endpoint).alias("id"),
                F.lit(run_index).alias("run"),
                F.when(F.expr(_IS_ACTIVE[direction]), as_column(message_expr)).alias(
                    "message"
                ),
            )
            for endpoint, message_expr in message_exprs.items()
            if message_expr is not None
        }
        triplets = triplets.withColumns(value_columns).withColumns(message_structs)
        message_columns.extend(message_structs)
    return triplets.select(F.inline(F.array(*message_columns))).filter(
        "message IS NOT NULL"
    )


def _aggregate_inboxes(
    messages: DataFrame, program: VertexProgram, directions: Sequence[str]
) -> DataFrame:
    """Return one row per receiver, with ``has_mail`` and ``message`` in each ``_inbox_<direction>``."""
    aggregates = F.expr("count(message) > 0 AS has_mail"), as_column(
        program.merge
    ).alias("message")
    by_receiver = messages.groupBy("id")
    if len(directions) > 1:
        by_receiver = by_receiver.pivot("run", list(range(len(directions))))
    return by_receiver.agg(F.struct(*aggregates)).toDF(
        "id", *(f"_inbox_{d}" for d in directions)
    )


def _run_on_triplets(
    edges: DataFrame,
    initial_state: DataFrame,
    program: VertexProgram,
    max_supersteps: int | None,
    directions: Sequence[str],
) -> DataFrame:
    """Run ``program`` per direction with access to both endpoint values, and return the final state.

    Each run has the columns ``_value_<direction>`` and ``_active_<direction>``. A finished run has
    no active edges, so its state stays unchanged while the others continue.
    """
    columns = (
        f"{name} AS _{name}_{d}" for d in directions for name in ("value", "active")
    )
    initial_state = initial_state.selectExpr("id", *columns)
    any_active = " OR ".join(f"_active_{d}" for d in directions)
    with grid_of(edges, load=len(directions)) as grid:

        def superstep(state: DataFrame) -> DataFrame:
            messages = _build_triplet_messages(
                grid.triplets(state), program, directions
            )
            state = (
                _aggregate_inboxes(messages, program, directions)
                .hint("merge")
                .join(state, "id", "right")
            )
            for direction in directions:
                state_columns = {
                    "value": f"_value_{direction}",
                    "active": f"_active_{direction}",
                }
                inbox_col = f"_inbox_{direction}"
                update_input = state.selectExpr(
                    "*", f"{state_columns['value']} AS value", f"{inbox_col}.*"
                )
                update_input = update_input.drop(inbox_col, *state_columns.values())
                state = _apply_vertex_update(
                    update_input, program, "has_mail IS TRUE"
                ).withColumnsRenamed(state_columns)
            return state

        return run_steps(
            initial_state, superstep, max_supersteps, any_active, steps_per_checkpoint=1
        )


@frees_scratch
def run_supersteps(
    graph: PropertyGraph,
    program: VertexProgram,
    direction: str | list[str] = "either",
    max_supersteps: int | None = None,
) -> PropertyGraph:
    """Run ``program`` and return the graph with each vertex's final ``value``.

    In each superstep, active edges send their messages and the receivers update synchronously. All
    edges start active. After that, ``direction`` specifies which endpoint must have received a
    message in the previous superstep, whether or not its value changed: the source (``'out'``), the
    destination (``'in'``), ``'either'`` or ``'both'``. The run ends when no messages are sent or
    after ``max_supersteps``.

    With ``'changed'``, a message is sent only if the sender's value has just changed, and the
    message expression sees null for the receiver's value. This suits idempotent aggregations such as
    a minimum, and saves a join and most checkpoints.

    A list of directions gives the result of a separate run for each, as ``value_<direction>``. All
    except ``'changed'`` share one edge partitioning and one scan of it per superstep.

    Every edge attribute is carried through the shuffle, so select only those the program needs.
    """
    is_list = isinstance(direction, list)
    output_columns = (
        {d: f"value_{d}" for d in direction} if is_list else {direction: "value"}
    )
    if not output_columns or output_columns.keys() - _DIRECTIONS:
        raise ValueError(f"the direction is one of {_DIRECTIONS}, not {direction!r}")
    if program.to_dst is None and program.to_src is None:
        raise ValueError("a program sends to at least one end")
    initial_state = Checkpoint(_build_initial_state(graph.vertices, program)).rows
    result = PropertyGraph(graph.vertices.drop(*output_columns.values()), graph.edges)
    if "changed" in output_columns:
        final_state = _run_on_changes(
            graph.edges, initial_state, program, max_supersteps
        )
        result = result.join_vertices(
            final_state.selectExpr("id", f"value AS {output_columns.pop('changed')}")
        )
    if output_columns:
        final_state = _run_on_triplets(
            graph.edges, initial_state, program, max_supersteps, list(output_columns)
        )
        value_exprs = (f"_value_{d} AS {name}" for d, name in output_columns.items())
        result = result.join_vertices(final_state.selectExpr("id", *value_exprs))
    return result
