"""A graph partitioned into vertex blocks that exchange arrays instead of rows.

The order of the values sent between two blocks is fixed once in their routing tables. After that,
only the values are shuffled, and a task handles a block's messages in a few vectorized operations.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewarden.plans.adjacency import (
    cached,
    create_loop_session,
    choose_partition_count,
)
from edgewarden.plans.packing import pack_arrays, unpack_arrays
from edgewarden.plans.sessions import bind_to_session

# Approximate maximum number of vertices and edges per block. Each task processes one block.
BLOCK_ROWS = 1_000_000
# Sentinel address for the self-message that carries a block's state to its next step.
LOCAL_ORIGIN = -1

_VERTEX, _OUTGOING, _INCOMING = range(3)
_MESSAGE_SCHEMA = "block INT, origin INT, arrays BINARY, tally DECIMAL(38, 9)"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": "int32",
        "origin": "int32",
        "arrays": "binary",
        "tally": pa.decimal128(38, 9),
    }
)


class RoutingTable(NamedTuple):
    """Route ``i`` maps the block's vertex at index ``places[i]`` to message slot ``slots[i]``.

    Slots are sorted ascending. Those in ``[bounds[b], bounds[b + 1])`` are shared with block ``b``.
    """

    places: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-slot ``values`` into one array per block."""
        return np.split(values, self.bounds[1:-1])


class Block(NamedTuple):
    """Vertices sorted by id, their routing tables, and any arrays cached by ``Blocks.holding``.

    A vertex's block id is its hash modulo the number of blocks.
    """

    ids: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    outgoing: RoutingTable
    incoming: RoutingTable
    held: list[np.ndarray] | None


class BlockMessage(NamedTuple):
    """A message carrying ``arrays`` to block ``to``. ``tally`` is a column that Spark can sum."""

    to: int
    arrays: Sequence[np.ndarray]
    tally: int | Decimal = 0


# The arrays received by a block, keyed by sender in ascending order.
Inbox = dict[int, list[np.ndarray]]


def _open(layout: pa.Table, messages: pa.Table | None) -> tuple[Block, Inbox]:
    (row,) = layout.to_pylist()
    ids, hashes, weights, *routes = unpack_arrays(row["layout"])
    cached_arrays = unpack_arrays(row["held"]) if "held" in row else None
    message_rows = [] if messages is None else messages.sort_by("origin").to_pylist()
    inbox = {
        message["origin"]: unpack_arrays(message["arrays"]) for message in message_rows
    }
    return (
        Block(
            ids,
            hashes,
            weights,
            RoutingTable(*routes[:4]),
            RoutingTable(*routes[4:]),
            cached_arrays,
        ),
        inbox,
    )


class Blocks(NamedTuple):
    """A graph cached as one row per block. Only the messages between blocks are shuffled."""

    layout: DataFrame
    n_blocks: int

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return bind_to_session(self.layout.sparkSession, rows).repartitionById(
            self.n_blocks, "block"
        )

    def _apply(
        self, messages: DataFrame | None, arrow_func: Callable, schema: str
    ) -> DataFrame:
        blocks = self.layout.groupBy("block")
        if messages is None:
            return blocks.applyInArrow(lambda layout: arrow_func(layout, None), schema)
        return blocks.cogroup(self._dealt(messages).groupBy("block")).applyInArrow(
            arrow_func, schema
        )

    def exchange(
        self,
        messages: DataFrame | None,
        compute: Callable[[Block, Inbox], Iterable[BlockMessage]],
    ) -> DataFrame:
        """Run ``compute`` on each block and its ``messages``, if any; return the new messages."""

        def process_block(layout: pa.Table, incoming: pa.Table) -> pa.Table:
            block_id, rows = layout["block"][0].as_py(), []
            for dst_block, arrays, metric in compute(*_open(layout, incoming)):
                address = (
                    (block_id, LOCAL_ORIGIN)
                    if dst_block == LOCAL_ORIGIN
                    else (dst_block, block_id)
                )
                rows.append(
                    dict(
                        zip(
                            _MESSAGE_ARROW_SCHEMA.names,
                            (*address, pack_arrays(arrays), metric),
                        )
                    )
                )
            return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)

        return self._apply(messages, process_block, _MESSAGE_SCHEMA)

    def vertex_values(
        self, messages: DataFrame, name: str, data_type: str
    ) -> DataFrame:
        """Return ``(id, <name>)`` from the first array in each block's self-message."""

        def extract_values(layout: pa.Table, incoming: pa.Table) -> pa.Table:
            block, inbox = _open(layout, incoming)
            return pa.table({"id": block.ids, name: inbox[LOCAL_ORIGIN][0]})

        return self._apply(
            messages.filter(f"origin = {LOCAL_ORIGIN}"),
            extract_values,
            f"id BIGINT, {name} {data_type}",
        )

    @contextmanager
    def holding(self, messages: DataFrame | None) -> Iterator["Blocks"]:
        """Yield these blocks with their self-messages cached and attached as ``held``."""
        if messages is None:
            yield self
            return
        self_messages = messages.filter(f"origin = {LOCAL_ORIGIN}").selectExpr(
            "block", "arrays AS held"
        )
        with cached(
            self._dealt(self_messages).sortWithinPartitions("block")
        ) as cached_state:
            yield Blocks(
                self.layout.join(cached_state.hint("merge"), "block", "left"),
                self.n_blocks,
            )


def _downcast_ints(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(-1 - numbers.max(initial=0)))


def _build_block_layout(entries: pa.Table, n_blocks: int) -> pa.Table:
    def get_sorted_columns(kind: int, *names: str) -> list[np.ndarray]:
        filtered = entries.select(names).filter(entries["kind"].to_numpy() == kind)
        return [
            column.to_numpy()
            for column in filtered.sort_by([(n, "ascending") for n in names])
        ]

    arrays = get_sorted_columns(_VERTEX, "id", "via", "weight")
    for kind in (_OUTGOING, _INCOMING):
        *slot_keys, ids, weights = get_sorted_columns(
            kind, "other", "is_copied", "via", "id", "weight"
        )
        is_new_slot = np.ones(len(ids), bool)
        is_new_slot[1:] = np.any([key[1:] != key[:-1] for key in slot_keys], axis=0)
        bounds = np.searchsorted(slot_keys[0][is_new_slot], np.arange(n_blocks + 1))
        routes = np.searchsorted(arrays[0], ids), np.cumsum(is_new_slot) - 1, weights
        arrays += [*map(_downcast_ints, routes), bounds]
    return pa.table({"block": entries["block"][:1], "layout": [pack_arrays(arrays)]})


@contextmanager
def blocks_of(
    vertices: DataFrame,
    n_rows: int,
    *,
    summed: DataFrame | None = None,
    copied: DataFrame | None = None,
) -> Iterator[Blocks]:
    """Partition ``(id, weight)`` vertices and ``(src, dst, weight)`` edges into cached blocks.

    Weights are counts. Both endpoints of every edge must be in ``vertices``, and all ids must have
    the same type.

    Args:
        n_rows: total number of vertices and edges.
        summed: edges stored in their source's block. Edges with the same destination share a slot,
            so any in-degree is supported.
        copied: edges stored in their destination's block. Edges with the same source share a slot,
            so any out-degree is supported.
    """
    spark = vertices.sparkSession
    n_blocks = max(
        choose_partition_count(spark, n_rows), math.ceil(n_rows / BLOCK_ROWS)
    )
    block_id_expr = f"int(pmod(xxhash64({{}}), {n_blocks}))".format
    vertex_exprs = f"{_VERTEX}", "0", "false", "xxhash64(id)", "id", "weight"
    parts = [vertices.selectExpr(block_id_expr("id"), *vertex_exprs)]
    for edges, local, remote in ((summed, "src", "dst"), (copied, "dst", "src")):
        if edges is not None:
            kind = {"src": f"{_OUTGOING}", "dst": f"{_INCOMING}"}
            is_copied = f"{local == 'dst'}"
            shared_slots = edges.selectExpr(
                f"{block_id_expr(local)} AS other", remote
            ).distinct()
            local_block = block_id_expr(local)
            remote_block = block_id_expr(remote)
            parts.append(
                edges.selectExpr(
                    local_block,
                    kind[local],
                    remote_block,
                    is_copied,
                    remote,
                    local,
                    "weight",
                )
            )
            parts.append(
                shared_slots.selectExpr(
                    remote_block, kind[remote], "other", is_copied, remote, remote, "1L"
                )
            )
    entries = reduce(DataFrame.union, parts)
    entries = entries.toDF("block", "kind", "other", "is_copied", "via", "id", "weight")
    entries = entries.withColumn("id", entries.id.cast("bigint"))
    layout = (
        bind_to_session(create_loop_session(spark, n_blocks, by_number=True), entries)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _build_block_layout(block, n_blocks),
            "block INT, layout BINARY",
        )
    )
    with cached(
        layout.repartitionById(n_blocks, "block").sortWithinPartitions("block")
    ) as layout:
        yield Blocks(layout, n_blocks)
