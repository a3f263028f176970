"""2D edge partitioning: edges stay cached while the state of both endpoints is shuffled to them."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.plans.adjacency import (
    cached,
    create_loop_session,
    choose_partition_count,
)
from edgewarden.plans.checkpoints import Checkpoint
from edgewarden.plans.sessions import bind_to_session


class EdgeGrid(NamedTuple):
    """Vertices are hashed into buckets, and the edges between two buckets form one cached cell.

    Regardless of degree, a vertex's edges span at most one cell per bucket, and its state is sent
    once to each cell that contains any of them. ``routes`` lists those cells for each vertex.
    """

    cells: DataFrame
    routes: DataFrame
    n_cells: int

    def triplets(self, state: DataFrame) -> DataFrame:
        """Inner join edges to ``state`` on both endpoints as ``src_<column>``, ``dst_<column>``."""
        state_cols = [name for name in state.columns if name != "id"]
        # Nesting the columns prevents per-endpoint column pruning, so both joins reuse one shuffle.
        nested_state = F.array(F.struct(*state_cols)).alias("_state")
        replicated = (
            bind_to_session(self.cells.sparkSession, state)
            .join(self.routes.hint("merge"), "id")
            .select("id", nested_state, F.explode("_cells").alias("_cell"))
            .repartitionById(self.n_cells, "_cell")
        )
        triplets = self.cells
        for endpoint in ("src", "dst"):
            fields = (
                f"element_at(_state, 1).`{name}` AS `{endpoint}_{name}`"
                for name in state_cols
            )
            endpoint_state = replicated.selectExpr(
                "_cell", f"id AS {endpoint}", *fields
            )
            triplets = triplets.join(endpoint_state.hint("merge"), [endpoint, "_cell"])
        return triplets.drop("_cell")


@contextmanager
def grid_of(edges: DataFrame, load: int = 1) -> Iterator[EdgeGrid]:
    """Yield a cached ``EdgeGrid`` for ``edges`` (``src``, ``dst`` and any attributes).

    ``load`` is the number of state values per vertex. The cell count grows by about that factor,
    so that wider rows do not increase the task size.
    """
    with Checkpoint(edges) as checkpoint:
        spark = checkpoint.rows.sparkSession
        n_buckets = math.isqrt(
            2 * load * choose_partition_count(spark, checkpoint.count)
        )
        n_cells = n_buckets * (n_buckets + 1) // 2
        buckets = ", ".join(
            f"pmod(xxhash64({endpoint}), {n_buckets})" for endpoint in ("src", "dst")
        )
        low = f"least({buckets})"
        high = f"greatest({buckets})"
        partitioned = (
            checkpoint.read_with(create_loop_session(spark, n_cells, by_number=True))
            .selectExpr("*", f"int({high} * ({high} + 1) DIV 2 + {low}) AS _cell")
            .repartitionById(n_cells, "_cell")
        )
        with cached(partitioned.sortWithinPartitions("src", "_cell")) as cells:
            endpoints = cells.selectExpr(
                "explode(array(src, dst)) AS id", "_cell"
            ).distinct()
            vertex_cells = (
                endpoints.repartition("id")
                .groupBy("id")
                .agg(F.expr("collect_list(_cell) _cells"))
            )
            with cached(vertex_cells.sortWithinPartitions("id")) as routes:
                yield EdgeGrid(cells, routes, n_cells)
