"""A stored graph: one vertex table and one edge table, identified by row keys.

The graph ``name`` at a location is the pair ``<name>_vertices.parquet`` and
``<name>_edges.parquet``. Graphs that this library writes keep that pair in a version folder under
``<name>.graph``, so both tables are committed atomically.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgewarden.functions.properties import ENTRY_TYPE
from edgewarden.functions.visibility import Reader
from edgewarden.sources.files import join_path
from edgewarden.sources.versions import VersionLog

VERTEX_COLUMNS = {
    "row_key": "STRING",
    "long_id": "BIGINT",
    "visibility": "STRING",
    "properties": f"ARRAY<{ENTRY_TYPE}>",
    "written_at": "TIMESTAMP_NTZ",
}
EDGE_COLUMNS = {
    "row_key": "STRING",
    "label": "STRING",
    "out_key": "STRING",
    "in_key": "STRING",
    "out_long_id": "BIGINT",
    "in_long_id": "BIGINT",
    "visibility": "STRING",
    "properties": f"ARRAY<{ENTRY_TYPE}>",
    "written_at": "TIMESTAMP_NTZ",
}
VERTEX_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in VERTEX_COLUMNS.items()
)
EDGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EDGE_COLUMNS.items()
)

# A vertex and an edge may share a row key, so elements need a composite key.
ELEMENT_KEY = ["kind", "row_key"]
IS_KNOWN_KIND = "coalesce(kind IN ('vertex', 'edge'), false)"


def union_elements(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Union vertices and edges, adding a ``kind`` column and filling missing columns with null."""
    return vertices.selectExpr("'vertex' AS kind", "*").unionByName(
        edges.selectExpr("'edge' AS kind", "*"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Store:
    """The two tables of a stored graph, unfiltered unless ``visible_to`` was applied."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_elements(cls, elements: DataFrame) -> "Store":
        """Split ``elements`` by ``kind`` into vertex and edge tables."""
        return cls(
            elements.filter("kind = 'vertex'").selectExpr(*VERTEX_COLUMNS),
            elements.filter("kind = 'edge'").selectExpr(*EDGE_COLUMNS),
        )

    def elements(self) -> DataFrame:
        """Return vertices and edges as one DataFrame with a ``kind`` column."""
        return union_elements(self.vertices, self.edges)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Store":
        """Apply ``func`` to both tables."""
        return Store(func(self.vertices), func(self.edges))

    def visible_to(self, reader: Reader) -> "Store":
        """Filter to elements visible to ``reader``. Property entries need a separate check."""
        return self.transform(lambda table: table.filter(reader.sees()))


def check_graph_name(name: str) -> None:
    """Raise ``ValueError`` for an invalid name, such as an empty one or a path traversal."""
    if not isinstance(name, str) or not re.fullmatch(
        r"[A-Za-z0-9][A-Za-z0-9_-]*", name
    ):
        raise ValueError(f"not a graph name: {name!r}")


def _graph_versions(spark: SparkSession, location: str, name: str) -> VersionLog:
    if not location:
        raise ValueError("the graph's location is required")
    check_graph_name(name)
    return VersionLog(spark, join_path(location, f"{name}.graph"))


def _table_paths(folder: str, name: str) -> tuple[str, str]:
    return join_path(folder, f"{name}_vertices.parquet"), join_path(
        folder, f"{name}_edges.parquet"
    )


def read_store(spark: SparkSession, location: str, name: str = "store") -> Store:
    """Read the latest version of the graph ``name``. Missing long id columns are read as null."""
    versions = _graph_versions(spark, location, name).current()
    vertex_path, edge_path = _table_paths(
        versions[-1].folder if versions else location, name
    )
    return Store(
        spark.read.schema(VERTEX_SCHEMA).parquet(vertex_path),
        spark.read.schema(EDGE_SCHEMA).parquet(edge_path),
    )


def write_store(store: Store, location: str, name: str = "store") -> Store:
    """Publish ``store`` as the next version of the graph ``name`` and read it back.

    Columns outside the store schema are also written, but ``read_store`` ignores them.
    """
    spark = store.vertices.sparkSession
    tables = (store.vertices, store.edges)
    with _graph_versions(spark, location, name).commit() as version:
        paths = _table_paths(version.folder, name)
        for table, path in zip(tables, paths):
            table.write.parquet(path)
    return Store(
        *(spark.read.schema(t.schema).parquet(path) for t, path in zip(tables, paths))
    )
