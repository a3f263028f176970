"""A property graph backed by vertex and edge DataFrames, with its structural operators."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import join_endpoints, salted_join
from edgewarden.sources.store import union_elements

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert a SQL string to a Column; return an existing Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct source and destination ids of ``edges``."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def find_dangling_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the distinct endpoint ids of ``edges`` that are missing from ``vertices``."""
    # Avoid an anti-join: Spark may push it below the distinct, causing skew on high-degree ids.
    joined = edge_endpoints(edges).join(
        vertices.selectExpr("id", "true AS known"), "id", "left"
    )
    return joined.filter("known IS NULL").drop("known")


def _as_named_columns(expressions: Mapping[str, Expression]) -> dict[str, Column]:
    return {name: as_column(expression) for name, expression in expressions.items()}


@dataclass(frozen=True)
class PropertyGraph:
    """A directed multigraph.

    ``vertices`` has a unique bigint ``id``; ``edges`` has ``src`` and ``dst``. Every other column
    is an attribute. Operators accept Columns or SQL strings and return a new graph.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def build(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        defaults: Mapping[str, Expression] | None = None,
    ) -> "PropertyGraph":
        """Build a graph in which every edge endpoint has a vertex.

        Each dangling endpoint gets a placeholder (*phantom*) vertex with the attributes in
        ``defaults``. Its other attributes are null.
        """
        phantoms = find_dangling_endpoints(edges, vertices).withColumns(
            _as_named_columns(defaults or {})
        )
        # Unlike an outer join, a union allows predicate pushdown of later vertex filters.
        return cls(vertices.unionByName(phantoms, allowMissingColumns=True), edges)

    def triplets(self) -> DataFrame:
        """Return edges with endpoint attributes as ``src_<attribute>`` and ``dst_<attribute>``."""
        return join_endpoints(self.edges, self.vertices, "left", unique_keys=True)

    def elements(self) -> DataFrame:
        """Union vertices and edges with a ``kind`` column. Edges use ``src`` as their ``id``."""
        return union_elements(self.vertices, self.edges.selectExpr("src AS id", "*"))

    def summary(self) -> DataFrame:
        """Return a row of ``n_vertices`` and ``n_edges``, including phantoms and parallel edges."""
        return self.elements().selectExpr(
            "count_if(kind = 'vertex') AS n_vertices",
            "count_if(kind = 'edge') AS n_edges",
        )

    def map_vertices(self, **attributes: Expression) -> "PropertyGraph":
        """Add or replace vertex attributes without changing the graph structure."""
        if "id" in attributes:
            raise ValueError("a vertex's id is not an attribute")
        return PropertyGraph(
            self.vertices.withColumns(_as_named_columns(attributes)), self.edges
        )

    def map_edges(self, **attributes: Expression) -> "PropertyGraph":
        """Add or replace edge attributes without changing the graph structure."""
        if {"src", "dst"} & attributes.keys():
            raise ValueError("an edge's ends are not attributes")
        return PropertyGraph(
            self.vertices, self.edges.withColumns(_as_named_columns(attributes))
        )

    def join_vertices(self, attributes: DataFrame) -> "PropertyGraph":
        """Left join ``attributes`` (one row per ``id``); unmatched vertices get nulls."""
        return PropertyGraph(self.vertices.join(attributes, "id", "left"), self.edges)

    def reverse(self) -> "PropertyGraph":
        """Reverse the direction of every edge."""
        reversed_edges = self.edges.selectExpr(
            "dst AS src", "src AS dst", "* EXCEPT (src, dst)"
        )
        return PropertyGraph(self.vertices, reversed_edges)

    def subgraph(
        self,
        vertex_predicate: Expression | None = None,
        edge_predicate: Expression | None = None,
    ) -> "PropertyGraph":
        """Keep the matching vertices and the edges between them whose triplets match."""
        if vertex_predicate is None and edge_predicate is None:
            return self
        vertices = self.vertices
        if vertex_predicate is not None:
            vertices = vertices.filter(vertex_predicate)
        triplets = join_endpoints(self.edges, vertices)
        if edge_predicate is not None:
            triplets = triplets.filter(edge_predicate)
        return PropertyGraph(vertices, triplets.select(*self.edges.columns))

    def _vertices_in(self, other: "PropertyGraph") -> DataFrame:
        return self.vertices.join(other.vertices.selectExpr("id"), "id")

    def mask(self, other: "PropertyGraph") -> "PropertyGraph":
        """Keep the vertices and edges also present in ``other``, with this graph's attributes.

        Edges join on endpoints. Parallel edges are preserved here and deduplicated in ``other``.
        """
        endpoint_pairs = other.edges.selectExpr("src", "dst").distinct()
        salt_column = "row_key" if "row_key" in self.edges.columns else None
        return PropertyGraph(
            self._vertices_in(other),
            salted_join(self.edges, endpoint_pairs, ["src", "dst"], spread=salt_column),
        )

    def filter(
        self,
        preprocess: Callable[["PropertyGraph"], "PropertyGraph"],
        vertex_predicate: Expression | None = None,
        edge_predicate: Expression | None = None,
    ) -> "PropertyGraph":
        """Filter on the output of ``preprocess``, keeping the original attributes in the result.

        The matching vertex ids are materialized eagerly, so they are computed only once.
        """
        prepared = preprocess(self)
        vertices = prepared.vertices.filter(
            "true" if vertex_predicate is None else vertex_predicate
        )
        vertices = materialize(
            vertices.select("id") if edge_predicate is None else vertices
        )
        filtered_graph = PropertyGraph(vertices, prepared.edges)
        if vertex_predicate is not None or edge_predicate is not None:
            filtered_graph = filtered_graph.subgraph("true", edge_predicate)
        if prepared.edges is self.edges and edge_predicate is None:
            # These are already the original edges, so skip the mask join to avoid a full shuffle.
            return PropertyGraph(
                self._vertices_in(filtered_graph), filtered_graph.edges
            )
        return self.mask(filtered_graph)

    def group_edges(self, **aggregates: Expression) -> "PropertyGraph":
        """Merge parallel edges into a single edge with ``aggregates`` as its attributes."""
        if not aggregates:
            return PropertyGraph(
                self.vertices, self.edges.selectExpr("src", "dst").distinct()
            )
        agg_columns = [
            column.alias(name) for name, column in _as_named_columns(aggregates).items()
        ]
        return PropertyGraph(
            self.vertices, self.edges.groupBy("src", "dst").agg(*agg_columns)
        )

    def aggregate_messages(
        self, to: str = "dst", **aggregates: Expression
    ) -> DataFrame:
        """Aggregate triplets by their ``to`` endpoint, returning one row per receiving ``id``."""
        if to not in ("src", "dst"):
            raise ValueError(f"messages go to 'src' or 'dst', not {to!r}")
        agg_columns = [
            column.alias(name) for name, column in _as_named_columns(aggregates).items()
        ]
        return self.triplets().groupBy(F.expr(f"{to} AS id")).agg(*agg_columns)

    def create_views(self, prefix: str = "") -> None:
        """Register ``vertices``, ``edges`` and ``triplets`` as temp views with a name prefix."""
        self.vertices.createOrReplaceTempView(f"{prefix}vertices")
        self.edges.createOrReplaceTempView(f"{prefix}edges")
        self.triplets().createOrReplaceTempView(f"{prefix}triplets")

    def checkpoint(self) -> "PropertyGraph":
        """Materialize the graph to the shared directory and return the checkpointed copy."""
        return PropertyGraph(materialize(self.vertices), materialize(self.edges))

    def persist(
        self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
    ) -> "PropertyGraph":
        """Cache the vertex and edge DataFrames for reuse."""
        return PropertyGraph(self.vertices.persist(level), self.edges.persist(level))

    def unpersist(self) -> "PropertyGraph":
        """Remove the vertex and edge DataFrames from the cache."""
        return PropertyGraph(self.vertices.unpersist(), self.edges.unpersist())
