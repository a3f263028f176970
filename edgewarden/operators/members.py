"""The collaboration graph: members and the directed links between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.graph import PropertyGraph
from edgewarden.plans.ranking import least_per_key

# Defaults for ids that appear in links but are missing from the members table.
DEFAULT_NAME = "John Doe"
DEFAULT_POSITION = "Missing"


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Keep the first ``(id, name, pos)`` per member, ordered by name then position, nulls last."""
    vertices = members.selectExpr("member_id AS id", "name", "pos")
    return least_per_key(
        vertices, ["id"], "struct(name IS NULL, name, pos IS NULL, pos)"
    )


def build_member_graph(
    members: DataFrame,
    links: DataFrame,
    default_name: str = DEFAULT_NAME,
    default_position: str = DEFAULT_POSITION,
) -> PropertyGraph:
    """Build a graph of all members and links, adding a default vertex for each unknown id."""
    defaults = {
        "name": F.lit(default_name),
        "pos": F.lit(default_position),
        "is_default": "true",
    }
    vertices = deduplicate_members(members).selectExpr("*", "false AS is_default")
    return PropertyGraph.build(vertices, links, defaults)


def with_link_lengths(graph: PropertyGraph) -> PropertyGraph:
    """Drop negative-weight links and set the routing ``length`` to the weight, or 1 if null."""
    valid_edges = graph.edges.filter("weight IS NULL OR weight >= 0")
    return PropertyGraph(graph.vertices, valid_edges).map_edges(
        length="double(coalesce(weight, 1))"
    )
