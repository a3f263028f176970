"""Analytics for property graphs with visibility labels, built on Spark DataFrames."""

from edgewarden.algorithms.supersteps import VertexProgram, run_supersteps
from edgewarden.functions.visibility import Reader
from edgewarden.graph import PropertyGraph
from edgewarden.operators.loading import load_graph, to_store
from edgewarden.plans.iteration import NotConverged
from edgewarden.session import build_session
from edgewarden.sources.store import Store, read_store, write_store
from edgewarden.sources.tables import resolve_reader

__all__ = [
    "NotConverged",
    "PropertyGraph",
    "Reader",
    "Store",
    "VertexProgram",
    "build_session",
    "load_graph",
    "read_store",
    "resolve_reader",
    "run_supersteps",
    "to_store",
    "write_store",
]
