"""DuckDB reference queries that independently compute job results from the input tables.

Each ``<job>.sql`` holds one query, which may reference the CTEs in ``shared/`` (one per file).
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _load_statements(directory: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (file for file in directory.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


QUERIES = _load_statements(files(__name__))
_SHARED_DEFINITIONS = _load_statements(files(__name__) / "shared")


def with_definitions(query: str) -> str:
    """Prepend the shared CTEs that ``query`` needs, in dependency order."""
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _SHARED_DEFINITIONS and name not in required_ctes:
                collect_dependencies(_SHARED_DEFINITIONS[name])
                required_ctes[name] = _SHARED_DEFINITIONS[name]

    collect_dependencies(query)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{query})" if required_ctes else query
    )


def expected_result_queries() -> dict[str, str]:
    """Return a self-contained query for each job whose result can be computed exactly in SQL."""
    return {job: with_definitions(query) for job, query in QUERIES.items()}
