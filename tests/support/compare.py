"""Helpers for comparing results against DuckDB and building small test inputs."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewarden import PropertyGraph
from edgewarden.jobs.sql import with_definitions


def query_duckdb(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and the shared definitions."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.execute(with_definitions(sql)).fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_rows(rows):
        rows = rows.collect() if hasattr(rows, "collect") else rows
        return sorted(
            map(tuple, rows), key=lambda r: repr([v for v in r if type(v) is not float])
        )

    def values_match(a, b):
        return (
            math.isclose(a, b, abs_tol=1e-12) if type(a) is type(b) is float else a == b
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def assert_same_store(actual, expected):
    assert_same_rows(actual.elements(), expected.elements())


def make_graph(spark, edges, attribute_schema="", ids=()):
    """Build a graph from edge tuples of ``src``, ``dst`` and the ``attribute_schema`` columns."""
    schema = ", ".join(filter(None, ["src BIGINT, dst BIGINT", attribute_schema]))
    vertices = make_df(spark, [(id,) for id in ids], "id BIGINT")
    return PropertyGraph.build(vertices, make_df(spark, edges, schema))


def make_df(spark, rows, schema):
    """Create a JVM-backed DataFrame via Arrow, so reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def get_physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
