"""Jobs that run Spark SQL statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewarden.functions.properties import property_value
from edgewarden.jobs.inputs import JOB_USER, MAIN_GRAPH, open_store, output_location
from edgewarden.operators.loading import load_graph
from edgewarden.sources.sql_table import SqlTable
from edgewarden.sources.tables import read_table

TYPES_PER_LABEL_QUERY = """
    SELECT src_type, label, dst_type,
           count(*) AS n_edges, count(DISTINCT src) AS n_sources, count(DISTINCT dst) AS n_targets
    FROM triplets
    GROUP BY src_type, label, dst_type
"""
KEY_VALUE_COLUMNS = {"key": "int", "value": "string"}


def graph_sql_views(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    sql: str = TYPES_PER_LABEL_QUERY,
) -> DataFrame:
    """Run SQL over a user's graph; by default, summarise which vertex types each label connects.

    The views ``vertices``, ``edges`` and ``triplets`` contain only data visible to the user.
    Vertices have a ``type`` column; access any property as ``properties['name'].value_text``.
    """
    loaded_graph = load_graph(*open_store(spark, data_dir, graph, user))
    loaded_graph.map_vertices(type=property_value("type")).create_views()
    return spark.sql(sql)


def sql_table_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "key_values",
    replace_managed: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Recreate and populate a key-value table using SQL, then read it back with its row count."""
    kv_table = SqlTable(spark, table)
    kv_table.drop(replace_managed)
    kv_table.create(KEY_VALUE_COLUMNS, output_location(spark, output))
    if not kv_table.is_listed() or kv_table.describe() != KEY_VALUE_COLUMNS:
        raise RuntimeError(f"the catalog does not show {table} as it was created")
    kv_table.insert(read_table(spark, data_dir, "kv_pairs"))
    return kv_table.select_all().withColumn(
        "total_rows", F.expr(f"{kv_table.count()}L")
    )
