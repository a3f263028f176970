"""Lossless export and import of a stored graph as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from edgewarden.sources.files import join_path
from edgewarden.sources.store import EDGE_SCHEMA, VERTEX_SCHEMA, Store
from edgewarden.sources.versions import VersionLog, get_latest_folder

# Spark's default timestamp format would truncate microseconds to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_store(store: Store, location: str) -> None:
    """Write all columns to the ``vertices`` and ``edges`` folders of a new export version."""
    with VersionLog(store.vertices.sparkSession, location).commit() as version:
        store.vertices.write.options(**_JSON_OPTIONS).json(
            join_path(version.folder, "vertices")
        )
        store.edges.write.options(**_JSON_OPTIONS).json(
            join_path(version.folder, "edges")
        )


def import_store(spark: SparkSession, location: str) -> Store:
    """Load the latest export at ``location``. A malformed record fails the job that reads it."""
    folder = get_latest_folder(spark, location)

    def read_table(name: str, schema: str) -> DataFrame:
        reader = spark.read.schema(schema).options(mode="FAILFAST", **_JSON_OPTIONS)
        return reader.json(join_path(folder, name))

    return Store(
        read_table("vertices", VERTEX_SCHEMA), read_table("edges", EDGE_SCHEMA)
    )
