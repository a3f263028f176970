"""Create, populate and inspect a catalog table using Spark SQL."""

import logging
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from edgewarden.functions.sql import quote
from edgewarden.sources.files import create_folder, join_path, qualify_path

log = logging.getLogger(__name__)


class SqlTable:
    """A handle to the table ``name`` in the session's current database."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"not a table name: {name!r}")
        self.spark = spark
        self.name = name

    def drop(self, replace_managed: bool = False) -> None:
        """Drop the table from the catalog if it exists, keeping its data files.

        Dropping a managed table would delete its data, so this raises ``ValueError`` instead. With
        ``replace_managed``, the table is renamed to ``<name>_replaced_<suffix>`` to free the name.
        """
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType == "MANAGED"
        ):
            if not replace_managed:
                raise ValueError(
                    f"{self.name} is a managed table; replace it or pick another name"
                )
            backup_name = f"{self.name}_replaced_{uuid.uuid4().hex[:12]}"
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {backup_name}")
            log.info("the managed table %s is kept as %s", self.name, backup_name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def create(self, columns: Mapping[str, str], location: str) -> None:
        """Create an empty external Parquet table in a new folder under ``location``."""
        schema_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in columns.items()
        )
        folder = join_path(location, f"{self.name}-{uuid.uuid4().hex}")
        create_folder(self.spark, folder)
        # The catalog would resolve a relative path against the warehouse directory.
        uri = quote(qualify_path(self.spark, folder))
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet LOCATION {uri}"
        )

    def is_listed(self) -> bool:
        """Return whether the table appears in ``SHOW TABLES``."""
        return bool(self.spark.sql(f"SHOW TABLES LIKE {quote(self.name)}").collect())

    def describe(self) -> dict[str, str]:
        """Return each column's data type as reported by the catalog."""
        rows = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        return {row.col_name: row.data_type for row in rows}

    def insert(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by position."""
        self.spark.sql(f"INSERT INTO {self.name} SELECT * FROM {{rows}}", rows=rows)

    def select_all(self) -> DataFrame:
        """Return all rows in the table."""
        return self.spark.sql(f"SELECT * FROM {self.name}")

    def count(self) -> int:
        """Return the row count."""
        return self.spark.sql(f"SELECT count(*) FROM {self.name}").first()[0]
