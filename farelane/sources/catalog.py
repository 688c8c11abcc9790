"""Databases, managed tables and views in Spark's catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.files import qualify_path
from farelane.workspace import unique_folder_name, subfolder

# Hive defaults to plain text, where a newline inside a value would start a new row.
_FORMAT_OPTIONS = {"hive": {"fileFormat": "parquet"}}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """A catalog database. Uses qualified table names and never changes the current database.

    The ``table_format`` "hive" requires a session with Hive support.
    """

    spark: SparkSession
    name: str
    table_format: str = "parquet"

    def create(self, root: str) -> None:
        """Create the database, if it doesn't exist, in a unique folder under ``root``.

        This keeps orphaned files from blocking table creation, and ensures that dropping the
        database deletes nothing else.
        """
        folder = _quote_literal(
            qualify_path(self.spark, subfolder(root, unique_folder_name(self.name)))
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {folder}"
        )

    def drop(self) -> None:
        """Drop the database and its tables, if it exists."""
        self.spark.sql(
            f"DROP DATABASE IF EXISTS {_quote_identifier(self.name)} CASCADE"
        )

    def save(
        self, table: str, df: DataFrame, mode: str = "error", **options: object
    ) -> None:
        """Save a managed table with the given writer ``options``. Fails by default if it exists."""
        options = _FORMAT_OPTIONS.get(self.table_format, {}) | options
        df.write.saveAsTable(self._full_name(table), self.table_format, mode, **options)

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.table(self._full_name(table))

    def has(self, table: str) -> bool:
        """Return whether the database exists and contains the table."""
        return self.spark.catalog.tableExists(self._full_name(table))

    def drop_table(self, table: str) -> None:
        """Drop a table, if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._full_name(table)}")

    def tables(self) -> list[str]:
        """Return the database's sorted table names, excluding temporary views."""
        rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def describe(self, table: str) -> dict[str, str]:
        """Return the SQL type of each column of a table, as recorded in the catalog."""
        rows = self.spark.sql(f"DESCRIBE TABLE {self._full_name(table)}").collect()
        return {
            name: data_type
            for name, data_type, _ in rows
            if name and not name.startswith("#")
        }

    def _full_name(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"


def list_databases(spark: SparkSession) -> list[str]:
    """Return the sorted names of the catalog's databases."""
    return sorted(row.namespace for row in spark.sql("SHOW DATABASES").collect())


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under the given name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def list_functions(spark: SparkSession, pattern: str = "*") -> DataFrame:
    """Return the SQL functions whose names match ``pattern``."""
    return spark.sql(f"SHOW FUNCTIONS LIKE {_quote_literal(pattern)}")


def describe_function(spark: SparkSession, name: str) -> str:
    """Return the usage text and examples for a SQL function."""
    lines = spark.sql(f"DESCRIBE FUNCTION EXTENDED {_quote_identifier(name)}").collect()
    return "\n".join(line for (line,) in lines)
