"""Publish the warehouse to the analytics database and run the end-to-end batch load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from farelane.concurrency import map_concurrently
from farelane.operators.columns import cast_dates_to_timestamps
from farelane.operators.profiling import count_non_nulls
from farelane.plans.warehouse.layers import (
    COMPRESSION,
    JOIN_SOURCE_TABLES,
    Warehouse,
    denormalize_rides,
)
from farelane.sources.catalog import Database
from farelane.sources.literal import from_rows
from farelane.sources.schemas import RAW_FORMATS
from farelane.sources.tables import clean_table, raw_table
from farelane.workspace import job_folder, subfolder


def publish(database: Database, tables: Mapping[str, DataFrame], root: str) -> None:
    """Recreate a database containing only ``tables``, with dates cast to timestamps."""
    database.drop()
    database.create(subfolder(root, "catalog"))

    def save_table(name: str) -> None:
        database.save(
            name, cast_dates_to_timestamps(tables[name]), compression=COMPRESSION
        )

    map_concurrently(database.spark, save_table, tables)


def describe_tables(database: Database) -> DataFrame:
    """Return the catalog type, row count and non-null count for every column of every table."""

    def describe_columns(table: str) -> list[tuple]:
        column_types = database.describe(table)
        counts = count_non_nulls(database.read(table)).collect()
        return [
            (table, name, column_types[name], total, non_null)
            for name, total, non_null in counts
        ]

    table_stats = map_concurrently(database.spark, describe_columns, database.tables())
    schema = """
        table_name string, column_name string, data_type string,
        row_count bigint, filled_count bigint
    """
    return from_rows(
        database.spark, [row for stats in table_stats for row in stats], schema
    )


def load(warehouse: Warehouse, database: Database) -> DataFrame:
    """Build the clean, joined and catalog tables from raw files; return row and column counts."""
    spark = warehouse.spark
    clean_tables = dict(
        zip(RAW_FORMATS, map_concurrently(spark, warehouse.clean, RAW_FORMATS))
    )
    joined_tables = {"joined": warehouse.join()}
    tables_to_publish = {
        name: clean_tables[name] for name in JOIN_SOURCE_TABLES
    } | joined_tables
    final_steps = [
        warehouse.join_all,
        lambda: publish(database, tables_to_publish, warehouse.root),
    ]
    joined_tables["joined_all"], _ = map_concurrently(
        spark, lambda step: step(), final_steps
    )
    catalog_tables = {name: database.read(name) for name in database.tables()}

    layers = {"clean": clean_tables, "joined": joined_tables, "catalog": catalog_tables}
    datasets = {
        (layer, name): df for layer in layers for name, df in layers[layer].items()
    }
    sizes = map_concurrently(
        spark,
        lambda key: (*key, datasets[key].count(), len(datasets[key].columns)),
        datasets,
    )
    schema = "layer string, dataset string, row_count bigint, column_count int"
    return from_rows(spark, sizes, schema)


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "ride_analytics",
) -> DataFrame:
    """Recreate the analytics database from the clean and joined tables, and describe them.

    Any existing contents of ``database`` are dropped. The result has one row per table and column,
    with its data type, row count and non-null count.
    """
    tables = {name: clean_table(spark, data_dir, name) for name in JOIN_SOURCE_TABLES}
    target_db = Database(spark, database)
    root = output or job_folder(spark, "publish_catalog", data_dir)
    publish(target_db, {**tables, "joined": denormalize_rides(**tables)}, root)
    return describe_tables(target_db)


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "ride_warehouse",
) -> DataFrame:
    """Run the full batch load under the storage root ``output`` and return each dataset's size.

    The input tables are first written to the raw layer in their sources' export formats. If those
    files already exist, call ``load`` directly. Any existing contents of ``database`` are dropped.
    """
    warehouse = Warehouse(
        spark, output or job_folder(spark, "rebuild_warehouse", data_dir)
    )
    map_concurrently(
        spark,
        lambda name: warehouse.land(name, raw_table(spark, data_dir, name)),
        RAW_FORMATS,
    )
    return load(warehouse, Database(spark, database))
