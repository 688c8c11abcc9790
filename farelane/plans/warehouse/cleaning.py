"""Load raw delimited files with explicit schemas and write them as typed Parquet tables.

Each job first lands its table in the source system's export format. If those files already exist,
``Warehouse.clean`` can be called directly. No rows are dropped, and empty fields become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.warehouse.layers import Warehouse
from farelane.sources.tables import raw_table
from farelane.workspace import job_folder


def _land_and_clean(
    spark: SparkSession, data_dir: str, table_name: str, output: str | None
) -> DataFrame:
    warehouse = Warehouse(
        spark, output or job_folder(spark, f"clean_{table_name}", data_dir)
    )
    warehouse.land(table_name, raw_table(spark, data_dir, table_name))
    return warehouse.clean(table_name)


def clean_drivers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write drivers with boolean student and vehicle flags, renaming ``sex`` to ``gender``."""
    return _land_and_clean(spark, data_dir, "drivers", output)


def clean_riders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write riders with a boolean student flag, renaming ``sex`` to ``gender``."""
    return _land_and_clean(spark, data_dir, "riders", output)


def clean_rides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rides with parsed local timestamps, a boolean cancelled flag and the default service.

    Timestamps that fail strict ``yyyy-MM-dd HH:mm`` parsing become null and the row is kept. The UTC
    offset is not applied, since demand depends on local time.
    """
    return _land_and_clean(spark, data_dir, "rides", output)


def clean_ride_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load route points from headerless files and write them with all values unchanged."""
    return _land_and_clean(spark, data_dir, "ride_routes", output)


def clean_ride_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load reviews from headerless files and write them with the text unchanged."""
    return _land_and_clean(spark, data_dir, "ride_reviews", output)


def clean_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily weather with numeric precipitation: 0 for trace amounts, null if invalid."""
    return _land_and_clean(spark, data_dir, "weather", output)


def clean_demographics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write block group medians, keeping the codes as strings to preserve leading zeros."""
    return _land_and_clean(spark, data_dir, "demographics", output)
