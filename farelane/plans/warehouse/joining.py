"""Build the denormalised ride tables once, so downstream analyses don't repeat the joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from farelane.concurrency import map_concurrently
from farelane.plans.warehouse.layers import JOIN_SOURCE_TABLES, Warehouse
from farelane.sources.tables import raw_table
from farelane.workspace import job_folder


def _build_clean_layer(
    spark: SparkSession, data_dir: str, output_dir: str, table_names: Iterable[str]
) -> Warehouse:
    warehouse = Warehouse(spark, output_dir)
    map_concurrently(
        spark,
        lambda name: warehouse.clean(name, raw_table(spark, data_dir, name)),
        table_names,
    )
    return warehouse


def join_rides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Left join rides to their drivers, riders and reviews, and write the result.

    A ride with multiple reviews produces one row per review. Rides with no matching review, driver
    or rider are kept, with nulls in those columns.
    """
    output_dir = output or job_folder(spark, "join_rides", data_dir)
    return _build_clean_layer(spark, data_dir, output_dir, JOIN_SOURCE_TABLES).join()


def join_rides_with_context(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the denormalised ride table, enriched with neighbourhood income and daily weather.

    Incomes are the medians for the driver's and rider's home block groups. The enrichment neither
    adds nor drops rows.
    """
    output_dir = output or job_folder(spark, "join_rides_with_context", data_dir)
    warehouse = _build_clean_layer(
        spark, data_dir, output_dir, [*JOIN_SOURCE_TABLES, "demographics", "weather"]
    )
    warehouse.join()
    return warehouse.join_all()
