"""Warehouse tables computed on the fly, for ad hoc queries that don't warrant a full load."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.warehouse.layers import (
    JOIN_SOURCE_TABLES,
    denormalize_rides,
    with_income_and_weather,
)
from farelane.sources.schemas import RAW_SCHEMAS
from farelane.sources.tables import clean_table, raw_table

RAW_PREFIX = "raw_"
VIEW_NAMES = (
    *RAW_SCHEMAS,
    *(RAW_PREFIX + name for name in RAW_SCHEMAS),
    "joined",
    "joined_all",
)


def view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build one of ``VIEW_NAMES``: a clean table, a raw table, or one of the two joined tables."""
    if name == "joined":
        return denormalize_rides(
            *(view(spark, data_dir, source) for source in JOIN_SOURCE_TABLES)
        )
    if name == "joined_all":
        sources = ("joined", "demographics", "weather")
        return with_income_and_weather(
            *(view(spark, data_dir, source) for source in sources)
        )
    read_table = raw_table if name.startswith(RAW_PREFIX) else clean_table
    return read_table(spark, data_dir, name.removeprefix(RAW_PREFIX))


def analysis_views(
    spark: SparkSession, data_dir: str, statement: str
) -> dict[str, DataFrame]:
    """Return the views named in a SQL statement. Source tables of other views need not exist."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    return {name: view(spark, data_dir, name) for name in VIEW_NAMES if name in tokens}
