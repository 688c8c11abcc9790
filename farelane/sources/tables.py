"""Read the input tables, either raw or with the cleaning rules applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.parsing import flag, minute_time, precipitation
from farelane.sources.schemas import DEFAULT_SERVICE, RAW_SCHEMAS
from farelane.workspace import subfolder

# Rules are keyed by column name, since a name has the same meaning in every raw table.
CLEANING_RULES = {
    "student": flag,
    "vehicle_grand": flag,
    "vehicle_noir": flag,
    "vehicle_elite": flag,
    "cancelled": flag,
    "date_time": minute_time,
    "service": lambda service: F.coalesce(service, F.lit(DEFAULT_SERVICE)),
    "precipitationin": precipitation,
}
COLUMN_RENAMES = {"sex": "gender"}


def clean(raw_df: DataFrame) -> DataFrame:
    """Apply the cleaning rules and column renames to a raw table or stream. No rows are dropped."""
    columns_to_clean = [name for name in raw_df.columns if name in CLEANING_RULES]
    cleaned_columns = {
        name: CLEANING_RULES[name](F.col(name)) for name in columns_to_clean
    }
    return raw_df.withColumns(cleaned_columns).withColumnsRenamed(COLUMN_RENAMES)


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema, avoiding a schema inference job.

    Declared columns missing from the files are read as null; ``profile_columns`` reveals them.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(
        subfolder(data_dir, f"{name}.parquet")
    )


def clean_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table and clean it lazily; unused columns are pruned, so they add no cost."""
    return clean(raw_table(spark, data_dir, name))


def wall_clock_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clean rides with a ``timestamp_ntz`` ``date_time``, independent of session time zone."""
    local_time = minute_time(F.col("date_time"), "timestamp_ntz")
    rides = clean(
        raw_table(spark, data_dir, "rides").withColumn("wall_clock", local_time)
    )
    return rides.withColumn("date_time", F.col("wall_clock")).drop("wall_clock")
