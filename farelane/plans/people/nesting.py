"""Driver details as arrays, maps and structs, for consumers that expect nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.tables import raw_table


def nested_drivers(drivers: DataFrame) -> DataFrame:
    """Build a vehicle array and map, a home coordinate array and a name struct per driver."""
    vehicle_array = F.array("vehicle_make", "vehicle_model")
    name_struct = F.struct(
        F.col("first_name").alias("first"), F.col("last_name").alias("last")
    )
    return drivers.select(
        F.col("id").alias("driver_id"),
        vehicle_array.alias("vehicle_array"),
        F.map_from_arrays(F.lit(["make", "model"]), vehicle_array).alias("vehicle_map"),
        F.array("home_lat", "home_lon").alias("home_array"),
        name_struct.alias("name_record"),
    )


def nest_driver_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested vehicle, home and name columns, plus fields and JSON derived from them."""
    return nested_drivers(raw_table(spark, data_dir, "drivers")).select(
        "driver_id",
        "vehicle_array",
        "home_array",
        F.size("vehicle_array").alias("vehicle_size"),
        F.sort_array("vehicle_array").alias("vehicle_sorted"),
        F.array_contains("vehicle_array", "Norvik").alias("has_norvik"),
        F.get("vehicle_array", 0).alias("vehicle_make"),
        F.col("vehicle_map")["model"].alias("vehicle_model"),
        "name_record",
        F.to_json("name_record", {"ignoreNullFields": "true"}).alias("name_json"),
    )


def explode_vehicle_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each driver's vehicle map into one row per attribute, with its position."""
    entries = F.posexplode("vehicle_map").alias(
        "position", "attribute", "attribute_value"
    )
    return nested_drivers(raw_table(spark, data_dir, "drivers")).select(
        "driver_id", entries
    )
