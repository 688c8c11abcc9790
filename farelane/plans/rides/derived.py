"""Row-level derived columns for rides. These jobs require no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.draws import normal, uniform
from farelane.functions.measures import (
    is_high_rating,
    metres_to_miles,
    seconds_to_minutes,
)
from farelane.functions.parsing import parse_numeric_id
from farelane.sources.tables import raw_table, wall_clock_rides

ID_DIGITS = 10


def derive_ride_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ride's numeric ID, miles, minutes, calendar fields and five-star flag.

    Miles are rounded to two decimal places and minutes to one, with ties rounded away from zero.
    """
    rides = wall_clock_rides(spark, data_dir)
    id_string = F.col("ride_number").cast("string")
    return rides.withColumn("ride_number", parse_numeric_id(F.col("id"))).select(
        F.col("id").alias("ride_id"),
        "ride_number",
        F.lpad(id_string, F.greatest(F.length(id_string), F.lit(ID_DIGITS)), "0").alias(
            "padded_id"
        ),
        metres_to_miles(F.col("distance")).alias("distance_miles"),
        seconds_to_minutes(F.col("duration")).alias("duration_minutes"),
        F.to_date("date_time").alias("ride_date"),
        F.hour("date_time").alias("hour_of_day"),
        F.dayofweek("date_time").alias("day_of_week"),
        is_high_rating(F.col("star_rating")).cast("double").alias("five_star"),
    )


def attach_random_draws(
    spark: SparkSession,
    data_dir: str,
    probability: float = 0.25,
    mean: float = 42,
    stddev: float = 2,
    uniform_seed: int = 12345,
    normal_seed: int = 54321,
) -> DataFrame:
    """Draw deterministic uniform, Bernoulli and normal values per ride, for experiments or noise."""
    uniform_draw = uniform(["id"], uniform_seed)
    return raw_table(spark, data_dir, "rides").select(
        F.col("id").alias("ride_id"),
        uniform_draw.alias("uniform"),
        (uniform_draw < probability).cast("int").alias("bernoulli"),
        normal(["id"], normal_seed, mean, stddev).alias("normal"),
    )
