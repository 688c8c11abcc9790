"""Ride route analysis based on GPS tracker points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.parsing import parse_int
from farelane.operators.missing import MissingPolicy
from farelane.operators.windows import running_totals
from farelane.sources.tables import raw_table

# Sentinel value the tracker sends for a missing distance or duration.
UNKNOWN_READING = -9


def _load_route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = raw_table(spark, data_dir, "ride_routes")
    return routes.withColumn("step", parse_int(F.col("step_id")))


def longest_ride_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route points of the longest ride; ``step`` gives their plotting order.

    The ride ID is collected first and used as a literal, so predicate pushdown can skip row groups.
    """
    rides = raw_table(spark, data_dir, "rides").filter("distance IS NOT NULL")
    longest_ride = (
        rides.select("id", "distance").orderBy(F.desc("distance"), "id").first()
    )
    ride_id, distance = longest_ride or (None, None)
    route = _load_route_points(spark, data_dir).filter(F.col("ride_id") == ride_id)
    return route.select(
        "ride_id",
        F.lit(distance).cast("int").alias("ride_distance"),
        "step",
        "lat",
        "lon",
    )


def route_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate route points and compute cumulative distance and duration for each ride.

    Steps are ordered numerically, and distinct points with the same step share a running total.
    Missing readings are ignored.
    """
    points = _load_route_points(spark, data_dir).filter(
        "ride_id IS NOT NULL AND step IS NOT NULL"
    )
    reading_cols = {
        "step_distance": F.col("distance"),
        "step_duration": F.col("duration"),
    }
    steps = points.distinct().withColumns(reading_cols)
    steps = MissingPolicy(replace={UNKNOWN_READING: None}).apply(
        steps, list(reading_cols)
    )
    sum_cols = {
        "distance_so_far": F.col("step_distance"),
        "duration_so_far": F.col("step_duration"),
    }
    progress = running_totals(
        steps,
        sum_cols,
        by=["ride_id"],
        order=["step"],
        divide_ties_by=["lat", "lon", "distance", "duration"],
        bounds_from=points,
    )
    return progress.select("ride_id", "step", *reading_cols, *sum_cols)
