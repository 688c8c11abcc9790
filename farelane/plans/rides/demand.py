"""Ride demand by hour of week, quarter and weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.custom import ColumnFunction
from farelane.operators.columns import select_without_pushdown
from farelane.operators.grouping import complete_grid
from farelane.sources.schemas import SERVICES
from farelane.sources.tables import clean_table, wall_clock_rides


def _apply_time_udf(func: ColumnFunction, timestamp: Column) -> Column:
    """Apply ``func`` to a timestamp without requiring it to handle nulls or time zones.

    Spark evaluates a Python UDF on every row regardless of any enclosing condition, so nulls are
    replaced with a placeholder whose result is discarded. The value is passed as ``timestamp_ntz``,
    since Python would otherwise convert it to the executor's local time zone.
    """
    non_null_timestamp = F.coalesce(
        timestamp, F.timestamp_seconds(F.lit(0)).cast("timestamp_ntz")
    )
    return F.when(timestamp.isNotNull(), func(non_null_timestamp))


def rides_by_hour_and_weekday(
    spark: SparkSession,
    data_dir: str,
    hour: ColumnFunction = F.hour,
    weekday: ColumnFunction = F.weekday,
) -> DataFrame:
    """Compute ride count and mean duration by weekday and hour; null timestamps form one group.

    ``hour`` and ``weekday`` (Monday = 0) accept custom column functions, for example to attribute
    rides after midnight to the previous day.
    """
    timestamp = F.col("date_time")
    rides_by_hour = (
        wall_clock_rides(spark, data_dir)
        .withColumns(
            {
                "weekday": _apply_time_udf(weekday, timestamp),
                "hour_of_day": _apply_time_udf(hour, timestamp),
            }
        )
        .groupBy("weekday", "hour_of_day")
    )
    return rides_by_hour.agg(
        ((F.col("weekday") + 1) % 7 + 1).alias("day_of_week"),
        F.count("*").alias("rides"),
        F.count("duration").alias("duration_count"),
        F.avg("duration").alias("mean_duration"),
    )


def quarterly_service_grid(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2016, 2017, 2018),
    quarters: Sequence[str] = ("Q1", "Q2", "Q3", "Q4"),
    services: Sequence[str] = SERVICES,
) -> DataFrame:
    """Count rides for every combination of the given years, quarters and services.

    Missing combinations are zero-filled to keep the report's shape stable. Other rides are excluded.
    """
    rides_by_quarter = clean_table(spark, data_dir, "rides").groupBy(
        F.year("date_time").alias("year"),
        F.quarter("date_time").alias("quarter"),
        "service",
    )
    counts = select_without_pushdown(
        rides_by_quarter.count(),
        "year",
        F.concat(F.lit("Q"), "quarter").alias("quarter"),
        "service",
        F.col("count").alias("rides"),
    )
    grid = complete_grid(
        counts, {"year": years, "quarter": quarters, "service": services}
    )
    return grid.select(
        "year",
        "quarter",
        F.concat("year", "quarter").alias("yyyyqq"),
        "service",
        "rides",
    )


def rides_by_weather_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, cancellations, durations and ratings by day and left join the weather.

    Every day with a ride is kept, with null weather columns where there is no observation.
    """
    rides = select_without_pushdown(
        clean_table(spark, data_dir, "rides"),
        F.to_date("date_time").alias("ride_date"),
        "cancelled",
        "duration",
        "star_rating",
    )
    rides_by_date = rides.filter("ride_date IS NOT NULL").groupBy("ride_date")
    daily_demand = rides_by_date.agg(
        F.count("*").alias("rides"),
        F.count_if("cancelled").alias("cancelled_rides"),
        F.avg("duration").alias("mean_duration"),
        F.avg("star_rating").alias("mean_rating"),
    )
    weather = clean_table(spark, data_dir, "weather").select(
        F.col("obs_date").alias("ride_date"),
        "mean_temperaturef",
        "cloudcover",
        F.col("precipitationin").alias("precipitation"),
    )
    return daily_demand.join(weather, "ride_date", "left")
