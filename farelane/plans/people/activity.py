"""Rider and driver activity metrics: ride volume and frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.moments import mean_gap_days
from farelane.operators.columns import union_with_label
from farelane.operators.joins import semi_join, anti_join
from farelane.operators.ranges import descending
from farelane.operators.ranking import top_ranked
from farelane.sources.tables import clean_table, raw_table


def idle_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers who have never been assigned a ride, including cancelled rides."""
    drivers = raw_table(spark, data_dir, "drivers").withColumnRenamed("id", "driver_id")
    drivers = drivers.select("driver_id", "start_date", "first_name", "last_name")
    return anti_join(drivers, raw_table(spark, data_dir, "rides"), "driver_id")


def active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riders who have booked at least one ride."""
    riders = raw_table(spark, data_dir, "riders").withColumnRenamed("id", "rider_id")
    riders = riders.select("rider_id", "start_date", "student", "home_block")
    return semi_join(riders, raw_table(spark, data_dir, "rides"), "rider_id")


def _aggregate_per_person(
    rides: DataFrame, role: str, *aggregates: Column
) -> DataFrame:
    person_id = F.col(f"{role}_id")
    return (
        rides.filter(person_id.isNotNull())
        .groupBy(person_id.alias("person_id"))
        .agg(*aggregates)
    )


def top_riders_and_drivers(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top riders by completed rides and the top drivers by total distance.

    Each leaderboard (``board``) has the top ``size`` rows. Ties are broken by ascending id.
    """
    rides = clean_table(spark, data_dir, "rides")
    completed = rides.filter("NOT cancelled")
    with_distance = rides.filter("distance IS NOT NULL")
    totals = {
        "riders": _aggregate_per_person(
            completed, "rider", F.count("*").alias("total")
        ),
        "drivers": _aggregate_per_person(
            with_distance, "driver", F.sum("distance").alias("total")
        ),
    }
    order_by = [descending("total"), "person_id"]
    leaderboards = {name: top_ranked(df, order_by, size) for name, df in totals.items()}
    return union_with_label(leaderboards, "board")


def ride_gap_extremes(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the most and least frequent riders and drivers by mean days between rides.

    Includes cancelled rides and ignores rides with a null timestamp. At least two rides are needed
    to compute a gap. Ties are broken by ascending id.
    """
    rides = clean_table(spark, data_dir, "rides")
    ride_count = F.count("date_time")
    mean_gap = mean_gap_days(F.min("date_time"), F.max("date_time"), ride_count)
    sort_keys = {"shortest": "mean_days", "longest": descending("mean_days")}

    def build_leaderboards(role: str) -> DataFrame:
        stats = _aggregate_per_person(
            rides, role, ride_count.alias("rides"), mean_gap.alias("mean_days")
        )
        eligible = stats.filter("rides > 1")
        leaderboards = {
            name: top_ranked(eligible, [key, "person_id"], size)
            for name, key in sort_keys.items()
        }
        return union_with_label(leaderboards, "board")

    return union_with_label(
        {role: build_leaderboards(role) for role in ("rider", "driver")}, "role"
    )
