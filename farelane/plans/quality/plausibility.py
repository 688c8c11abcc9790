"""Cross-column and cross-table consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.custom import ColumnFunction
from farelane.functions.measures import great_circle_metres
from farelane.operators.grouping import crosstab, count_condition_outcomes
from farelane.operators.joins import reconcile
from farelane.reporting import write_report
from farelane.sources.schemas import TRIP_COORDINATES
from farelane.sources.tables import clean_table, raw_table
from farelane.workspace import job_folder


def check_ride_distances(
    spark: SparkSession,
    data_dir: str,
    distance_fn: ColumnFunction = great_circle_metres,
    output: str | None = None,
) -> DataFrame:
    """Flag rides whose metered distance is less than the great-circle distance from start to end.

    ``distance_fn`` takes the four coordinate columns. Use ``functions.custom`` to wrap a Python
    function.
    """
    direct_distance = distance_fn(
        *(F.col(name).cast("double") for name in TRIP_COORDINATES)
    )
    checked_rides = (
        raw_table(spark, data_dir, "rides")
        .select(
            F.col("id").alias("ride_id"),
            "distance",
            direct_distance.alias("great_circle_m"),
        )
        .withColumn("is_too_short", F.col("great_circle_m") > F.col("distance"))
    )
    counts = count_condition_outcomes(
        checked_rides, {"is_too_short": F.col("is_too_short")}, "check"
    )
    output_dir = output or job_folder(spark, "check_ride_distances", data_dir)
    write_report(spark, output_dir, "distance_check", **counts.first().asDict())
    return checked_rides


def reconcile_driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ride and star totals in the drivers table against completed rides.

    Ids found in only one table are kept, and ``presence`` identifies that table.
    ``ride_difference`` is the ride count reported by the driver's app minus the computed count.
    """
    reported_totals = raw_table(spark, data_dir, "drivers").select(
        F.col("id").alias("driver_id"),
        F.col("rides").alias("listed_rides"),
        F.col("stars").alias("listed_stars"),
    )
    is_completed = ~F.col("cancelled")
    computed_totals = (
        clean_table(spark, data_dir, "rides")
        .filter("driver_id IS NOT NULL")
        .groupBy("driver_id")
        .agg(
            F.count_if(is_completed).alias("counted_rides"),
            F.sum(F.when(is_completed, F.col("star_rating"))).alias("counted_stars"),
        )
    )
    reconciled = reconcile(
        {"drivers": reported_totals, "rides": computed_totals}, "driver_id"
    )
    return reconciled.fillna(0, ["counted_rides", "counted_stars"]).select(
        "driver_id",
        "presence",
        "listed_rides",
        "listed_stars",
        "counted_rides",
        "counted_stars",
        (F.col("listed_rides") - F.col("counted_rides")).alias("ride_difference"),
    )


def rating_cancellation_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by rating and cancellation status to show when ratings are missing.

    Returns one row per distinct rating, including null and out-of-range values.
    """
    pivot_columns = {
        False: "cancelled_false",
        True: "cancelled_true",
        None: "cancelled_null",
    }
    return crosstab(
        clean_table(spark, data_dir, "rides"),
        ["star_rating"],
        "cancelled",
        pivot_columns,
    )
