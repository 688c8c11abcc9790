"""Window calculations over ride history: per rider, per driver and across all rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.moments import mean_gap_days
from farelane.operators.ranges import descending
from farelane.operators.ranking import rank_all
from farelane.operators.windows import fold_in_order, moving_windows, running_totals
from farelane.reporting import write_report_table
from farelane.sources.files import store
from farelane.sources.tables import clean_table
from farelane.workspace import job_folder, subfolder

CHRONOLOGICAL_ORDER = ("ride_time", "ride_id")


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = clean_table(spark, data_dir, "rides")
    return rides.withColumnsRenamed({"id": "ride_id", "date_time": "ride_time"})


def rider_ride_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ride, compute the days since the rider's previous ride and the rider's mean gap.

    Gaps are in calendar days, so 23:59 to 00:01 counts as one day. Rides with a null rider ID or
    timestamp are excluded.
    """
    rides = _rides(spark, data_dir).filter("rider_id IS NOT NULL")
    rider_aggs = {
        "first": F.min("ride_time"),
        "last": F.max("ride_time"),
        "timed": F.count("ride_time"),
    }
    gaps = moving_windows(
        rides.select("ride_id", "rider_id", "ride_time"),
        lambda window: {"previous_time": F.lag("ride_time").over(window)},
        by=["rider_id"],
        order=CHRONOLOGICAL_ORDER,
        before=1,
        overall=rider_aggs,
    )
    # Null timestamps sort first and don't affect results. Filter late to avoid parsing twice.
    return gaps.filter("ride_time IS NOT NULL").select(
        "ride_id",
        "rider_id",
        "ride_time",
        "previous_time",
        F.datediff("ride_time", "previous_time").alias("days_since_previous"),
        mean_gap_days(*map(F.col, rider_aggs)).alias("rider_mean_days"),
    )


def driver_recent_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None, last: int = 5
) -> DataFrame:
    """Compute each driver's moving average rating over ``last`` rides and flag the latest ride.

    Also writes a report with each driver's ride count, overall mean and latest moving average.
    """
    rides = _rides(spark, data_dir).filter("driver_id IS NOT NULL")
    moving_ratings = moving_windows(
        rides.select("ride_id", "driver_id", "star_rating", "ride_time"),
        lambda window: {
            "moving_rating": F.avg("star_rating").over(window.rowsBetween(1 - last, 0)),
            "is_latest": F.lead("ride_id").over(window).isNull(),
        },
        by=["driver_id"],
        order=CHRONOLOGICAL_ORDER,
        before=last - 1,
        after=1,
        overall={"driver_mean_rating": F.avg("star_rating"), "rides": F.count("*")},
    )
    output_dir = output or job_folder(spark, "driver_recent_ratings", data_dir)
    moving_ratings = store(
        moving_ratings.drop("ride_time"), subfolder(output_dir, "recent_ratings")
    )
    latest_ratings = moving_ratings.filter("is_latest")
    latest_ratings = latest_ratings.select(
        "driver_id", "rides", "driver_mean_rating", "moving_rating"
    )
    write_report_table("current_ratings", latest_ratings, output_dir)
    return moving_ratings.drop("rides")


def running_ride_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running ride count and a running distance total across all rides.

    Rides are ordered by timestamp (nulls first), then by ID.
    """
    sum_cols = {
        "running_rides": F.lit(1),
        "running_measured": F.col("distance").isNotNull().cast("int"),
        "running_distance": F.col("distance"),
    }
    rides = _rides(spark, data_dir).select("ride_id", "ride_time", "distance")
    return running_totals(rides, sum_cols, order=CHRONOLOGICAL_ORDER).drop("distance")


def rank_rides_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard ranking functions, lag and lead to all rides by descending distance.

    Ties share ranks and cumulative distribution; ``position``, lag and lead break ties by ride ID.
    """
    rides = (
        _rides(spark, data_dir)
        .select("ride_id", "distance")
        .filter("distance IS NOT NULL")
    )
    offsets = {"previous_distance": -1, "second_next_distance": 2}
    ranked_rides = rank_all(
        rides, descending("distance"), ["ride_id"], tiles=2, neighbours=offsets
    )
    return ranked_rides.withColumnsRenamed(
        {
            "row_number": "position",
            "rank": "distance_rank",
            "dense_rank": "dense_distance_rank",
            "percent_rank": "relative_rank",
            "cume_dist": "cumulative_share",
            "ntile": "half",
        }
    )


def _merged(stretches: Column) -> dict[str, Column]:
    """Merge an ordered array of partial ride aggregates into a single aggregate."""
    non_null_distances = F.array_compact(stretches["last_known_distance"])
    return {
        "services": F.flatten(stretches["services"]),
        "first_distance": F.element_at(stretches, 1)["first_distance"],
        "last_distance": F.element_at(stretches, -1)["last_distance"],
        "last_known_distance": F.try_element_at(non_null_distances, F.lit(-1)),
    }


def rider_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the services used per rider and month, with the first and last distances.

    Skewed rider-month groups are sorted in parallel chunks. The final task receives only the list
    of services, which the output row has to hold anyway.
    """
    rides = _rides(spark, data_dir).filter("rider_id IS NOT NULL")
    partials = rides.select(
        "rider_id",
        F.trunc("ride_time", "month").alias("month"),
        *CHRONOLOGICAL_ORDER,
        F.array("service").alias("services"),
        *(
            F.col("distance").alias(f"{prefix}_distance")
            for prefix in ("first", "last", "last_known")
        ),
    )
    monthly_history = fold_in_order(
        partials, _merged, by=["rider_id", "month"], order=CHRONOLOGICAL_ORDER
    )
    return monthly_history.filter("month IS NOT NULL").select(
        "rider_id",
        "month",
        "services",
        F.sort_array(F.array_distinct("services")).alias("distinct_services"),
        "first_distance",
        "last_distance",
        "last_known_distance",
    )
