"""Distributions of ride metrics, as summaries small enough to plot locally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.moments import total
from farelane.functions.sketches import distinct_estimate, distinct_sketch
from farelane.operators.binning import Bins
from farelane.operators.grouping import frequencies, subtotals
from farelane.operators.profiling import describe_measures, pairwise_statistics
from farelane.operators.quantiles import approximate_quantiles, box_plot
from farelane.sources.tables import clean_table, raw_table, wall_clock_rides


def describe_ride_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for distance, duration and rating.

    Nulls are ignored per column. Skewness and kurtosis are population statistics, and kurtosis is
    reported as excess kurtosis.
    """
    rides = raw_table(spark, data_dir, "rides")
    return describe_measures(rides, ["distance", "duration", "star_rating"])


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and shares for the categorical ride and driver columns.

    Uses raw data, so nulls and inconsistent spellings appear as separate categories.
    """
    rides = raw_table(spark, data_dir, "rides")
    drivers = raw_table(spark, data_dir, "drivers")
    ride_frequencies = frequencies(rides, ["service", "cancelled", "star_rating"])
    return ride_frequencies.union(frequencies(drivers, ["vehicle_make", "student"]))


def distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for distance, per service and overall.

    The whiskers are the most extreme distances within 1.5 * IQR of the quartiles, and
    ``outliers`` counts the rides beyond them.
    """
    rides = clean_table(spark, data_dir, "rides").filter("distance IS NOT NULL")
    count_keys = ["service", "distance"]
    per_service = rides.groupBy(count_keys).agg(F.count("*").alias("rides"))
    counts = per_service.groupingSets([count_keys, ["distance"]], *count_keys).agg(
        (F.grouping("service") == 1).alias("is_total"), total("rides")
    )
    return box_plot(counts, "distance", "rides", by=["is_total", "service"])


def approximate_distance_quantiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: Sequence[float] = (0, 0.05, 0.25, 0.5, 0.75, 0.95, 1),
    relative_errors: Sequence[float] = (0.00001, 0.1),
) -> DataFrame:
    """Compute approximate distance quantiles at each relative error, without a global sort."""
    rides = raw_table(spark, data_dir, "rides")
    estimates = approximate_quantiles(rides, "distance", probabilities, relative_errors)
    return estimates.withColumnRenamed("count", "rides")


def approximate_distinct_counts(
    spark: SparkSession, data_dir: str, relative_error: float = 0.05
) -> DataFrame:
    """Estimate distinct counts of riders, drivers and distances, per service and overall.

    Only sketches are shuffled, and the grand total merges the per-service sketches. The ``rides``
    count is exact.
    """
    source_cols = {
        "riders": "rider_id",
        "drivers": "driver_id",
        "distances": "distance",
    }
    sketches = [
        distinct_sketch(source_cols[name], relative_error).alias(name)
        for name in source_cols
    ]
    rides = clean_table(spark, data_dir, "rides")
    per_service = rides.groupBy("service").agg(F.count("*").alias("rides"), *sketches)
    estimates = [distinct_estimate(name).alias(name) for name in source_cols]
    rollup_df = subtotals(per_service, ["service"], [total("rides"), *estimates])
    is_total = F.col("grouping_level") == 1
    return rollup_df.select(
        is_total.alias("is_total"), "service", "rides", *source_cols
    )


def distance_duration_grid(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute a 2D histogram of ride distance and duration, for a density plot.

    Each axis has ``bins`` equal-width bins from its minimum to its maximum. Empty cells are omitted.
    """
    rides = raw_table(spark, data_dir, "rides")
    rides = rides.filter("distance IS NOT NULL AND duration IS NOT NULL")
    distance_bins, duration_bins = Bins.spanning(rides, ["distance", "duration"], bins)
    bin_counts = rides.groupBy(
        distance_bins.index(F.col("distance")).alias("distance_bin"),
        duration_bins.index(F.col("duration")).alias("duration_bin"),
    ).count()
    return bin_counts.select(
        "distance_bin",
        "duration_bin",
        distance_bins.start(F.col("distance_bin")).alias("distance_start"),
        duration_bins.start(F.col("duration_bin")).alias("duration_start"),
        F.col("count").alias("rides"),
    )


def ride_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations and regression lines for distance, duration and hour of day.

    Each pair uses the rides where both values are non-null. Undefined results are null, never NaN.
    """
    rides = wall_clock_rides(spark, data_dir).withColumn("hour", F.hour("date_time"))
    return pairwise_statistics(rides, ["distance", "duration", "hour"])
