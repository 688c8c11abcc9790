"""Ride metrics broken down by rider attributes.

Rides are pre-aggregated per rider before the join to the rider table to avoid skew. A rider with a
third of all rides then contributes only a few rows, and subtotals reuse the per-rider aggregates.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.moments import TwoStageMoments, total
from farelane.operators.binning import Bins
from farelane.operators.columns import prefix_columns
from farelane.operators.density import density_curves
from farelane.operators.grouping import get_pivot_headings, pivot, subtotals, with_share
from farelane.operators.joins import join_dimensions
from farelane.operators.quantiles import exact_quantiles
from farelane.operators.sampling import sample
from farelane.sources.files import store
from farelane.sources.literal import array_literal
from farelane.sources.schemas import SERVICES
from farelane.sources.tables import clean_table, wall_clock_rides
from farelane.workspace import job_folder, materialize, subfolder

FACETS = ("rider_student", "rider_gender")
LETTER_VALUES = {
    "lower_sixteenth": 1 / 16,
    "lower_eighth": 1 / 8,
    "lower_fourth": 1 / 4,
    "median": 1 / 2,
    "upper_fourth": 3 / 4,
    "upper_eighth": 7 / 8,
    "upper_sixteenth": 15 / 16,
}

_PIVOT_CELL_TYPE = "struct<rides: bigint, mean_distance: double>"


def _rides_and_riders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    riders = clean_table(spark, data_dir, "riders").select("id", "student", "gender")
    return wall_clock_rides(spark, data_dir), prefix_columns(riders, "rider_")


def _aggregate_per_rider(
    rides: DataFrame,
    riders: DataFrame,
    group_cols: list[str | Column],
    *agg_exprs: Column,
) -> DataFrame:
    """Count and aggregate rides by rider and ``group_cols``, then left join rider attributes."""
    per_rider = rides.groupBy("rider_id", *group_cols).agg(
        F.count("*").alias("rides"), *agg_exprs
    )
    return per_rider.join(riders, "rider_id", "left")


def distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise distance by student status and service, with subtotals and a grand total.

    The two ``rolled_up`` flags distinguish subtotal rows from groups whose key is actually null,
    such as rides with no matching rider.
    """
    moments = TwoStageMoments("distance")
    per_rider = _aggregate_per_rider(
        *_rides_and_riders(spark, data_dir), ["service"], *moments.partial()
    )
    final_aggs = [total("rides"), *moments.spread_summary("distance")]
    return subtotals(per_rider, ["rider_student", "service"], final_aggs).select(
        "rider_student",
        "service",
        F.getbit("grouping_level", F.lit(1)).cast("int").alias("student_rolled_up"),
        F.getbit("grouping_level", F.lit(0)).cast("int").alias("service_rolled_up"),
        "rides",
        "distance_count",
        "mean_distance",
        "stddev_distance",
    )


def distance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube distance statistics and distance-duration correlation by student status and gender.

    ``grouping_level`` is 0 when grouped by both, 1 by student status only, 2 by gender only, and 3
    for the grand total.
    """
    moments = TwoStageMoments("distance")
    joint_moments = TwoStageMoments("distance", "duration")
    partial_aggs = [*moments.partial(), *joint_moments.partial()]
    per_rider = _aggregate_per_rider(
        *_rides_and_riders(spark, data_dir), [], *partial_aggs
    )
    final_aggs = [
        total("rides"),
        *moments.spread_summary("distance"),
        joint_moments.correlation().alias("correlation"),
    ]
    cube_df = subtotals(per_rider, FACETS, final_aggs, cube=True)
    return cube_df.select("grouping_level", *cube_df.drop("grouping_level").columns)


def _service_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    partial_aggs = [
        F.count("distance").alias("measured"),
        F.sum("distance").alias("metres"),
    ]
    per_rider = _aggregate_per_rider(
        *_rides_and_riders(spark, data_dir), ["service"], *partial_aggs
    )
    return per_rider.groupBy("rider_student", "service").agg(
        *map(total, ("rides", "measured", "metres"))
    )


def _pivot_by_service(service_totals: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    agg_exprs = {
        "rides": F.sum("rides"),
        "mean_distance": F.try_divide(F.sum("metres"), F.sum("measured")),
    }
    wide_df = pivot(service_totals, ["rider_student"], "service", prefixes, agg_exprs)
    return wide_df.fillna(0, [f"{prefix}_rides" for prefix in prefixes.values()])


def student_service_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ride counts and mean distances on service, with one row per student status.

    Only the four known services get columns; rides with any other spelling are not counted.
    """
    prefixes = {service: service.lower() for service in SERVICES}
    return _pivot_by_service(_service_sums(spark, data_dir), prefixes)


def pivot_found_services(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a pivot of every distinct service by student status, and return it unpivoted.

    The table is written to ``output/services_wide``. Column names include the service's position in
    lexicographic order, so spellings that differ only in case or whitespace don't collide.
    """
    service_totals = materialize(_service_sums(spark, data_dir))
    prefixes = {
        service: f"s{position}_{re.sub('[^a-z0-9]', '', service.lower())[:32]}"
        for position, service in enumerate(
            get_pivot_headings(service_totals, "service"), 1
        )
    }
    output_dir = output or job_folder(spark, "pivot_found_services", data_dir)
    wide_df = store(
        _pivot_by_service(service_totals, prefixes),
        subfolder(output_dir, "services_wide"),
    )

    metric_structs = F.array(
        *(
            F.struct(f"{prefix}_rides", f"{prefix}_mean_distance").cast(
                _PIVOT_CELL_TYPE
            )
            for prefix in prefixes.values()
        )
    )
    long_df = wide_df.select(
        "rider_student", F.posexplode(metric_structs.cast(f"array<{_PIVOT_CELL_TYPE}>"))
    )
    service = F.get(array_literal(list(prefixes), "string"), "pos").alias("service")
    return long_df.select(
        "rider_student", service, (F.col("pos") + 1).alias("position"), "col.*"
    )


def distance_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute distance histograms by student status and gender, using shared bin edges.

    Bins are equal-width and span the global minimum to maximum distance. Empty bins are
    omitted.
    """
    rides, riders = _rides_and_riders(spark, data_dir)
    rides = rides.filter("distance IS NOT NULL")
    (distance_bins,) = Bins.spanning(rides, ["distance"], bins)
    per_rider = _aggregate_per_rider(
        rides, riders, [distance_bins.index(F.col("distance")).alias("bin")]
    )
    counts = (
        per_rider.fillna({"rider_gender": "missing"})
        .groupBy(*FACETS, "bin")
        .agg(total("rides"))
    )
    return counts.select(
        *FACETS,
        "bin",
        distance_bins.start(F.col("bin")).alias("bin_start"),
        distance_bins.start(F.col("bin") + 1).alias("bin_end"),
        "rides",
    )


def service_mix_by_rider_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's ride count and share within each student status and gender group."""
    per_rider = _aggregate_per_rider(*_rides_and_riders(spark, data_dir), ["service"])
    return with_share(
        per_rider.groupBy(*FACETS, "service").agg(total("rides")), "rides", by=FACETS
    )


def distance_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard error and letter-value quantiles of distance by student status."""
    rides, riders = _rides_and_riders(spark, data_dir)
    enriched_rides = join_dimensions(
        rides.filter("distance IS NOT NULL"), {"rider_id": riders}, spread_by=["id"]
    )
    group_cols = ["rider_student"]
    moments = TwoStageMoments("distance")
    counts = enriched_rides.groupBy(*group_cols, "distance").agg(
        F.count("*").alias("rides"), *moments.partial()
    )
    final_aggs = [
        total("rides"),
        moments.mean("distance").alias("mean_distance"),
        moments.standard_error("distance").alias("std_error"),
    ]
    return exact_quantiles(
        counts, "distance", "rides", group_cols, LETTER_VALUES, also=final_aggs
    )


def distance_density(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Estimate the kernel density of distance, overall and by student status, for violin plots.

    Uses every ride with a non-null distance, without sampling or binning.
    """
    rides, riders = _rides_and_riders(spark, data_dir)
    enriched_rides = join_dimensions(
        rides.filter("distance IS NOT NULL"), {"rider_id": riders}, spread_by=["id"]
    )
    count_keys = ["rider_student", "distance"]
    group_cols = ["is_total", "rider_student"]
    per_group = enriched_rides.groupBy(count_keys).agg(F.count("*").alias("rides"))
    counts = per_group.groupingSets([count_keys, ["distance"]], *count_keys).agg(
        (F.grouping("rider_student") == 1).alias("is_total"), total("rides")
    )
    return density_curves(counts, "distance", "rides", group_cols, points).select(
        *group_cols,
        "point",
        F.col("at").alias("at_distance"),
        "density",
        "rides",
        "bandwidth",
    )


def sample_ride_scatter(
    spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = 45678
) -> DataFrame:
    """Sample ride distance, duration and hour with rider attributes, for scatter plots."""
    rides, riders = _rides_and_riders(spark, data_dir)
    sampled_rides = sample(rides, ["id"], rate, seed).select(
        F.col("id").alias("ride_id"),
        "rider_id",
        "distance",
        "duration",
        F.hour("date_time").alias("hour_of_day"),
    )
    valid_rides = sampled_rides.dropna(subset=["distance", "duration", "hour_of_day"])
    return join_dimensions(
        valid_rides, {"rider_id": riders}, spread_by=["ride_id"]
    ).drop("rider_id")
