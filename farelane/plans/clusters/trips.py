"""Cluster trips by origin and destination coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.moments import TwoStageMoments, total
from farelane.ml.kmeans import (
    Point,
    fit_centroids,
    assign_clusters,
    scale_to_unit_variance,
)
from farelane.operators.missing import all_not_null
from farelane.operators.quantiles import QUARTILES, exact_quantiles
from farelane.reporting import write_report, write_report_table
from farelane.sources.literal import from_rows
from farelane.sources.schemas import TRIP_COORDINATES
from farelane.sources.tables import clean_table
from farelane.workspace import job_folder, materialize

SEED = 12345


def _trips_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = clean_table(spark, data_dir, "rides")
    return rides.filter(~F.col("cancelled") & all_not_null(TRIP_COORDINATES))


def standardize_trip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the four coordinates of completed rides to unit variance to weight them equally."""
    trips = _trips_with_coordinates(spark, data_dir)
    scaled = scale_to_unit_variance(trips, TRIP_COORDINATES)
    return trips.select(F.col("id").alias("ride_id"), scaled.alias("scaled"))


def _fit_trip_centroids(trips: DataFrame, k: int, output_dir: str) -> list[Point]:
    centroids = fit_centroids(trips, TRIP_COORDINATES, k, SEED)
    write_report(trips.sparkSession, output_dir, "trip_centres", **centroids._asdict())
    return centroids.points


def cluster_trips(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Group completed rides into ``k`` clusters with k-means and profile each cluster.

    Also writes ride counts by cluster and service.
    """
    trips = _trips_with_coordinates(spark, data_dir)
    output_dir = output or job_folder(spark, "cluster_trips", data_dir)
    centroids = _fit_trip_centroids(trips, k, output_dir)
    distance_moments = TwoStageMoments("distance")
    grouped = assign_clusters(trips, TRIP_COORDINATES, centroids).groupBy(
        "cluster", "service"
    )
    partial_aggs = [
        F.count("*").alias("rides"),
        total("cost"),
        *distance_moments.partial(),
    ]
    service_stats = materialize(grouped.agg(*partial_aggs))
    write_report_table(
        "services_by_cluster",
        service_stats.select("cluster", "service", "rides"),
        output_dir,
    )

    schema = ", ".join(
        ["cluster int", *(f"{name} double" for name in TRIP_COORDINATES)]
    )
    centroids_df = from_rows(
        spark, [(i, *centroid) for i, centroid in enumerate(centroids)], schema
    )
    clusters = centroids_df.unionByName(
        service_stats, allowMissingColumns=True
    ).groupBy("cluster")
    return clusters.agg(
        *(F.max(name).alias(name) for name in TRIP_COORDINATES),
        total("rides"),
        total("cost"),
        *distance_moments.spread_summary("distance"),
    )


def assign_trip_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Label each completed ride with its cluster and that cluster's distance quartiles.

    The clusters match those of ``cluster_trips``. The exact quartiles show whether a ride was long
    or short for its cluster; they are null if the cluster has no non-null distances.
    """
    trips = _trips_with_coordinates(spark, data_dir)
    centroids = _fit_trip_centroids(
        trips, k, output or job_folder(spark, "assign_trip_clusters", data_dir)
    )
    centroid = F.get(
        F.lit(list(map(list, centroids))).cast("array<array<double>>"), "cluster"
    )
    assignments = assign_clusters(trips, TRIP_COORDINATES, centroids).select(
        F.col("id").alias("ride_id"), "distance", "cluster", centroid.alias("centre")
    )
    counts = (
        assignments.filter("distance IS NOT NULL")
        .groupBy("cluster", "distance")
        .count()
    )
    probabilities = {f"cluster_{name}": p for name, p in QUARTILES.items()}
    cluster_quartiles = F.broadcast(
        exact_quantiles(counts, "distance", "count", ["cluster"], probabilities)
    )
    return assignments.join(cluster_quartiles, "cluster", "left").select(
        *assignments.columns, *probabilities
    )
