"""Validate the clustering jobs by recomputing their metrics from the fitted parameters."""

import numpy as np
import pytest

from farelane.ml import kmeans, mixture
from farelane.plans import clusters
from farelane.sources.schemas import TRIP_COORDINATES
from tests.support import brute_force
from tests.support.brute_force import gaussian_density
from tests.support.compare import assert_rows_equal, query
from tests.support.tables import degrees, write_tables

STUDENTS_SQL = """
    SELECT id AS rider_id, home_lat, home_lon
    FROM riders
    WHERE student <> 0 AND home_lat + home_lon IS NOT NULL
"""
TRIPS_SQL = """
    SELECT id AS ride_id, origin_lat, origin_lon, dest_lat, dest_lon, distance::DOUBLE AS distance
    FROM rides
    WHERE cancelled = 0 AND origin_lat + origin_lon + dest_lat + dest_lon IS NOT NULL
"""


def single_gaussian_log_density(points):
    return np.log(
        gaussian_density(points, points.mean(axis=0), np.cov(points.T, bias=True))
    )


def test_student_mixture_converges_and_outperforms_single_gaussian(
    spark, sample_dir, reports
):
    result = clusters.cluster_student_homes(spark, sample_dir)
    students = query(sample_dir, STUDENTS_SQL).merge(result.toPandas(), how="outer")
    points = students[["home_lat", "home_lon"]].to_numpy()
    probabilities = np.stack(students.probabilities)

    def refitted_density(weights):
        covariance = np.cov(points.T, aweights=weights, bias=True)
        return weights.mean() * gaussian_density(
            points, np.average(points, 0, weights), covariance
        )

    densities = np.column_stack(
        [refitted_density(weights) for weights in probabilities.T]
    )
    mixture_density = densities.sum(axis=1, keepdims=True)
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (students.cluster == probabilities.argmax(axis=1)).all()
    assert np.abs(densities / mixture_density - probabilities).mean() < 0.01
    assert (
        np.log(mixture_density).mean()
        > single_gaussian_log_density(points).mean() + 0.1
    )
    report_df = spark.read.parquet(reports()["students_by_cluster"][0]["folder"])
    assert_rows_equal(report_df, result.groupBy("cluster", "gender").count())


def test_mixture_metrics_match_component_parameters(spark, sample_dir):
    points = query(sample_dir, STUDENTS_SQL)[["home_lat", "home_lon"]].to_numpy()
    result = clusters.student_mixture_components(spark, sample_dir)

    def weighted_density(row):
        covariance = [[row.var_lat, row.covariance], [row.covariance, row.var_lon]]
        return row.weight * gaussian_density(
            points, [row.mean_lat, row.mean_lon], covariance
        )

    for k in (2, 3):
        components = result.where(result.k == k).orderBy("component").toPandas()
        densities = np.column_stack(
            [weighted_density(row) for row in components.itertuples()]
        )
        labels = densities.argmax(axis=1)
        log_likelihood = np.log(densities.sum(axis=1)).sum()
        assert list(components.component) == list(range(k))
        overall_mean = components.weight @ components[["mean_lat", "mean_lon"]]
        assert np.allclose(overall_mean, points.mean(axis=0), rtol=1e-9)
        assert list(components.students) == list(np.bincount(labels, minlength=k))
        assert np.allclose(components.log_likelihood, log_likelihood)
        assert log_likelihood > single_gaussian_log_density(points).sum()
        assert np.allclose(
            components.silhouette, brute_force.silhouette(points, labels)
        )


@pytest.mark.parametrize("homes", [[1], [1] * 9, [1, 2], [1] * 30 + [2, 3, 5]])
def test_mixture_handles_identical_or_collinear_points(spark, tmp_path, homes):
    riders = [
        {
            "id": str(i),
            "student": 1,
            "home_lat": degrees(coord),
            "home_lon": degrees(coord),
        }
        for i, coord in enumerate(homes)
    ]
    data_dir = write_tables(tmp_path, riders=riders)
    students = clusters.cluster_student_homes(spark, data_dir).collect()
    assert [sum(row.probabilities) for row in students] == pytest.approx(
        [1] * len(homes)
    )
    components = clusters.student_mixture_components(spark, data_dir)
    totals = components.groupBy("k").sum("students", "weight")
    assert_rows_equal(totals, [(2, len(homes), 1.0), (3, len(homes), 1.0)])


def test_trip_clusters_converge_with_correct_statistics(spark, filled_dir, reports):
    trips = query(filled_dir, TRIPS_SQL)
    points = trips[list(TRIP_COORDINATES)].to_numpy()
    result = sorted(clusters.cluster_trips(spark, filled_dir).collect())
    centroids = np.array([[row[name] for name in TRIP_COORDINATES] for row in result])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert [row.cluster for row in result] == [0, 1, 2]
    for row in result:
        in_cluster = squared_distances.argmin(axis=1) == row.cluster
        distance_stats = trips.distance[in_cluster].agg(["count", "mean", "std"])
        assert (
            np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[row.cluster])
            < 0.002
        )
        cost = squared_distances[in_cluster, row.cluster].sum()
        assert row[5:] == pytest.approx((in_cluster.sum(), cost, *distance_stats))
    services = spark.read.parquet(reports()["services_by_cluster"][0]["folder"])
    assert_rows_equal(
        services.groupBy("cluster").sum("rides"),
        [(row[0], row.rides) for row in result],
    )
    assert reports()["trip_centres"][0]["have_settled"]


@pytest.mark.parametrize(
    ("places", "sizes"), [([1] * 50 + [2, 9], [1, 1, 50]), ([1, 1], [0, 0, 2])]
)
def test_clusters_are_empty_only_with_too_few_distinct_trips(
    spark, tmp_path, places, sizes
):
    rides = [
        {
            "id": str(i),
            "cancelled": 0,
            **dict.fromkeys(TRIP_COORDINATES, degrees(coord)),
        }
        for i, coord in enumerate(places)
    ]
    result = clusters.cluster_trips(spark, write_tables(tmp_path, rides=rides))
    assert sorted(row.rides for row in result.collect()) == sizes


def test_zero_variance_coordinate_is_scaled_to_zero(spark, tmp_path):
    base_ride = {"cancelled": 0, **dict.fromkeys(TRIP_COORDINATES, degrees(43.1))}
    rides = [
        base_ride | {"id": str(lon), "dest_lon": degrees(lon)} for lon in (-2, 0, 2)
    ]
    scaled = clusters.standardize_trip_coordinates(
        spark, write_tables(tmp_path, 3, rides=rides)
    )
    assert_rows_equal(
        scaled, [(str(lon), [0.0, 0.0, 0.0, lon / 2]) for lon in (-2, 0, 2)]
    )


def test_non_convergence_is_reported(spark, sample_dir, monkeypatch, reports):
    for module in (kmeans, mixture):
        monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    clusters.cluster_trips(spark, sample_dir)
    clusters.cluster_student_homes(spark, sample_dir)
    assert not reports()["trip_centres"][0]["have_settled"]
    assert reports()["mixture_fit"] == [{"k": 2, "outcome": "unsettled"}]


def test_singular_mixture_is_reported(spark, tmp_path, reports):
    rider = {"id": "1", "student": 1, "home_lat": degrees(1), "home_lon": degrees(1)}
    clusters.cluster_student_homes(spark, write_tables(tmp_path, riders=[rider]))
    assert reports()["mixture_fit"] == [{"k": 2, "outcome": "singular"}]


def test_trips_are_assigned_nearest_centroid_and_cluster_quartiles(spark, filled_dir):
    assignments = clusters.assign_trip_clusters(spark, filled_dir).toPandas()
    trips = query(filled_dir, TRIPS_SQL).merge(
        assignments, how="outer", validate="one_to_one"
    )
    points = trips[list(TRIP_COORDINATES)].to_numpy()
    centroids = np.stack(trips.groupby("cluster").centre.first())

    assert (
        trips.cluster == ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ).all()
    for cluster, members in trips.groupby("cluster"):
        assert (
            np.linalg.norm(members[list(TRIP_COORDINATES)].mean() - centroids[cluster])
            < 0.002
        )
        quartiles = members.distance.quantile([0.25, 0.5, 0.75])
        assert np.allclose(members.filter(like="cluster_"), quartiles)
