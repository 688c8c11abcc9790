"""Feature scaling and k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.moments import has_multiple_values
from farelane.ml.cases import (
    WEIGHT_COLUMN,
    to_weighted_rows,
    checkpoint_deterministically,
)

# Fitting converges when no centroid moves further than this, in the units of the input columns.
CONVERGENCE_TOLERANCE = 2e-4
MAX_ITERATIONS = 300

Point = tuple[float, ...]


class Centroids(NamedTuple):
    """Centroids in ascending order, and whether they converged before the iteration limit."""

    points: list[Point]
    have_settled: bool


def scale_to_unit_variance(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of the columns, each divided by its sample standard deviation (0 if constant)."""
    stddev_exprs = [
        F.when(has_multiple_values(name), F.stddev_samp(name)) for name in columns
    ]
    stddevs = _as_doubles(df, columns).agg(*stddev_exprs).first()
    return F.array(
        *(
            F.col(name).cast("double") / stddev if stddev else F.lit(0.0)
            for name, stddev in zip(columns, stddevs)
        )
    )


def fit_centroids(
    df: DataFrame, columns: Sequence[str], k: int, seed: int
) -> Centroids:
    """Fit ``k`` centroids with k-means, repeating the last if there are too few distinct points.

    Empty input yields no centroids. The result depends only on row values, not on the file layout.
    """
    weighted_df = checkpoint_deterministically(
        to_weighted_rows(_as_doubles(df, columns), columns)
    )
    centroids = sorted(map(tuple, weighted_df.drop(WEIGHT_COLUMN).take(k + 1)))
    iterations = 0
    if len(centroids) > k:
        # The block solver caches points in blocks, using far less memory than individual vectors.
        stopping_criteria = {"tol": CONVERGENCE_TOLERANCE, "maxIter": MAX_ITERATIONS}
        estimator = KMeans(
            k=k, seed=seed, weightCol=WEIGHT_COLUMN, solver="block", **stopping_criteria
        )
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector(F.array(*columns)))
        )
        centroids = sorted(
            tuple(centroid.tolist()) for centroid in model.clusterCenters()
        )
        iterations = model.summary.numIter
    return Centroids(
        centroids + centroids[-1:] * (k - len(centroids)), iterations < MAX_ITERATIONS
    )


def assign_clusters(
    df: DataFrame, columns: Sequence[str], centroids: Sequence[Point]
) -> DataFrame:
    """Add each row's nearest ``cluster`` and its squared distance to that centroid as ``cost``.

    Ties resolve to the lowest cluster index.
    """

    def squared_distance(centroid: Point) -> Column:
        deltas = [
            F.col(name).cast("double") - coordinate
            for name, coordinate in zip(columns, centroid)
        ]
        return sum(delta * delta for delta in deltas)

    costs = F.array(*map(squared_distance, centroids)).cast("array<double>")
    cluster = F.array_position("_costs", F.array_min("_costs")) - 1
    new_columns = {"cluster": cluster.cast("int"), "cost": F.array_min("_costs")}
    return df.withColumn("_costs", costs).withColumns(new_columns).drop("_costs")


def _as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select([F.col(name).cast("double") for name in columns])
