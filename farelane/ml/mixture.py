"""Gaussian mixture models for two-dimensional points."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelane.functions.draws import uniform
from farelane.ml.cases import checkpoint_unweighted_deterministically
from farelane.sources.literal import from_rows

# Fitting stops when an iteration improves the mean log-likelihood per point by less than this.
CONVERGENCE_TOLERANCE = 1e-4
MAX_ITERATIONS = 200
# Added to the variances when scoring, so that a component on a single point still has a density.
VARIANCE_FLOOR = 1e-14

_SCHEMA = """
    component int, weight double, mean_x double, mean_y double,
    var_x double, var_y double, covariance double
"""


class Component(NamedTuple):
    """A bivariate Gaussian and its weight in the mixture."""

    weight: float
    mean_x: float
    mean_y: float
    var_x: float
    var_y: float
    covariance: float

    @property
    def narrowest_variance(self) -> float:
        """The variance along the minor axis: the smallest eigenvalue of the covariance matrix."""
        radius = math.hypot((self.var_x - self.var_y) / 2, self.covariance)
        return (self.var_x + self.var_y) / 2 - radius

    def log_weighted_density(self) -> Column:
        """Return log(weight * density) for each row, factoring the density as p(x) * p(y | x)."""
        var_x = max(self.var_x, 0) + VARIANCE_FLOOR
        slope = self.covariance / var_x
        residual_var = max(self.var_y - slope * self.covariance, 0) + VARIANCE_FLOOR
        dx = F.col("x") - self.mean_x
        residual = F.col("y") - self.mean_y - dx * slope
        log_peak = math.log(self.weight / (math.tau * math.sqrt(var_x * residual_var)))
        return log_peak - (dx * dx / var_x + residual * residual / residual_var) / 2


@dataclass(frozen=True)
class GaussianMixtureModel:
    """A mixture over the double columns ``x`` and ``y``. Empty input yields no components.

    The ``outcome`` is "settled" if the fit converged, "unsettled" if it hit the iteration limit, or
    "singular" if a component collapsed onto a point or a line, making the likelihood unbounded.
    """

    components: Sequence[Component]
    outcome: str = "settled"

    @classmethod
    def fit(
        cls, df: DataFrame, k: int, seed: int, resolution: float
    ) -> GaussianMixtureModel:
        """Fit ``k`` full-covariance components by maximum likelihood, using MLlib's EM.

        Points are centred first, as coordinates within a city differ only in low-order digits.
        They are also jittered within the ``resolution`` they were rounded to, so that a component
        on a heavily duplicated point keeps a nonzero variance. Components are sorted by their
        means and don't depend on how the input is partitioned into files.
        """
        df = checkpoint_unweighted_deterministically(df.select("x", "y"))
        moments = [
            F.avg("x"),
            F.avg("y"),
            F.var_pop("x"),
            F.var_pop("y"),
            F.covar_pop("x", "y"),
        ]
        count, *global_moments = df.agg(F.count("*"), *moments).first()
        if count == 0:
            return cls(())
        centre = global_moments[:2]
        jitter = [uniform(df.columns, seed * 2 + axis) - 0.5 for axis in range(2)]
        offsets = [
            F.col(name) - centre[axis] + jitter[axis] * resolution
            for axis, name in enumerate("xy")
        ]
        features_df = df.select(array_to_vector(F.array(offsets)).alias("features"))
        tolerance = CONVERGENCE_TOLERANCE * count
        estimator = GaussianMixture(
            k=k, seed=seed, tol=tolerance, maxIter=MAX_ITERATIONS
        )
        try:
            model = estimator.fit(features_df)
        except IllegalArgumentException as error:
            if "singular values" not in str(error):
                raise
            # MLlib fails with too few points, so fall back to identical components.
            return cls([Component(1 / k, *global_moments)] * k, "singular")

        def build_component(weight: float, gaussian: Row) -> Component:
            (var_x, covariance), (_, var_y) = gaussian.cov.toArray().tolist()
            mean = (gaussian.mean.toArray() + centre).tolist()
            return Component(weight, *mean, var_x, var_y, covariance)

        components = list(
            map(build_component, model.weights, model.gaussiansDF.collect())
        )
        outcome = "settled" if model.summary.numIter < MAX_ITERATIONS else "unsettled"
        if any(c.narrowest_variance < resolution**2 for c in components):
            outcome = "singular"
        return cls(sorted(components, key=lambda c: (c.mean_x, c.mean_y)), outcome)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> GaussianMixtureModel:
        """Load a saved model from Parquet."""
        rows = sorted(spark.read.schema(_SCHEMA).parquet(folder).collect())
        return cls([Component(*row[1:]) for row in rows])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as Parquet with one row per component, overwriting any existing model."""
        rows = [(index, *component) for index, component in enumerate(self.components)]
        from_rows(spark, rows, _SCHEMA).write.parquet(folder, mode="overwrite")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``log_density``, posterior ``probabilities`` and the most likely ``cluster``."""
        log_densities = F.array(*(c.log_weighted_density() for c in self.components))
        scored_df = df.withColumn("_logs", log_densities.cast("array<double>"))
        scored_df = scored_df.withColumn("_top", F.array_max("_logs"))
        exp_terms = [
            F.exp(F.col("_logs")[i] - F.col("_top"))
            for i in range(len(self.components))
        ]
        scored_df = scored_df.withColumn("_sum", sum(exp_terms, F.lit(0.0)))
        probabilities = F.array([term / F.col("_sum") for term in exp_terms])
        return scored_df.select(
            *df.columns,
            (F.col("_top") + F.log("_sum")).alias("log_density"),
            probabilities.cast("array<double>").alias("probabilities"),
            (F.array_position("_logs", F.col("_top")) - 1).cast("int").alias("cluster"),
        )


def silhouette(df: DataFrame) -> float:
    """Return the mean squared-distance silhouette in linear time. Needs at least two clusters."""
    features_df = df.select(
        "cluster", array_to_vector(F.array("x", "y")).alias("features")
    )
    return ClusteringEvaluator(predictionCol="cluster").evaluate(features_df)
