"""Isotonic regression: a non-decreasing, piecewise linear fit, constant outside the training range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.custom import numeric_udf
from farelane.ml.cases import WEIGHT_COLUMN, weighted_mean
from farelane.workspace import materialize

_INPUT_COLUMN = "_curve_input"


def aggregate_points(
    points: DataFrame, x: str, y: str, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute the count, mean and variance of ``y`` per ``x``, which suffice to fit and evaluate a curve."""
    aggregated = points.groupBy(*by, F.col(x).cast("double").alias("x")).agg(
        F.count("*").alias(WEIGHT_COLUMN),
        F.avg(y).alias("mean"),
        F.var_pop(y).alias("variance"),
    )
    return materialize(aggregated)


@dataclass(frozen=True)
class IsotonicCurve:
    """An isotonic regression model that predicts null for null inputs or if fitted on no data."""

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, aggregated: DataFrame) -> IsotonicCurve:
        """Fit ``aggregate_points`` output by least squares, equivalent to fitting the raw points."""
        estimator = IsotonicRegression(
            featuresCol=_INPUT_COLUMN, labelCol="mean", weightCol=WEIGHT_COLUMN
        )
        return cls(estimator.fit(aggregated.withColumnRenamed("x", _INPUT_COLUMN)))

    @classmethod
    def load(cls, folder: str) -> IsotonicCurve:
        """Load a saved model."""
        return cls(IsotonicRegressionModel.load(folder))

    def save(self, folder: str) -> None:
        """Save the model, overwriting any existing one."""
        self.model.write().overwrite().save(folder)

    def points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment boundaries and the prediction at each one."""
        return self.model.boundaries.toArray(), self.model.predictions.toArray()

    def errors(self, aggregated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute each group's ``rmse`` over the raw points from ``aggregate_points`` output."""
        scored = self.score(aggregated, F.col("x"), "predicted")
        squared_error = F.pow(F.col("predicted") - F.col("mean"), 2) + F.col("variance")
        return scored.groupBy(*by).agg(
            F.sqrt(weighted_mean(squared_error)).alias("rmse")
        )

    def score(self, df: DataFrame, x: Column, output_column: str) -> DataFrame:
        """Add the prediction for ``x`` to a batch or streaming DataFrame, evaluated in the JVM."""
        if not len(self.model.boundaries):
            return df.withColumn(output_column, F.lit(None).cast("double"))
        with_input = df.withColumn(_INPUT_COLUMN, x.cast("double"))
        return self.model.transform(
            with_input, {self.model.predictionCol: output_column}
        ).drop(_INPUT_COLUMN)

    def score_in_python(
        self, df: DataFrame, x: Column, output_column: str
    ) -> DataFrame:
        """Like ``score``, but with a vectorized NumPy UDF, as used for models from Python libraries.

        Broadcasts the boundaries and predictions, the same arrays ``score`` ships with its tasks.
        """
        broadcast_points = df.sparkSession.sparkContext.broadcast(self.points())

        def interpolate(inputs: np.ndarray) -> np.ndarray:
            boundaries, predictions = broadcast_points.value
            return (
                np.interp(inputs, boundaries, predictions)
                if len(boundaries)
                else np.full(len(inputs), np.nan)
            )

        return df.withColumn(output_column, numeric_udf(interpolate)(x))
