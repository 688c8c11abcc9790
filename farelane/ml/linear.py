"""Logistic and regularised linear regression on count-weighted rows with a ``features`` vector."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.param import Param
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.ml.cases import WEIGHT_COLUMN, weighted_variance
from farelane.ml.tuning import Search, search
from farelane.sources.literal import array_literal

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: intercept, coefficients, and initial and per-iteration loss."""

    intercept: float = 0.0
    coefficients: Sequence[float] = ()
    losses: Sequence[float] = ()

    @classmethod
    def fit(cls, df: DataFrame, label: str) -> LogisticModel:
        """Fit to a 0/1 label without regularisation. With empty input, the model predicts 0.5."""
        if df.isEmpty():
            return cls()
        estimator = LogisticRegression(
            labelCol=label,
            weightCol=WEIGHT_COLUMN,
            family="binomial",
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(df)
        coefficients = model.coefficients.toArray().tolist()
        return cls(model.intercept, coefficients, model.summary.objectiveHistory)

    @property
    def has_settled(self) -> bool:
        """Whether the fit converged before reaching the iteration limit."""
        return len(self.losses) <= MAX_ITERATIONS

    def probability(self, columns: Sequence[str], index_col: str) -> Column:
        """Return the probability of label 1, using codegen and without building a feature vector.

        The features are the numeric ``columns``, followed by a one-hot encoding of ``index_col``.
        """
        terms = (
            F.col(name).cast("double") * w
            for name, w in zip(columns, self.coefficients)
        )
        one_hot = F.get(
            array_literal(list(self.coefficients[len(columns) :]), "double"), index_col
        )
        return 1 / (F.exp(-sum(terms, F.zeroifnull(one_hot) + self.intercept)) + 1)


class Penalty(NamedTuple):
    """Elastic net, ``strength * (mix * L1 + (1 - mix) / 2 * L2^2)``, on standardised weights."""

    mix: float
    strength: float

    def settings(
        self, estimator: LinearRegression, label_stddev: float
    ) -> dict[Param, float]:
        """Convert to MLlib params. MLlib divides the L2 term by the label's standard deviation."""
        l1 = self.strength * self.mix
        total = l1 + self.strength * (1 - self.mix) * label_stddev
        return {
            estimator.regParam: total,
            estimator.elasticNetParam: l1 / total if total else 0.0,
        }


def search_penalty(
    df: DataFrame,
    label: str,
    penalties: Sequence[Penalty],
    validation_folds: Sequence[int],
) -> Search:
    """Find the penalty whose linear model has the lowest validation RMSE."""
    (variance,) = df.agg(weighted_variance(F.col(label))).first()
    estimator = LinearRegression(labelCol=label, weightCol=WEIGHT_COLUMN)
    param_grid = [
        penalty.settings(estimator, math.sqrt(variance or 0)) for penalty in penalties
    ]
    evaluator = RegressionEvaluator(
        labelCol=label, weightCol=WEIGHT_COLUMN, metricName="rmse"
    )
    return search(estimator, param_grid, evaluator, df, validation_folds)
