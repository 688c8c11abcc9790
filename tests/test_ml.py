"""Test ML components against exact single-machine reference results."""

import logging
import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from farelane.ml.cases import to_weighted_rows
from farelane.ml.least_squares import PowerSums, two_sided_p_value
from farelane.ml.linear import Penalty, search_penalty
from farelane.ml.mixture import GaussianMixtureModel
from farelane.sources.literal import from_rows
from tests.support import brute_force


@pytest.fixture(scope="module")
def observations():
    """Generate low-cardinality features and labels that depend on two of those features."""
    rng = np.random.default_rng(5)
    features = rng.integers(0, 3, (600, 3)).astype(float)
    return features, features @ [4.0, -1.0, 0.0] + rng.integers(0, 4, 600)


@pytest.fixture(scope="module")
def folded(spark, observations):
    features, labels = observations
    rows = zip(features.tolist(), labels.tolist(), [0, 1, 2] * 200)
    df = from_rows(spark, rows, "features array<double>, label double, fold int")
    return df.withColumn("features", array_to_vector("features"))


@pytest.mark.parametrize(
    "penalty", [Penalty(0, 0), Penalty(0, 2), Penalty(0.5, 1), Penalty(1, 1)]
)
def test_regularized_fit_matches_reference_elastic_net(folded, observations, penalty):
    features, labels = observations
    model = search_penalty(
        to_weighted_rows(folded, folded.columns), "label", [penalty], []
    ).model
    predictions = features @ model.coefficients.toArray() + model.intercept
    assert np.allclose(
        predictions, brute_force.elastic_net(features, labels, *penalty), atol=1e-3
    )


@pytest.mark.parametrize("t", [0, 0.3, -2, 6, 400])
def test_p_values_match_closed_forms(t):
    closed_forms = {
        1: 1 - 2 * math.atan(abs(t)) / math.pi,
        2: 1 - abs(t) / math.sqrt(t * t + 2),
        4: 1 - abs(t) * (t * t + 6) / (t * t + 4) ** 1.5,
        10**13: math.erfc(abs(t) / math.sqrt(2)),
    }
    for degrees_of_freedom, expected in closed_forms.items():
        assert two_sided_p_value(t, degrees_of_freedom) == pytest.approx(
            expected, abs=1e-12
        )


def test_quadratic_fit_is_exact_near_max_int(spark):
    max_int = 2**31 - 1
    points_df = spark.range(50).selectExpr(
        f"int({max_int} - id) AS x", "int(3 * id * id + 1) AS y"
    )
    sums = PowerSums.of(points_df, "x", "y")
    assert sums.polynomial(2) == [3 * max_int**2 + 1, -6 * max_int, 3]
    assert sums.quality(sums.polynomial(2)) == {"r2": 1.0, "rmse": 0.0}


def test_gaussian_mixture_fits_separate_component_for_duplicate_points(spark):
    samples = (
        np.random.default_rng(2)
        .normal([43.4, -101.3], 0.02, (400, 2))
        .round(6)
        .tolist()
    )
    points_df = from_rows(spark, samples + [[43.5, -101.2]] * 200, "x double, y double")
    component = min(
        GaussianMixtureModel.fit(points_df, k=2, seed=1, resolution=1e-6).components
    )
    assert component[:3] == pytest.approx((1 / 3, 43.5, -101.2))
