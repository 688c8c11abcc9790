"""Compare the duration models with single-node reference implementations."""

import json

import numpy as np
import pytest

from farelane.plans import durations
from farelane.sources.files import TSV_WITH_HEADER
from tests.support import brute_force
from tests.support.brute_force import COMPLETED_RIDES_SQL
from tests.support.compare import (
    assert_rows_equal,
    assert_proportion,
    query,
    query_rows,
)
from tests.support.tables import write_tables


def write_completed_rides(data_dir, points):
    rides = [
        {"id": str(i), "cancelled": 0, "distance": distance, "duration": duration}
        for i, (distance, duration) in enumerate(points)
    ]
    return write_tables(data_dir, rides=rides)


def test_linear_model_matches_least_squares_on_training_set(spark, filled_dir, reports):
    result = durations.fit_duration_line(spark, filled_dir)
    rides = result.toPandas()
    train = rides[rides.split == "train"]
    test = rides[rides.split == "test"]
    slope, intercept = np.polyfit(train.distance, train.duration, 1)

    assert_rows_equal(
        result.select(result.columns[:3]), query_rows(filled_dir, COMPLETED_RIDES_SQL)
    )
    assert_proportion(len(train), len(rides), 0.7)
    assert np.allclose(
        rides.predicted_duration, intercept + slope * rides.distance, rtol=1e-8
    )
    (report,) = reports()["duration_line"]
    assert (report["intercept"], report["slope"]) == pytest.approx((intercept, slope))
    test_rmse = brute_force.rmse(test.predicted_duration, test.duration)
    assert report["test"]["rmse"] == pytest.approx(test_rmse)
    assert report["test"]["r2"] == pytest.approx(
        1 - test_rmse**2 / test.duration.var(ddof=0)
    )


def test_linear_model_predicts_mean_when_distance_is_constant(spark, tmp_path):
    data_dir = write_completed_rides(
        tmp_path, [(500, duration) for duration in range(40)]
    )
    rides = durations.fit_duration_line(spark, data_dir).toPandas()
    assert np.allclose(
        rides.predicted_duration, rides[rides.split == "train"].duration.mean()
    )


def test_regression_statistics_match_ols(spark, filled_dir):
    points = query(filled_dir, COMPLETED_RIDES_SQL)
    coefficients, covariance = np.polyfit(points.distance, points.duration, 1, cov=True)
    rmse = brute_force.rmse(np.polyval(coefficients, points.distance), points.duration)

    terms = (
        durations.duration_line_statistics(spark, filled_dir)
        .toPandas()
        .sort_values("term")
    )
    assert list(terms.term) == ["distance", "intercept"]
    assert np.allclose(terms.estimate, coefficients, rtol=1e-8)
    assert np.allclose(terms.std_error, np.sqrt(np.diag(covariance)), rtol=1e-8)
    assert np.allclose(terms.t_value, terms.estimate / terms.std_error)
    assert np.allclose(terms.r2, points.distance.corr(points.duration) ** 2)
    assert np.allclose(terms[["rides", "rmse"]], [len(points), rmse])


@pytest.mark.parametrize(
    ("points", "slope_row"),
    [
        ([], (None, None, None, None, 0, None, None)),
        ([(5, 1), (5, 2), (5, 6)], (None, None, None, None, 3, None, None)),
        ([(1, 3), (2, 5)], (2.0, None, None, None, 2, 1.0, 0.0)),
        ([(1, 3), (2, 5), (7, 15)], (2.0, 0.0, None, None, 3, 1.0, 0.0)),
        ([(0, 0), (1, 1), (2, 1)], (0.5, 12**-0.5, 3**0.5, 1 / 3, 3, 0.75, 18**-0.5)),
    ],
    ids=[
        "no rides",
        "one distance",
        "two rides",
        "perfect fit",
        "one degree of freedom",
    ],
)
def test_regression_statistics_are_null_only_when_undefined(
    spark, tmp_path, points, slope_row
):
    terms = durations.duration_line_statistics(
        spark, write_completed_rides(tmp_path, points)
    )
    assert_rows_equal(terms.where("term = 'distance'").drop("term"), [slope_row])


def test_quadratic_trend_matches_least_squares(spark, sample_dir):
    points = query(sample_dir, "SELECT distance / 1000 AS km, duration FROM rides")
    points = points.dropna().astype(float)
    coefficients = np.polyfit(points.km, points.duration, 2)
    rmse = brute_force.rmse(np.polyval(coefficients, points.km), points.duration)
    r2 = 1 - rmse**2 / points.duration.var(ddof=0)

    (trend,) = durations.duration_quadratic_trend(spark, sample_dir).collect()
    assert tuple(trend) == pytest.approx((len(points), *coefficients[::-1], r2, rmse))


def test_quadratic_trend_requires_three_distinct_distances(spark, tmp_path):
    data_dir = write_completed_rides(tmp_path, [(1, 1), (2, 5), (2, 6), (1, 0)])
    assert_rows_equal(
        durations.duration_quadratic_trend(spark, data_dir), [(4, *[None] * 5)]
    )


def test_isotonic_model_matches_reference_fit_on_training_set(
    spark, filled_dir, reports
):
    rides = durations.fit_duration_isotonic(spark, filled_dir).toPandas()
    predict = brute_force.fit_isotonic(rides[rides.split == "train"])

    assert len(rides) == len(query(filled_dir, COMPLETED_RIDES_SQL))
    assert np.allclose(rides.predicted_duration, rides.distance.map(predict), rtol=1e-9)
    breakpoints = spark.read.parquet(
        reports()["duration_curve"][0]["folder"]
    ).toPandas()
    assert list(breakpoints.duration) == pytest.approx(
        [predict(x) for x in breakpoints.distance]
    )
    (rmse_by_split,) = reports()["duration_curve_errors"]
    for split, split_rides in rides.groupby("split"):
        rmse = brute_force.rmse(split_rides.predicted_duration, split_rides.duration)
        assert rmse_by_split[split] == pytest.approx(rmse)


@pytest.mark.parametrize(
    "job", [durations.score_durations, durations.score_durations_in_python]
)
def test_all_rides_are_scored_with_isotonic_model(spark, any_dir, job):
    predict = brute_force.fit_isotonic(query(any_dir, COMPLETED_RIDES_SQL))
    rides = query_rows(any_dir, "SELECT id, distance FROM rides")
    assert_rows_equal(
        job(spark, any_dir), [(*ride, predict(ride[1])) for ride in rides]
    )


def test_scores_are_written_and_summarised(spark, sample_dir, tmp_path, reports):
    scored = durations.score_durations(spark, sample_dir, str(tmp_path)).drop("ride_id")
    assert_rows_equal(
        TSV_WITH_HEADER.read(spark, str(tmp_path / "predictions"), scored.schema),
        scored,
    )

    (summary,) = reports()["predicted_durations"]
    stat_names = [
        "count",
        "mean",
        "deviation",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    ]
    expected_stats = scored.toPandas().predicted_duration.describe()
    assert [summary[name] for name in stat_names] == pytest.approx(list(expected_stats))
    rides = query(sample_dir, COMPLETED_RIDES_SQL)
    predicted = rides.distance.map(brute_force.fit_isotonic(rides))
    assert summary["rmse"] == pytest.approx(brute_force.rmse(predicted, rides.duration))


def test_saved_model_is_used_without_refitting(spark, tmp_path):
    train_dir = write_completed_rides(tmp_path / "first", [(100, 10), (300, 50)])
    durations.score_durations(spark, train_dir, str(tmp_path / "output"))

    scoring_dir = write_completed_rides(tmp_path / "later", [(200, 999)])
    scored = durations.score_durations(
        spark, scoring_dir, model=str(tmp_path / "output/duration_model")
    )
    assert_rows_equal(scored, [("0", 200, 30.0)])


def test_valid_requests_return_prediction_and_invalid_return_status_only(
    spark, any_dir
):
    responses = durations.score_duration_requests(spark, any_dir)
    assert_rows_equal(responses.drop("reply"), brute_force.replies(any_dir))
    for _, status, duration, reply in responses.collect():
        assert (reply and json.loads(reply)) == (
            {"duration": duration} if status == "ok" else None
        )


def test_trees_with_hour_feature_outperform_linear_model_on_test_set(
    spark, sample_dir, reports
):
    rides = durations.compare_duration_models(spark, sample_dir).toPandas()
    train = rides[rides.split == "train"]
    test = rides[rides.split == "test"]
    residuals = test.filter(like="_duration").sub(test.duration, axis=0)
    linear_mae, *tree_maes = residuals.abs().mean()

    linear_predictions = np.polyval(
        np.polyfit(train.distance, train.duration, 1), rides.distance
    )
    assert np.allclose(rides.line_duration, linear_predictions)
    assert max(tree_maes) < 0.9 * linear_mae
    rmses = {
        f"{report['model']}_duration": report["rmse"]
        for report in reports()["duration_models"]
        if report["split"] == "test"
    }
    assert rmses == pytest.approx(dict(np.sqrt((residuals**2).mean())))
    assert f"{reports()['best_duration_model'][0]['model']}_duration" == min(
        rmses, key=rmses.get
    )
