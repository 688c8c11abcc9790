"""Check that random draws, samples and sketches stay within their error bounds."""

import math
import statistics

import numpy as np
import pytest

from farelane.jobs import stated_sql
from farelane.plans import people, rides, warehouse
from tests.support.compare import (
    assert_rows_equal,
    assert_proportion,
    query,
    query_rows,
    collect_rows,
)


def kolmogorov_distance(cdf_values):
    return np.abs(np.sort(cdf_values) - np.linspace(0, 1, len(cdf_values))).max()


def test_random_draws_match_expected_distributions(spark, sample_dir):
    draws = rides.attach_random_draws(spark, sample_dir).orderBy("ride_id").toPandas()
    error_scale = 1 / math.sqrt(len(draws))
    assert draws.uniform.between(0, 1, inclusive="left").all()
    assert (draws.bernoulli == (draws.uniform < 0.25)).all()
    assert kolmogorov_distance(draws.uniform) < 3 * error_scale
    assert (
        kolmogorov_distance(draws.normal.map(statistics.NormalDist(42, 2).cdf))
        < 3 * error_scale
    )
    assert abs(draws.uniform.corr(draws.normal)) < 5 * error_scale
    assert abs(draws.uniform.autocorr()) < 5 * error_scale


def test_split_proportions_match_weights_in_large_subgroups(spark, sample_dir):
    result = people.split_riders(spark, sample_dir)
    riders = query(sample_dir, "SELECT id AS rider_id, student FROM riders ORDER BY id")
    riders = riders.merge(result.toPandas(), how="outer", validate="one_to_one")
    weights = {"train": 0.6, "validate": 0.2, "test": 0.2}

    assert set(riders.split) == set(weights)
    for group in (riders, riders[riders.student == 1], riders[: len(riders) // 2]):
        for split, weight in weights.items():
            assert_proportion((group.split == split).sum(), len(group), weight)
    assert_rows_equal(people.split_riders(spark, sample_dir, weights), result)


def test_stratified_sample_uses_per_sex_rates(spark, filled_dir):
    riders = query_rows(filled_dir, "SELECT id, sex, student FROM riders")
    sample = collect_rows(people.sample_riders_by_sex(spark, filled_dir))
    assert set(sample) <= set(riders)
    assert {sex for _, sex, _ in sample} == {"male", "female"}
    for sex, rate in {"male": 0.2, "female": 0.8}.items():
        assert_proportion(
            *(sum(row[1] == sex for row in rows) for rows in (sample, riders)), rate
        )


@pytest.mark.parametrize(
    "job", [warehouse.export_analysis_extract, rides.sample_ride_scatter]
)
def test_default_sample_is_one_percent_of_full_result(spark, sample_dir, job):
    sample = collect_rows(job(spark, sample_dir))
    all_rows = collect_rows(job(spark, sample_dir, rate=1))
    assert set(sample) <= set(all_rows)
    assert_proportion(len(sample), len(all_rows), 0.01)


def test_extract_has_floats_and_timestamps(spark, skewed_dir):
    expected_sql = """
        SELECT
            ride.id, distance, duration, COLUMNS('(origin|dest)_l..')::DOUBLE::FLOAT,
            birth_date::TIMESTAMP, start_date::TIMESTAMP, COLUMNS('home_l..')::DOUBLE::FLOAT
        FROM rides AS ride
        LEFT JOIN drivers ON drivers.id = driver_id
    """
    extract = warehouse.export_analysis_extract(spark, skewed_dir, rate=1)
    assert_rows_equal(extract, query_rows(skewed_dir, expected_sql))


def test_approximate_quantiles_are_within_rank_error_bounds(spark, filled_dir):
    values = np.sort(
        query(filled_dir, "SELECT distance FROM rides").distance.dropna().to_numpy()
    )
    estimates = rides.approximate_distance_quantiles(spark, filled_dir).collect()
    assert len(estimates) == 14
    for relative_error, probability, count, distance in estimates:
        min_rank = (values < distance).sum() + 1
        max_rank = (values <= distance).sum()
        tolerance = relative_error * count + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= probability * count <= max_rank + tolerance
        assert distance == {0: values[0], 1: values[-1]}.get(probability, distance)


def test_approximate_quantiles_are_null_for_empty_input(spark, empty_dir):
    estimates = rides.approximate_distance_quantiles(spark, empty_dir)
    assert_rows_equal(estimates.select("rides", "distance"), [(0, None)] * 14)


def test_approximate_distinct_counts_are_close_to_exact_counts(spark, any_dir):
    exact_sql = """
        SELECT
            grouping(name) = 1, name, count(*),
            count(DISTINCT rider_id), count(DISTINCT driver_id), count(DISTINCT distance)
        FROM (SELECT *, coalesce(service, 'Car') AS name FROM rides)
        GROUP BY ROLLUP (name)
    """
    exact_counts = {row[:3]: row[3:] for row in query_rows(any_dir, exact_sql)}
    estimates = collect_rows(rides.approximate_distinct_counts(spark, any_dir))
    assert_rows_equal([row[:3] for row in estimates], exact_counts)
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.2, abs=2)


def test_scatter_points_include_ride_hour_and_rider_attributes(spark, skewed_dir):
    expected_sql = f"""
        SELECT ride.id, distance, duration, hour(date_time), student <> 0, sex
        FROM ({stated_sql(warehouse.clean_rides)}) AS ride
        LEFT JOIN riders ON riders.id = rider_id
        WHERE distance IS NOT NULL AND duration IS NOT NULL AND date_time IS NOT NULL
    """
    points = rides.sample_ride_scatter(spark, skewed_dir, rate=1)
    assert_rows_equal(points, query_rows(skewed_dir, expected_sql))
