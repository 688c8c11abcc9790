"""Regression models that predict ride duration from distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.ml.isotonic import IsotonicCurve, aggregate_points
from farelane.ml.least_squares import PowerSums
from farelane.operators.sampling import TRAIN, part, train_or_test
from farelane.reporting import write_report, write_report_table
from farelane.sources.literal import from_rows
from farelane.sources.tables import clean_table
from farelane.workspace import job_folder

TEST_FRACTION = 0.3
SPLIT_SEED = 23451


def measured_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides with non-null distance and duration."""
    rides = clean_table(spark, data_dir, "rides").withColumnRenamed("id", "ride_id")
    return rides.filter("distance IS NOT NULL AND duration IS NOT NULL")


def completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null distances and durations of rides where ``cancelled`` is false."""
    rides = measured_rides(spark, data_dir).filter("NOT cancelled")
    return rides.select("ride_id", "distance", "duration")


def _split_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    split = train_or_test(["ride_id"], TEST_FRACTION, SPLIT_SEED)
    return completed_rides(spark, data_dir).select("*", split)


def fit_duration_line(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a linear regression on the training split and score all completed rides.

    Test rides never affect the fit. Also reports the coefficients and the metrics for each split.
    """
    rides = _split_rides(spark, data_dir)
    sums = PowerSums.per_group(rides, "distance", "duration", by="split")
    if TRAIN not in sums:
        return rides.withColumn("predicted_duration", F.lit(None).cast("double"))
    coeffs = sums[TRAIN].polynomial(1) or [*sums[TRAIN].polynomial(0), 0]
    intercept, slope = map(float, coeffs)
    metrics = {split: split_sums.quality(coeffs) for split, split_sums in sums.items()}
    output_dir = output or job_folder(spark, "fit_duration_line", data_dir)
    write_report(
        spark, output_dir, "duration_line", intercept=intercept, slope=slope, **metrics
    )
    return rides.withColumn("predicted_duration", F.col("distance") * slope + intercept)


def duration_line_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients, significance and metrics for a linear fit on all completed rides."""
    sums = PowerSums.of(completed_rides(spark, data_dir), "distance", "duration")
    metrics = sums.quality(sums.polynomial(1))
    rows = [
        (term, *inference, sums.count, metrics["r2"], metrics["rmse"])
        for term, inference in zip(("intercept", "distance"), sums.line_inference())
    ]
    schema = """
        term string, estimate double, std_error double, t_value double, p_value double,
        rides bigint, r2 double, rmse double
    """
    return from_rows(spark, rows, schema)


def duration_quadratic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``c0 + c1 * km + c2 * km^2`` to ride durations, as a trend line for scatter plots."""
    sums = PowerSums.of(measured_rides(spark, data_dir), "distance", "duration")
    metre_coeffs = sums.polynomial(2)
    km_coeffs = [
        float(metre_coeffs[power] * 1000**power) if metre_coeffs else None
        for power in range(3)
    ]
    metrics = sums.quality(metre_coeffs)
    schema = "rides bigint, c0 double, c1 double, c2 double, r2 double, rmse double"
    return from_rows(
        spark, [(sums.count, *km_coeffs, metrics["r2"], metrics["rmse"])], schema
    )


def fit_duration_isotonic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an isotonic regression on the training split and score all completed rides.

    Unlike a linear model, it captures the higher speed of longer trips. Also reports the curve's
    breakpoints and its error on each split.
    """
    rides = _split_rides(spark, data_dir)
    aggregated_points = aggregate_points(rides, "distance", "duration", by=["split"])
    curve = IsotonicCurve.fit(part(aggregated_points, TRAIN))
    errors = dict(curve.errors(aggregated_points, by=["split"]).collect())
    output_dir = output or job_folder(spark, "fit_duration_isotonic", data_dir)
    write_report(spark, output_dir, "duration_curve_errors", **errors)
    breakpoints = zip(*(coordinates.tolist() for coordinates in curve.points()))
    write_report_table(
        "duration_curve",
        from_rows(spark, breakpoints, "distance double, duration double"),
        output_dir,
    )
    return curve.score(rides, F.col("distance"), "predicted_duration")
