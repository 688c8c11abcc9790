"""Batch scoring of rides and prediction requests with the saved duration model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.strict_json import parse_json_number, parse_json_object
from farelane.ml.cases import WEIGHT_COLUMN
from farelane.ml.isotonic import IsotonicCurve, aggregate_points
from farelane.operators.quantiles import summarize
from farelane.plans.durations.fitting import completed_rides
from farelane.reporting import write_report
from farelane.sources.files import TSV_WITH_HEADER
from farelane.sources.tables import clean_table, raw_table
from farelane.workspace import job_folder, subfolder


def duration_model(
    spark: SparkSession, data_dir: str, output_dir: str, model: str | None
) -> IsotonicCurve:
    """Load the model at path ``model``. If None, fit and save one under ``output_dir`` first."""
    if model is None:
        model = _save_model(
            aggregate_points(completed_rides(spark, data_dir), "distance", "duration"),
            output_dir,
        )
    return IsotonicCurve.load(model)


def _save_model(points: DataFrame, output_dir: str) -> str:
    model_path = subfolder(output_dir, "duration_model")
    IsotonicCurve.fit(points).save(model_path)
    return model_path


def score_requests(requests: DataFrame, curve: IsotonicCurve) -> DataFrame:
    """Return the ``status`` and predicted ``duration`` for batch or streaming requests.

    A request is "ok" if its body is a JSON object whose "distance" is a number or null.
    """
    distance_variant = parse_json_object(F.col("body"), "distance: variant")["distance"]
    parsed = requests.select("request_id", distance_variant.alias("asked"))
    parsed = parsed.withColumn("distance", parse_json_number(F.col("asked")))
    is_valid = F.col("distance").isNotNull() | F.is_variant_null("asked")
    return curve.score(parsed, F.col("distance"), "duration").select(
        "request_id",
        F.when(is_valid, "ok").otherwise("invalid").alias("status"),
        "duration",
    )


def score_durations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each ride's duration with the saved model and write the predictions as TSV.

    Predictions depend only on distance, so one aggregation by distance is reused to fit the model,
    compute the RMSE on completed rides and summarize the predictions.
    """
    output_dir = output or job_folder(spark, "score_durations", data_dir)
    rides = clean_table(spark, data_dir, "rides")
    is_completed = F.expr("NOT cancelled AND duration IS NOT NULL").alias(
        "is_completed"
    )
    points = aggregate_points(
        rides.filter("distance IS NOT NULL"), "distance", "duration", by=[is_completed]
    )
    completed_points = points.filter("is_completed")
    curve = IsotonicCurve.load(model or _save_model(completed_points, output_dir))
    summary = summarize(
        curve.score(points, F.col("x"), "predicted"), "predicted", WEIGHT_COLUMN
    ).first()
    rmse = curve.errors(completed_points).first().rmse
    write_report(
        spark, output_dir, "predicted_durations", rmse=rmse, **summary.asDict()
    )

    distances = rides.select(F.col("id").alias("ride_id"), "distance")
    scored = curve.score(distances, F.col("distance"), "predicted_duration")
    TSV_WITH_HEADER.write(
        scored.drop("ride_id"), subfolder(output_dir, "predictions"), "overwrite"
    )
    return scored


def score_durations_in_python(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each ride's duration with NumPy on the executors, using a broadcast model."""
    output_dir = output or job_folder(spark, "score_durations_in_python", data_dir)
    rides = raw_table(spark, data_dir, "rides").select(
        F.col("id").alias("ride_id"), "distance"
    )
    curve = duration_model(spark, data_dir, output_dir, model)
    return curve.score_in_python(rides, F.col("distance"), "predicted_duration")


def score_duration_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score JSON requests and return JSON responses with the predicted duration.

    A request that isn't a JSON object with a numeric or null "distance" is marked "invalid" and
    gets a null ``reply`` instead of failing the job.
    """
    output_dir = output or job_folder(spark, "score_duration_requests", data_dir)
    curve = duration_model(spark, data_dir, output_dir, model)
    response_json = F.to_json(F.struct("duration"), {"ignoreNullFields": "false"})
    scored = score_requests(raw_table(spark, data_dir, "score_requests"), curve)
    return scored.withColumn("reply", F.when(F.col("status") == "ok", response_json))
