"""Evaluate whether hour and weekday features improve on a distance-only linear duration model."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.concurrency import map_concurrently
from farelane.functions.parsing import minute_time
from farelane.ml.cases import checkpoint_deterministically
from farelane.ml.least_squares import PowerSums
from farelane.ml.metrics import rmse
from farelane.operators.sampling import TEST, TRAIN, part, train_or_test
from farelane.plans.durations.fitting import SPLIT_SEED, TEST_FRACTION
from farelane.reporting import write_report, write_report_records
from farelane.sources.files import store
from farelane.sources.tables import raw_table
from farelane.workspace import job_folder, subfolder

MODELS = ("line", "tree", "forest", "boosted")
FEATURES = ("distance", "hour", "weekday")
TREE_SEED = 23451
# Approximate pickup and drop-off time, expressed as an equivalent driving distance.
OVERHEAD_METRES = 500


def _tree_estimators() -> dict[str, Estimator]:
    common_params = {
        "labelCol": "pace",
        "maxBins": 64,
        "minInstancesPerNode": 20,
        "seed": TREE_SEED,
    }
    return {
        "tree": DecisionTreeRegressor(maxDepth=8, **common_params),
        "forest": RandomForestRegressor(
            maxDepth=8, featureSubsetStrategy="2", **common_params
        ),
        "boosted": GBTRegressor(maxDepth=4, maxIter=12, stepSize=0.2, **common_params),
    }


def _log_distance() -> Column:
    return F.asinh(F.abs(F.col("distance").cast("double")) + OVERHEAD_METRES)


def _load_ride_features(spark: SparkSession, data_dir: str) -> DataFrame:
    timestamp = minute_time(F.col("date_time"), "timestamp_ntz")
    rides = raw_table(spark, data_dir, "rides").filter("cancelled = 0")
    features_df = rides.withColumns(
        {
            "ride_id": F.col("id"),
            "hour": F.hour(timestamp),
            "weekday": F.weekday(timestamp),
        }
    )
    split = train_or_test(["ride_id"], TEST_FRACTION, SPLIT_SEED)
    return features_df.select("ride_id", "duration", *FEATURES, split).dropna()


def _with_predictions(rides: DataFrame) -> DataFrame:
    """Add a ``<model>_duration`` prediction column per model; null if the training set is empty.

    Trees predict a constant per leaf, so they are trained on log pace, which is roughly constant
    where duration is not and is less sensitive to extremely long rides.
    """
    train_df = checkpoint_deterministically(part(rides, TRAIN))
    sums = PowerSums.of(train_df, "distance", "duration")
    if not sums.count:
        return rides.withColumns(
            {f"{name}_duration": F.lit(None).cast("double") for name in MODELS}
        )
    intercept, slope = map(float, sums.polynomial(1) or [*sums.polynomial(0), 0])

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    assembled_df = assembler.transform(
        train_df.withColumn("pace", F.asinh("duration") - _log_distance())
    )
    estimators = _tree_estimators()
    models = map_concurrently(
        rides.sparkSession,
        lambda estimator: estimator.fit(assembled_df),
        estimators.values(),
    )
    scored = assembler.transform(rides)
    for name, model in zip(estimators, models):
        duration = F.sinh(F.col("prediction") + _log_distance())
        scored = (
            model.transform(scored)
            .withColumn(f"{name}_duration", duration)
            .drop("prediction")
        )
    return scored.withColumn("line_duration", F.col("distance") * slope + intercept)


def _evaluate_models(predictions: DataFrame) -> list[dict]:
    columns = [F.col(f"{name}_duration").alias(name) for name in MODELS]
    unpivoted = predictions.unpivot(
        ["split", "duration"], columns, "model", "predicted"
    )
    rmse_expr = rmse(F.col("predicted"), F.col("duration"))
    r2 = 1 - F.try_divide(rmse_expr**2, F.var_pop("duration"))
    metrics = unpivoted.groupBy("model", "split").agg(
        rmse_expr.alias("rmse"), r2.alias("r2")
    )
    return [
        row.asDict()
        for row in metrics.filter("rmse IS NOT NULL").orderBy("rmse").collect()
    ]


def compare_duration_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict completed ride durations with linear, decision tree, random forest and GBT models.

    All four use the same training set; the linear model uses only distance. Also reports each
    model's metrics on both splits, and the model with the lowest test RMSE.
    """
    output_dir = output or job_folder(spark, "compare_duration_models", data_dir)
    columns = [
        "ride_id",
        "distance",
        "duration",
        "split",
        *(f"{name}_duration" for name in MODELS),
    ]
    predictions = _with_predictions(_load_ride_features(spark, data_dir)).select(
        columns
    )
    saved_predictions = store(predictions, subfolder(output_dir, "predictions"))
    metrics = _evaluate_models(saved_predictions)
    write_report_records(spark, output_dir, "duration_models", metrics)
    best_model = next(
        (record["model"] for record in metrics if record["split"] == TEST), None
    )
    write_report(spark, output_dir, "best_duration_model", model=best_model)
    return saved_predictions
