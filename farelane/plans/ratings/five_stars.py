"""Binary classification of five-star rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.measures import is_high_rating
from farelane.ml.cases import WEIGHT_COLUMN
from farelane.ml.linear import LogisticModel
from farelane.ml.metrics import threshold_curves
from farelane.operators.sampling import TRAIN, part
from farelane.plans.ratings.inputs import rated_rides
from farelane.plans.ratings.modelling import load_modelling_table
from farelane.plans.ratings.splits import ride_split
from farelane.reporting import write_report, write_report_records, write_report_table
from farelane.sources.tables import clean_table
from farelane.workspace import job_folder


def classify_high_rating(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Fit a logistic regression for five-star rides and score the training and holdout sets.

    Also writes each split's ROC and precision-recall curves and reports their AUCs. ``table`` is
    the path to a modelling table; if omitted, one is built first.
    """
    output_dir = output or job_folder(spark, "classify_high_rating", data_dir)
    dataset = load_modelling_table(spark, data_dir, output_dir, table)
    weighted_df = dataset.cases("high_rating", ride_split())
    model = LogisticModel.fit(part(weighted_df, TRAIN), "high_rating")
    write_report(
        spark,
        output_dir,
        "logistic_model",
        intercept=model.intercept,
        coefficients=dict(zip(dataset.feature_names(), model.coefficients)),
        losses=model.losses,
        has_settled=model.has_settled,
    )
    probability = model.probability(dataset.numbers, "color_index")
    _report_curves(weighted_df.withColumn("probability", probability), output_dir)

    scored = dataset.rows.select(
        "ride_id",
        F.col("high_rating").cast("int"),
        ride_split(),
        probability.alias("probability"),
    )
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def _report_curves(scored: DataFrame, output_dir: str) -> None:
    positives = F.col("high_rating").cast("int") * F.col(WEIGHT_COLUMN)
    curves = threshold_curves(
        scored, "probability", positives, F.col(WEIGHT_COLUMN) - positives, by=["split"]
    )
    first_points = write_report_table("curves", curves, output_dir).filter("point = 1")
    auc_rows = first_points.select("split", "area_roc", "area_pr").collect()
    write_report_records(
        scored.sparkSession,
        output_dir,
        "curve_areas",
        [row.asDict() for row in auc_rows],
    )


def rating_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the driver's average rating as a predictor of five-star rides at each threshold.

    Returns the full ROC and precision-recall curves, with both AUCs on every row. This is the
    baseline for evaluating trained models.
    """
    is_high = is_high_rating(F.col("star_rating"))
    label_counts = (
        rated_rides(spark, data_dir)
        .groupBy("driver_id")
        .agg(F.count_if(is_high).alias("high"), F.count_if(~is_high).alias("other"))
    )
    driver_scores = (
        clean_table(spark, data_dir, "drivers")
        .filter("stars IS NOT NULL AND rides > 0")
        .selectExpr("id AS driver_id", "stars / rides AS score")
    )
    scored = label_counts.join(driver_scores, "driver_id")
    return threshold_curves(scored, "score", F.col("high"), F.col("other"))
