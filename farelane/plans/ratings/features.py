"""Explore candidate features for predicting ride ratings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.measures import is_high_rating
from farelane.functions.moments import TwoStageMoments, total
from farelane.ml.encoding import Formula, slot_names
from farelane.operators.grouping import unpivot_as_strings
from farelane.operators.joins import join_dimensions
from farelane.plans.ratings.inputs import (
    VEHICLE_FEATURES,
    all_rides,
    driver_columns,
    rated_rides,
    with_reviewed,
)
from farelane.reporting import write_report
from farelane.sources.tables import clean_table
from farelane.workspace import job_folder, subfolder


def rating_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen candidate features by computing rating statistics for each feature value.

    Rides are pre-aggregated per driver before the join with drivers, then grouped by all features.
    The per-feature statistics are rolled up from that small intermediate result.
    """
    ride_features = ["reviewed", "service"]
    driver_features = [*VEHICLE_FEATURES, "vehicle_noir", "vehicle_elite"]
    features = ride_features + driver_features
    moments = TwoStageMoments("star_rating")
    driver_totals = (
        with_reviewed(rated_rides(spark, data_dir), data_dir)
        .groupBy("driver_id", *ride_features)
        .agg(
            F.count_if(is_high_rating(F.col("star_rating"))).alias("high"),
            *moments.partial(),
        )
    )
    sum_columns = driver_totals.drop("driver_id", *ride_features).columns
    group_totals = (
        driver_totals.join(
            driver_columns(spark, data_dir, driver_features), "driver_id", "left"
        )
        .groupBy(features)
        .agg(*map(total, sum_columns))
    )
    unpivoted = unpivot_as_strings(
        group_totals, features, sum_columns, "feature", "feature_value"
    )
    return unpivoted.groupBy("feature", "feature_value").agg(
        moments.count().alias("rides"),
        (F.sum("high") / moments.count()).alias("high_share"),
        moments.mean("star_rating").alias("mean_rating"),
        moments.standard_error("star_rating").alias("std_error"),
    )


def rating_formula_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formula: str = "star_rating ~ vehicle_year + vehicle_color",
) -> DataFrame:
    """Encode each ride's label and features from an R formula, saving the fitted pipeline.

    The formula may reference ``reviewed`` and any cleaned ride or driver column. Rides with a
    missing value in any term are dropped; null labels are kept.
    """
    parsed_formula = Formula(formula)
    rides = all_rides(spark, data_dir)
    if driver_features := parsed_formula.terms_among(
        clean_table(spark, data_dir, "drivers").columns
    ):
        drivers = driver_columns(spark, data_dir, driver_features)
        rides = join_dimensions(rides, {"driver_id": drivers}, spread_by=["ride_id"])
    if parsed_formula.terms_among(["reviewed"]):
        rides = with_reviewed(rides, data_dir)
    terms = parsed_formula.terms_among(rides.columns)
    rides = rides.select("ride_id", parsed_formula.label, *terms).dropna(subset=terms)

    output_dir = output or job_folder(spark, "rating_formula_features", data_dir)
    pipeline_path = subfolder(output_dir, "encoding")
    parsed_formula.fit(rides).write().overwrite().save(pipeline_path)
    encoded = PipelineModel.load(pipeline_path).transform(rides)
    write_report(
        spark, output_dir, "formula_slots", formula=formula, slots=slot_names(encoded)
    )
    return encoded.select(
        "ride_id", "label", vector_to_array("features").alias("features")
    )
