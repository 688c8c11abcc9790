"""Build and load the modelling table used to train the linear and logistic rating models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.measures import is_high_rating
from farelane.ml.cases import (
    WEIGHT_COLUMN,
    to_weighted_rows,
    checkpoint_deterministically,
)
from farelane.ml.encoding import Categories
from farelane.operators.joins import join_dimensions
from farelane.plans.ratings.inputs import (
    VEHICLE_FEATURES,
    driver_columns,
    rated_rides,
    with_reviewed,
)
from farelane.reporting import write_report_table
from farelane.scratch import keep
from farelane.sources.files import PARQUET, store
from farelane.workspace import job_folder, subfolder


@dataclass(frozen=True)
class ModellingTable:
    """Labelled rides with numeric feature columns (``numbers``) and a vehicle colour index.

    The feature vector is the numeric columns followed by the one-hot encoded colour, with the last
    category dropped.
    """

    rows: DataFrame
    numbers: tuple[str, ...]
    colors: Categories

    @classmethod
    def of_inputs(
        cls, spark: SparkSession, data_dir: str, extra_features: Sequence[str] = ()
    ) -> ModellingTable:
        """Build the table from rated rides, dropping those with missing driver features."""
        driver_features = [*VEHICLE_FEATURES, *extra_features]
        drivers = driver_columns(spark, data_dir, driver_features).dropna()
        rides = rated_rides(spark, data_dir)
        rides_per_driver = to_weighted_rows(rides, ["driver_id"]).join(
            drivers, "driver_id"
        )
        colors = Categories.of(rides_per_driver, "vehicle_color", WEIGHT_COLUMN)

        indexed_drivers = colors.with_index(
            drivers, "color_index", spread_by=["driver_id"]
        )
        rides = join_dimensions(
            rides, {"driver_id": keep(indexed_drivers)}, spread_by=["ride_id"]
        )
        df = with_reviewed(rides.dropna(subset=driver_features), data_dir).select(
            "ride_id",
            F.col("star_rating").cast("double"),
            is_high_rating(F.col("star_rating")).cast("double").alias("high_rating"),
            F.col("reviewed").cast("int"),
            *driver_features,
            "color_index",
        )
        return cls(df, ("reviewed", "vehicle_year", *extra_features), colors)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModellingTable:
        """Load a saved table from Parquet. Feature columns are identified by position."""
        df = PARQUET.read(spark, folder)
        feature_columns = df.columns[
            df.columns.index("reviewed") : df.columns.index("color_index")
        ]
        numeric_columns = tuple(
            name for name in feature_columns if name != "vehicle_color"
        )
        return cls(df, numeric_columns, Categories.of(df, "vehicle_color"))

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order."""
        return [*self.numbers, *self.colors.slot_names()]

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the ``color_encoded`` and ``features`` array columns to rows of this table."""
        encoded = df.withColumn(
            "color_encoded", self.colors.one_hot(F.col("color_index"))
        )
        numeric_features = F.array(
            *(F.col(name).cast("double") for name in self.numbers)
        )
        return encoded.withColumn(
            "features", F.concat(numeric_features, "color_encoded")
        )

    def cases(self, *columns: str | Column) -> DataFrame:
        """Group rides into count-weighted rows by features and ``columns`` (e.g. label, split)."""
        weighted_df = to_weighted_rows(
            self.rows, [*columns, *self.numbers, "color_index"]
        )
        return self.colors.with_vectors(
            checkpoint_deterministically(weighted_df), self.numbers, "color_index"
        )


def build_rating_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extra_features: Sequence[str] = (),
) -> DataFrame:
    """Write the modelling table for ratings: labels, review flag, vehicle year, encoded colour.

    Pass its path, ``output/modelling``, to the training jobs as ``table``. ``extra_features`` lists
    additional numeric or boolean driver columns to include, such as ``vehicle_noir``.
    """
    output_dir = output or job_folder(spark, "build_rating_features", data_dir)
    dataset = ModellingTable.of_inputs(spark, data_dir, extra_features)
    write_report_table(
        "vehicle_colors", dataset.colors.table.orderBy("index"), output_dir
    )
    return store(
        dataset.with_features(dataset.rows), subfolder(output_dir, "modelling")
    )


def load_modelling_table(
    spark: SparkSession, data_dir: str, output_dir: str, table: str | None
) -> ModellingTable:
    """Load the modelling table from the path ``table``.

    If no path is given, build and write one under ``output_dir``, omitting the array columns that
    training doesn't read.
    """
    if table:
        return ModellingTable.load(spark, table)
    dataset = ModellingTable.of_inputs(spark, data_dir)
    return replace(
        dataset, rows=store(dataset.rows, subfolder(output_dir, "training_rides"))
    )
