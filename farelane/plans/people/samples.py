"""Reproducible rider splits and samples for experiments and surveys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.sampling import stratified_sample, with_split
from farelane.sources.tables import raw_table

SPLIT_WEIGHTS = {"train": 60, "validate": 20, "test": 20}
RATES_BY_SEX = {"male": 0.2, "female": 0.8}


def split_riders(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = 12345,
) -> DataFrame:
    """Randomly assign riders to splits in proportion to ``weights``.

    The assignment depends only on the rider id and the seed, so it is stable as the table grows.
    """
    riders = raw_table(spark, data_dir, "riders").select(F.col("id").alias("rider_id"))
    return with_split(riders, ["rider_id"], weights, seed)


def sample_riders_by_sex(
    spark: SparkSession,
    data_dir: str,
    rates: Mapping[str, float] = RATES_BY_SEX,
    seed: int = 54321,
) -> DataFrame:
    """Return a sample of riders stratified by sex, with a sampling rate per stratum.

    Riders whose sex doesn't exactly match a key in ``rates`` are excluded.
    """
    riders = raw_table(spark, data_dir, "riders")
    riders = riders.select(F.col("id").alias("rider_id"), "sex", "student")
    return stratified_sample(riders, ["rider_id"], "sex", rates, seed)
