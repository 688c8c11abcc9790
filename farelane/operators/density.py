"""Gaussian kernel density estimation (KDE) over the full dataset, computed from value counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.joins import join_group_summary
from farelane.scratch import keep

# Each curve extends this many bandwidths beyond its minimum and maximum values.
CUTOFF_BANDWIDTHS = 3
EPSILON = 1e-15


def density_curves(
    counts_df: DataFrame,
    value_col: str,
    count_col: str,
    by: Sequence[str],
    num_points: int,
) -> DataFrame:
    """Evaluate each group's KDE at ``num_points`` evenly spaced grid points.

    Returns the location ``at``, ``density``, ``count_col`` and ``bandwidth`` per group and
    zero-based ``point``. ``counts_df`` must have one row per group and distinct non-null value.
    The bandwidth follows Scott's rule: the sample standard deviation times n^(-1/5). Groups with
    only one distinct value are omitted.
    """
    if num_points < 2:
        raise ValueError("a curve needs at least two points")
    value = F.col(value_col).cast("double")
    weight = F.col(count_col)
    counts_df = keep(counts_df)
    means_df = counts_df.groupBy(*by).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("_mean")
    )
    variance = F.try_divide(
        F.sum((value - F.col("_mean")) ** 2 * weight), F.sum(weight) - 1
    )
    stats_df = (
        join_group_summary(counts_df, means_df, by)
        .groupBy(*by)
        .agg(
            (F.sqrt(variance) * F.sum(weight) ** -0.2).alias("bandwidth"),
            F.min(value).alias("_least"),
            F.max(value).alias("_greatest"),
        )
    )
    valid_df = join_group_summary(counts_df, keep(stats_df), by).filter(
        "_least < _greatest"
    )

    margin = CUTOFF_BANDWIDTHS * F.col("bandwidth")
    step = (F.col("_greatest") - F.col("_least") + 2 * margin) / (num_points - 1)
    grid_df = valid_df.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    grid_df = grid_df.withColumn("at", F.col("_least") - margin + F.col("point") * step)
    kernel = F.exp(-(((F.col("at") - value) / F.col("bandwidth")) ** 2) / 2)
    density = (
        F.sum(kernel * weight)
        / F.sum(weight)
        / F.col("bandwidth")
        / math.sqrt(math.tau)
    )
    return grid_df.groupBy(*by, "point", "at", "bandwidth").agg(
        F.when(density < EPSILON, 0.0).otherwise(density).alias("density"),
        F.sum(weight).alias(count_col),
    )
