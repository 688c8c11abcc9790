"""Exact and approximate quantiles, summary statistics and box plot statistics.

The exact operators take value counts as input: one row per group and distinct value, with its
frequency. Pre-aggregating into counts reduces the data before the shuffle, regardless of skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.columns import union_with_label
from farelane.operators.joins import join_group_summary
from farelane.operators.sizing import get_shuffle_partitions
from farelane.operators.windows import running_totals
from farelane.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# A single task merges all sketches. Below this relative error they are too large for one task.
MIN_SKETCH_ERROR = 0.001


def exact_quantiles(
    counts: DataFrame,
    value_col: str,
    count_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the named, linearly interpolated quantiles and the ``also`` aggregates per group.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here they
    stay distributed: a cumulative count locates the rows at the target ranks.
    """
    quantiles = [
        _interpolate_quantile(value_col, p).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        _with_cumulative_counts(materialize(counts), value_col, count_col, by)
        .groupBy(*by)
        .agg(*also, *quantiles)
    )


def summarize(
    counts: DataFrame, value_col: str, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles per group, ignoring nulls."""
    value = F.col(value_col).cast("double")
    weight = F.col(count_col)
    mean = F.try_divide(F.sum(value * weight), F.sum(weight))
    # Shift by the group minimum before squaring to avoid losing precision when variance is small.
    shifted = value - F.col("_least")
    sum_squares = F.sum(shifted**2 * weight) - F.try_divide(
        F.sum(shifted * weight) ** 2, F.sum(weight)
    )
    counts = materialize(
        counts.withColumn(count_col, F.when(value.isNotNull(), weight))
    )
    grouped = _with_cumulative_counts(counts, value_col, count_col, by).groupBy(*by)
    return grouped.agg(
        F.zeroifnull(F.sum(weight)).alias("count"),
        mean.alias("mean"),
        F.sqrt(F.try_divide(F.abs(sum_squares), F.sum(weight) - 1)).alias("deviation"),
        F.min(value_col).alias("minimum"),
        *(
            _interpolate_quantile(value_col, p).alias(name)
            for name, p in QUARTILES.items()
        ),
        F.max(value_col).alias("maximum"),
    )


def box_plot(
    counts: DataFrame, value_col: str, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute min, max, quartiles, whiskers and the outlier count per group."""
    counts = materialize(counts)
    grouped = _with_cumulative_counts(counts, value_col, count_col, by).groupBy(*by)
    quartiles = grouped.agg(
        *(
            _interpolate_quantile(value_col, p).alias(name)
            for name, p in QUARTILES.items()
        )
    )
    fence_offset = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    is_inlier = F.col(value_col).between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    grouped_with_quartiles = join_group_summary(counts, quartiles, by).groupBy(*by)
    return grouped_with_quartiles.agg(
        F.sum(count_col).alias(count_col),
        F.min(value_col).alias("minimum"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.max(value_col).alias("maximum"),
        F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col(count_col))).alias("outliers"),
    )


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    relative_errors: Sequence[float],
) -> DataFrame:
    """Estimate each quantile once per relative error, as a column value within that rank error.

    Probabilities 0 and 1 return the exact min and max, and ``count`` is the non-null count. Large
    tolerances use sketches, which avoid shuffling values; small ones are cheaper from value counts.
    """
    non_null_df = df.select(value_col).filter(F.col(value_col).isNotNull())

    def estimate_quantiles(error: float) -> DataFrame:
        if error < MIN_SKETCH_ERROR:
            source_df = _with_cumulative_counts(
                materialize(non_null_df.groupBy(value_col).count()),
                value_col,
                "count",
                [],
            )
            count = F.zeroifnull(F.sum("count"))
            quantiles = [
                _value_at(value_col, F.ceil(F.col("_size") * p) - 1)
                for p in probabilities
            ]
        else:
            source_df, count = non_null_df.coalesce(
                get_shuffle_partitions(df)
            ), F.count("*")
            # Target half the tolerance to allow for the error added by merging sketches.
            sketch = F.percentile_approx(
                value_col, list(probabilities), math.ceil(2 / error)
            )
            quantiles = [sketch[i] for i in range(len(probabilities))]
        extremes = {0: F.min(value_col), 1: F.max(value_col)}
        estimates = [
            F.struct(
                F.lit(float(probability)).alias("probability"),
                count.alias("count"),
                extremes.get(probability, estimate).alias(value_col),
            )
            for probability, estimate in zip(probabilities, quantiles)
        ]
        return source_df.agg(F.array(estimates).alias("_estimates")).select(
            F.inline("_estimates")
        )

    return union_with_label(
        {float(error): estimate_quantiles(error) for error in relative_errors},
        "relative_error",
    )


def _with_cumulative_counts(
    counts: DataFrame, value_col: str, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Add the group's row count ``_size``, minimum ``_least`` and cumulative count ``_through``."""
    group_aggs = {"_size": F.sum(count_col), "_least": F.min(value_col)}
    return running_totals(
        counts,
        {"_through": F.col(count_col)},
        by=by,
        order=[value_col],
        overall=group_aggs,
    )


def _value_at(value_col: str, rank: Column) -> Column:
    """Build an aggregate over cumulative counts that returns the value at a zero-based rank."""
    return F.min(F.when(F.col("_through") > rank, F.col(value_col)))


def _interpolate_quantile(value_col: str, probability: float) -> Column:
    rank = (F.col("_size") - 1) * probability
    lower, upper = (
        _value_at(value_col, round_fn(rank)).cast("double")
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(rank - F.floor(rank))
