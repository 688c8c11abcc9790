"""Helpers for training data represented as distinct rows with frequency weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.repeating import uncount
from farelane.workspace import materialize

WEIGHT_COLUMN = "weight"

# Use small partitions up to _SMALL_TASKS of them; beyond that, they grow to _LARGEST_TASK rows.
_SMALL_TASK = 50_000
_SMALL_TASKS = 2_000
_LARGEST_TASK = 2_000_000


def to_weighted_rows(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts in ``WEIGHT_COLUMN``."""
    return df.groupBy(*columns).agg(F.count("*").alias(WEIGHT_COLUMN))


def checkpoint_deterministically(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with partitioning and row order that depend only on its values.

    Seeded estimators draw random numbers per partition and row, so reproducible results require
    a deterministic layout.
    """
    materialized = materialize(df)
    num_rows = materialized.count()
    num_partitions = max(
        min(num_rows // _SMALL_TASK + 1, _SMALL_TASKS), num_rows // _LARGEST_TASK
    )
    partitioned = materialized.repartition(num_partitions, *materialized.columns)
    return materialize(partitioned.sortWithinPartitions(materialized.columns))


def checkpoint_unweighted_deterministically(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_deterministically``, for estimators that don't support weights.

    Duplicate rows are numbered in a ``copy`` column, which distributes them across partitions.
    """
    return checkpoint_deterministically(
        uncount(to_weighted_rows(df, df.columns), WEIGHT_COLUMN)
    )


def weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the frequency-weighted mean, ignoring nulls."""
    weight = F.when(value.isNotNull(), F.col(WEIGHT_COLUMN))
    return F.try_divide(F.sum(value.cast("double") * weight), F.sum(weight))


def weighted_variance(value: Column) -> Column:
    """Return an aggregate expression for the frequency-weighted population variance."""
    return F.abs(weighted_mean(F.pow(value, 2)) - F.pow(weighted_mean(value), 2))
