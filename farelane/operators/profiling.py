"""Profile a table's keys, columns and measures, reading each value once."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farelane.functions.moments import correlation, has_multiple_values
from farelane.operators.columns import column_names_of_type, with_null_row
from farelane.operators.joins import join_group_summary
from farelane.operators.missing import all_not_null


def audit_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row report on whether ``key`` is non-null and unique."""
    counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    audit = counts.agg(
        F.lit(",".join(key)).alias("key_name"),
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(all_not_null(key), F.col("_rows")))).alias(
            "filled_count"
        ),
        F.count_if(all_not_null(key)).alias("distinct_count"),
    )
    return audit.withColumn(
        "is_primary_key", F.col("row_count") == F.col("distinct_count")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return exact null and distinct counts per column, counting null as a distinct value.

    ``count_distinct`` on n columns would shuffle rows that are n fields wide. Instead, columns of
    the same data type are unpivoted into one narrow table and pre-aggregated before the shuffle.
    """

    def value_counts_for_type(dtype: str) -> DataFrame:
        columns = [name for name, column_type in df.dtypes if column_type == dtype]
        is_null = F.col("value").isNull().alias("is_null")
        return _value_counts(df, columns).select("column_name", is_null, "rows")

    dtypes = dict.fromkeys(dtype for _, dtype in df.dtypes)
    counts = functools.reduce(DataFrame.union, map(value_counts_for_type, dtypes))
    return counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("is_null"), F.col("rows")).otherwise(0)).alias("null_count"),
        F.count_if(F.col("rows") > 0).alias("distinct_count"),
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the total row count and the non-null count for each column."""
    non_null_counts = F.array(*(F.count(name) for name in df.columns))
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    exploded = counts.select(
        "row_count", F.posexplode("filled").alias("place", "filled_count")
    )
    return exploded.select(
        _column_name_at_index(df.columns), "row_count", "filled_count"
    )


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute counts, sums, min, max and the first four moments of numeric columns.

    Undefined statistics are null. Distinct counts already require value counts, so all other
    statistics are derived from those too.
    """
    value = F.col("value")
    weight = F.when(value.isNotNull(), F.col("rows"))
    count = F.sum(weight)
    total = F.sum(value * weight)
    value_counts = _value_counts(df, measures).withColumnRenamed(
        "column_name", "measure"
    )
    means = value_counts.groupBy("measure").agg((total / count).alias("_mean"))
    m2, m3, m4 = (
        F.sum((value - F.col("_mean")) ** power * weight) / count for power in (2, 3, 4)
    )
    sample_variance = F.try_divide(m2 * count, count - 1)
    grouped = join_group_summary(value_counts, means, ["measure"]).groupBy("measure")
    return grouped.agg(
        F.sum("rows").alias("row_count"),
        F.zeroifnull(count).alias("value_count"),
        F.count(value).alias("distinct_count"),
        total.alias("total"),
        F.sum(value).alias("distinct_total"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        F.max("_mean").alias("mean"),
        sample_variance.alias("variance_sample"),
        m2.alias("variance_population"),
        F.sqrt(sample_variance).alias("stddev_sample"),
        F.sqrt(m2).alias("stddev_population"),
        F.when(has_multiple_values("value"), m3 / m2**1.5).alias("skewness"),
        F.when(has_multiple_values("value"), m4 / m2**2 - 3).alias("kurtosis"),
    )


def numeric_value_counts(df: DataFrame) -> DataFrame:
    """Count the ``rows`` for each distinct ``value`` (cast to double) of each numeric column."""
    columns = column_names_of_type(df, NumericType)
    return _value_counts(
        df.select([F.col(name).cast("double") for name in columns]), columns
    )


def pairwise_statistics(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute correlation, covariance and a linear fit per column pair, where both are non-null."""
    pairs = list(itertools.combinations(measures, 2))
    unpivoted = _unpivot_values(
        df, [F.when(all_not_null(pair), F.array(*pair)) for pair in pairs]
    )
    grouped = unpivoted.selectExpr("place", "value[0] AS x", "value[1] AS y").groupBy(
        "place"
    )
    return grouped.agg(
        _column_name_at_index([x for x, _ in pairs]).alias("x_name"),
        _column_name_at_index([y for _, y in pairs]).alias("y_name"),
        F.count("x").alias("pairs"),
        correlation("x", "y").alias("correlation"),
        F.covar_samp("x", "y").alias("covariance_sample"),
        F.covar_pop("x", "y").alias("covariance_population"),
        F.when(has_multiple_values("x"), F.regr_slope("y", "x")).alias("slope"),
        F.when(has_multiple_values("x"), F.regr_intercept("y", "x")).alias("intercept"),
    ).drop("place")


def _unpivot_values(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Unpivot ``columns`` into one row per ``value``, with the column's index in ``place``.

    This lets one small aggregation handle all columns. Each index also gets a placeholder row with
    null ``_real`` and ``value``, so that an empty table still produces output.
    """
    array_df = df.select(F.lit(True).alias("_real"), F.array(*columns).alias("_values"))
    padding = F.array_repeat(F.lit(None), len(columns))
    exploded = F.posexplode(F.coalesce("_values", padding)).alias("place", "value")
    return with_null_row(array_df).select("_real", exploded)


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = (
        _unpivot_values(df, columns)
        .groupBy("place", "value")
        .agg(F.count("_real").alias("rows"))
    )
    return counts.select(_column_name_at_index(columns), "value", "rows")


def _column_name_at_index(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)), "place").alias("column_name")
