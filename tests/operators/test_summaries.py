"""Tests for grouping, quantile, binning and profiling operators on small DataFrames."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.operators import grouping, profiling
from farelane.operators.binning import Bins
from farelane.operators.quantiles import box_plot, exact_quantiles, summarize
from farelane.sources.literal import from_rows
from tests.support.compare import assert_rows_equal


@pytest.fixture
def sales(spark):
    rows = [("a", "x", 1), ("a", "x", 3), ("a", None, 5), (None, "y", None)]
    return from_rows(spark, rows, "shop string, item string, amount int")


def test_subtotals_distinguish_totals_from_null_keys(sales):
    subtotals_df = grouping.subtotals(sales, ["shop"], [F.sum("amount")])
    assert_rows_equal(subtotals_df, [("a", 0, 9), (None, 0, None), (None, 1, 9)])


def test_subtotals_return_grand_total_for_empty_input(sales):
    subtotals_df = grouping.subtotals(
        sales.limit(0), ["shop", "item"], [F.count("amount")], cube=True
    )
    assert_rows_equal(subtotals_df, [(None, None, 3, 0)])


def test_pivot_and_crosstab_use_observed_values(sales):
    headings = grouping.get_pivot_headings(sales, "item")
    means_df = grouping.pivot(
        sales, ["shop"], "item", headings, {"mean": F.avg("amount")}
    )
    counts_df = grouping.crosstab(sales, ["shop"], "item", headings)
    assert means_df.columns == ["shop", "null_mean", "x_mean", "y_mean"]
    assert_rows_equal(means_df, [("a", 5.0, 2.0, None), (None, None, None, None)])
    assert_rows_equal(counts_df, [("a", 1, 2, 0), (None, 0, 0, 1)])


def test_rejects_high_cardinality_pivot_column(spark):
    with pytest.raises(ValueError, match="more than"):
        grouping.get_pivot_headings(spark.range(10_001), "id")


def test_exact_quantiles_match_numpy_on_expanded_values(spark, as_if_large):
    rng = np.random.default_rng(3)
    values = rng.permutation(1000)[:200]
    counts = [500, *rng.integers(1, 9, 199).tolist()]
    df = from_rows(spark, zip(values.tolist(), counts), "value int, n bigint")
    probabilities = [0, 0.013, 0.25, 0.5, 0.999, 1]
    quantiles_df = exact_quantiles(
        df, "value", "n", [], {f"q{i}": p for i, p in enumerate(probabilities)}
    )
    assert_rows_equal(
        quantiles_df, [np.quantile(np.repeat(values, counts), probabilities).tolist()]
    )


def test_value_on_tukey_fence_is_not_an_outlier(spark):
    df = from_rows(
        spark, [(0, 1), (1, 1), (4, 3), (6, 3), (9, 1), (10, 1)], "value int, n int"
    )
    assert_rows_equal(
        box_plot(df, "value", "n", []), [(10, 0, 4.0, 5.0, 6.0, 10, 1, 9, 2)]
    )


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 28, 29, 100], [0, 28, 29, 99]),
        ([7, 7], [0, 0]),
        ([-(2**31), 0, 2**31 - 1], [0, 50, 99]),
    ],
)
def test_assigns_boundary_values_to_upper_bin(spark, values, bins):
    df = from_rows(spark, zip(values), "value int")
    (bin_spec,) = Bins.spanning(df, ["value"], 100)
    assert_rows_equal(
        df.select("value", bin_spec.index(F.col("value"))), zip(values, bins)
    )


def test_summary_matches_pandas_including_large_values(spark, as_if_large):
    df = spark.range(102).selectExpr(
        "id + 1e12 AS far", "nullif(id % 7, 0) / 3 AS few", "'x'"
    )
    summary_df = summarize(
        profiling.numeric_value_counts(df), "value", "rows", ["column_name"]
    )
    pandas_summary = df.toPandas().describe()
    assert_rows_equal(
        summary_df,
        [(name, int(n), *stats) for name, (n, *stats) in pandas_summary.items()],
    )


def test_zero_variance_statistics_are_null_not_nan(spark):
    df = spark.range(9, numPartitions=4).selectExpr("0.1D AS same", "id")
    (pair,) = profiling.pairwise_statistics(df, ["same", "id"]).collect()
    (measure,) = profiling.describe_measures(df, ["same"]).collect()
    assert (pair.pairs, pair.correlation, pair.slope, pair.intercept) == (
        9,
        None,
        None,
        None,
    )
    assert (measure.distinct_count, measure.skewness, measure.kurtosis) == (
        1,
        None,
        None,
    )
