"""Subtotals, pivots, frequency tables and complete grids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.columns import with_null_row
from farelane.operators.joins import join_group_summary


def subtotals(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], cube: bool = False
) -> DataFrame:
    """Aggregate at every level of a rollup or cube, with the grouping ID in ``grouping_level``.

    A key's bit is set when that key is rolled up, which distinguishes a subtotal from a real null.
    Unlike Spark's built-ins, this returns a grand total even for empty input. That requires the
    aggregates to ignore nulls: count a column, not ``*``.
    """
    padded_df = with_null_row(df.withColumn("_real", F.lit(True)))
    grouped = padded_df.cube(*keys) if cube else padded_df.rollup(*keys)
    level = F.grouping_id().cast("int").alias("grouping_level")
    result_df = grouped.agg(level, F.max("_real").alias("_real"), *aggregates)
    is_grand_total = F.col("grouping_level") == 2 ** len(keys) - 1
    return result_df.filter(F.col("_real") | is_grand_total).drop("_real")


def get_pivot_headings(df: DataFrame, column: str) -> dict[object, str]:
    """Map each distinct value, including null, to a column heading for ``pivot`` or ``crosstab``.

    Raises ``ValueError`` rather than truncating if there are over ``spark.sql.pivotMaxValues``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    heading = F.coalesce(F.col(column).cast("string"), F.lit("null"))
    rows = df.select(column, heading).distinct().orderBy(column).take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"{column} has more than {max_values} values to give a column each"
        )
    return dict(rows)


def pivot(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    headings: Mapping[object, str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Pivot ``column`` to one row per group, with ``<heading>_<aggregate>`` columns per value.

    Listing the values in ``headings`` fixes the schema and avoids a job to discover them. Rows with
    any other value contribute to no column, but their group still appears in the result.
    """
    if not headings:
        return df.select(*by).distinct()
    index_exprs = [
        F.when(F.col(column).eqNullSafe(value), i) for i, value in enumerate(headings)
    ]
    cell = F.struct(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    grouped = df.withColumn("_place", F.coalesce(*index_exprs)).groupBy(*by, "_place")
    cells_df = grouped.agg(cell.alias("_cell"))
    return cells_df.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("_place") == i, F.col("_cell")[name])).alias(
                f"{heading}_{name}"
            )
            for name in aggregates
            for i, heading in enumerate(headings.values())
        )
    )


def crosstab(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    headings: Mapping[object, str],
    weight_col: str | None = None,
) -> DataFrame:
    """Count the rows of each group by the listed values of ``column``, which may include null."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return df.groupBy(*by).agg(
        *(
            F.sum(F.when(F.col(column).eqNullSafe(value), weight).otherwise(0)).alias(
                heading
            )
            for value, heading in headings.items()
        )
    )


def unpivot_as_strings(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Cast ``columns`` to strings and unpivot them, so they can be processed in a single pass."""
    strings_df = df.select(
        *id_columns, *(F.col(column).cast("string") for column in columns)
    )
    return strings_df.unpivot(list(id_columns), list(columns), name_col, value_col)


def with_share(df: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: each row's ``count_col`` divided by its group total."""
    totals_df = df.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    share = F.try_divide(count_col, "_total")
    return (
        join_group_summary(df, totals_df, by).withColumn("share", share).drop("_total")
    )


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value counts, including null, and each value's share of all rows."""
    long_df = unpivot_as_strings(df, columns, [], "column_name", "category")
    counts_df = long_df.groupBy("column_name", "category").agg(
        F.count("*").alias("row_count")
    )
    return counts_df.withColumn(
        "share", F.col("row_count") / df.agg(F.count("*")).scalar()
    )


def count_condition_outcomes(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count the rows where each named condition is true, false or null, in a single pass."""
    outcomes = [
        F.struct(
            F.lit(label).alias(label_col),
            F.count_if(condition).alias("true_count"),
            F.count_if(~condition).alias("false_count"),
            F.count_if(condition.isNull()).alias("unknown_count"),
        )
        for label, condition in conditions.items()
    ]
    return df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))


def complete_grid(counts_df: DataFrame, axes: Mapping[str, Sequence]) -> DataFrame:
    """Return one row per combination of the ``axes`` values, filling missing counts with zero."""
    grid_df = counts_df.sparkSession.range(0, 1, numPartitions=1).select()
    for name, values in axes.items():
        grid_df = grid_df.withColumn(
            name, F.explode(F.lit(list(dict.fromkeys(values))))
        )
        counts_df = counts_df.filter(F.col(name).isin(list(values)))
    measures = [name for name in counts_df.columns if name not in axes]
    # Safe to broadcast: the filtered counts have no more rows than the caller-specified grid.
    return grid_df.join(F.broadcast(counts_df), list(axes), "left").fillna(0, measures)
