"""Running totals and moving windows over groups of any size, up to the whole table.

Spark evaluates each window partition in a single task. These operators split large partitions into
ranges, shuffle the rows once, and correct for range boundaries using summary tables with a few rows
per range. Those tables are bounded by ``MAX_RANGES``, so they are safe to broadcast. The results
match Spark's native window functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelane.operators.joins import join_group_summary
from farelane.operators.ranges import (
    IS_COPY,
    RANGE,
    Order,
    Ranges,
    sort_keys,
    sort_orders,
)

NamedColumns = Mapping[str, Column]


def running_totals(
    df: DataFrame,
    sums: NamedColumns,
    *,
    order: Order,
    by: Sequence[str] = (),
    overall: NamedColumns | None = None,
    divide_ties_by: Sequence[str] = (),
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``SUM(expr) OVER (PARTITION BY by ORDER BY order)`` for each named expression in ``sums``.

    ``overall`` defines aggregates over the whole group. Rows that tie on ``order`` get the same
    totals; if many rows can tie, pass extra columns in ``divide_ties_by`` to split them across
    tasks. ``bounds_from`` is a table with a similar key distribution that is cheaper to sample.
    """
    ranges = Ranges.of(
        df if bounds_from is None else bounds_from, by, [*order, *divide_ties_by]
    )
    window = Window.partitionBy(RANGE, *by).orderBy(*sort_orders(order))
    result = ranges.spread(ranges.label(df))
    result = result.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sums.items()}
    )
    result = _with_group_aggregates(result, df, ranges, by, overall)

    def add_range_offsets(
        result: DataFrame, group_cols: Sequence[str], following: bool
    ) -> DataFrame:
        grouped = ranges.label(ranges.divided_groups(df, len(group_cols))).groupBy(
            RANGE, *group_cols
        )
        offset_window = other_ranges_window(group_cols, following)
        offsets = grouped.agg(
            *(
                F.sum(F.sum(expr)).over(offset_window).alias(f"_{name}")
                for name, expr in sums.items()
            )
        )
        joined = join_group_summary(result, F.broadcast(offsets), [RANGE, *group_cols])
        totals = {name: _null_safe_add(F.col(name), F.col(f"_{name}")) for name in sums}
        return joined.withColumns(totals).select(result.columns)

    if ranges.bounds:
        result = add_range_offsets(result, by, following=False)
    if ranges.bounds and divide_ties_by:
        tie_cols = [*by, *(key.name for key in sort_keys(order))]
        result = add_range_offsets(result, tie_cols, following=True)
    return result.drop(RANGE, IS_COPY)


def moving_windows(
    df: DataFrame,
    window_fn: Callable[[WindowSpec], NamedColumns],
    *,
    order: Order,
    by: Sequence[str] = (),
    before: int = 0,
    after: int = 0,
    overall: NamedColumns | None = None,
) -> DataFrame:
    """Add window columns over at most ``before`` preceding and ``after`` following rows per group.

    ``window_fn`` takes the ordered window and returns named columns (lags, leads, moving averages).
    ``order`` must be unique within a group. ``overall`` defines aggregates over the whole group.
    """
    ranges = Ranges.of(df, by, order, before, after)
    window = Window.partitionBy(RANGE, *by).orderBy(*sort_orders(order))
    result = ranges.spread(ranges.label(df)).withColumns(dict(window_fn(window)))
    result = _with_group_aggregates(
        result.filter(~F.col(IS_COPY)), df, ranges, by, overall
    )
    return result.drop(RANGE, IS_COPY)


def fold_in_order(
    df: DataFrame,
    merge_fn: Callable[[Column], NamedColumns],
    *,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Reduce each group to one row in ascending ``order``, which must have no ties.

    ``merge_fn`` takes an array of consecutive rows and returns the merged row's named columns. When
    a large group spans several ranges, it is applied again to its own partial results.
    """
    value_cols = [name for name in df.columns if name not in (*by, *order)]

    def fold_groups(
        input_df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        sorted_rows = F.sort_array(F.collect_list(F.struct(*sort_cols, *value_cols)))
        collected = input_df.groupBy(*group_cols).agg(sorted_rows.alias("_rows"))
        return collected.withColumns(dict(merge_fn(F.col("_rows")))).drop("_rows")

    ranges = Ranges.of(df, by, order)
    if not ranges.bounds:
        # Repartition first, since a map-side collect_list would not reduce the shuffle size.
        return fold_groups(df.repartition(*by), by, order)
    partial_results = fold_groups(ranges.spread(ranges.label(df)), [RANGE, *by], order)
    return fold_groups(partial_results, by, [RANGE])


def other_ranges_window(
    group_cols: Sequence[str], following: bool = False
) -> WindowSpec:
    """Return a window over preceding or following ranges, given one row per range and group."""
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc(RANGE) if following else F.asc(RANGE)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _with_group_aggregates(
    partitioned_df: DataFrame,
    source_df: DataFrame,
    ranges: Ranges,
    by: Sequence[str],
    overall: NamedColumns | None,
) -> DataFrame:
    """Add group aggregates, using a window for single-range groups and ``source_df`` otherwise."""
    if not overall:
        return partitioned_df
    window = Window.partitionBy(RANGE, *by)
    result = partitioned_df.withColumns(
        {name: expr.over(window) for name, expr in overall.items()}
    )
    if not ranges.bounds:
        return result
    aggregates = F.struct(*(expr.alias(name) for name, expr in overall.items()))
    summary_df = (
        ranges.divided_groups(source_df, len(by))
        .groupBy(*by)
        .agg(aggregates.alias("_whole"))
    )
    group_aggs = F.col("_whole")
    final_aggs = {
        name: F.when(group_aggs.isNull(), F.col(name)).otherwise(group_aggs[name])
        for name in overall
    }
    joined = join_group_summary(
        result, F.broadcast(summary_df) if by else summary_df, by
    )
    return joined.withColumns(final_aggs).drop("_whole")
