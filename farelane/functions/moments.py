"""Means, standard deviations and correlations, computed directly or from partial aggregates."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,0)"


def total(name: str) -> Column:
    """Sum a count column, keeping its name and returning 0 if it has no values."""
    return F.zeroifnull(F.sum(name)).alias(name)


def spread_summary(name: str) -> list[Column]:
    """Return count, mean and sample standard deviation aggregates for a column."""
    return [
        F.count(name).alias(f"{name}_count"),
        F.avg(name).alias(f"mean_{name}"),
        F.stddev_samp(name).alias(f"stddev_{name}"),
    ]


def mean_gap_days(first_ts: Column, last_ts: Column, count: Column) -> Column:
    """Return the mean gap in calendar days between ``count`` events, or null for a single event.

    Consecutive gaps sum to the span between the first and last date, so no sort is needed.
    """
    return F.try_divide(F.datediff(last_ts, first_ts), count - 1)


def has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values.

    Variance is unreliable for this: merging equal values can leave a small rounding error in it.
    """
    return F.min(name) < F.max(name)


def correlation(x: str, y: str) -> Column:
    """Return Pearson's r for non-null pairs; null on zero variance, where ``corr`` would fail."""
    pearson_r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), pearson_r)


class TwoStageMoments:
    """Two-stage statistics for 32-bit integer columns, ignoring rows where any of them is null.

    ``partial`` returns the pre-aggregation expressions, typically grouped by a join key so that a
    hot key enters the join as one row. The other methods return final aggregates over those
    partial results. The sums are exact, so pre-aggregating loses no precision.
    """

    def __init__(self, *names: str) -> None:
        self.names = names

    def partial(self) -> list[Column]:
        """Return the partial aggregates: row count, sums, and sums of squares and products."""
        all_non_null = F.expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in self.names)
        )
        cols = {
            name: F.when(all_non_null, F.col(name).cast("bigint"))
            for name in self.names
        }
        pairs = itertools.combinations_with_replacement(self.names, 2)
        return [
            F.count_if(all_non_null).alias(self._label()),
            *(F.sum(cols[name]).alias(self._label(name)) for name in self.names),
            *(
                F.sum((cols[x] * cols[y]).cast(EXACT_DECIMAL_TYPE)).alias(
                    self._label(x, y)
                )
                for x, y in pairs
            ),
        ]

    def count(self) -> Column:
        """Return the row count."""
        return F.zeroifnull(self._total())

    def mean(self, name: str) -> Column:
        """Return a column's mean."""
        return F.try_divide(self._total(name), self._total())

    def deviation(self, name: str) -> Column:
        """Return a column's sample standard deviation, or null for fewer than two rows."""
        count = self._total().cast("double")
        return F.sqrt(F.try_divide(self._scatter(name, name), count * (count - 1)))

    def standard_error(self, name: str) -> Column:
        """Return the standard error of a column's mean."""
        return F.try_divide(self.deviation(name), F.sqrt(self._total()))

    def spread_summary(self, name: str) -> list[Column]:
        """Return the same three columns as the module-level ``spread_summary``."""
        return [
            self.count().alias(f"{name}_count"),
            self.mean(name).alias(f"mean_{name}"),
            self.deviation(name).alias(f"stddev_{name}"),
        ]

    def correlation(self) -> Column:
        """Return the Pearson correlation of the two columns, or null on zero variance."""
        x, y = self.names
        return F.try_divide(
            self._scatter(x, y), F.sqrt(self._scatter(x, x) * self._scatter(y, y))
        )

    def _label(self, *factors: str) -> str:
        return "_".join(["", *self.names, "sum", *factors])

    def _total(self, *factors: str) -> Column:
        return F.sum(self._label(*factors))

    def _scatter(self, x: str, y: str) -> Column:
        """Return count times the sum of centred products, falling back to double past 38 digits."""

        def compute_as(dtype: str) -> Column:
            n_sum_xy = F.try_multiply(
                self._total().cast(dtype), self._total(x, y).cast(dtype)
            )
            sum_x_sum_y = F.try_multiply(
                self._total(x).cast(dtype), self._total(y).cast(dtype)
            )
            return F.try_subtract(n_sum_xy, sum_x_sum_y).cast("double")

        return F.coalesce(compute_as(EXACT_DECIMAL_TYPE), compute_as("double"))
