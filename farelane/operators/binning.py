"""Equal-width binning of integer columns, for histograms and density grids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.measures import integer_divide


@dataclass(frozen=True)
class Bins:
    """``count`` bins of equal width from ``low`` to ``high``; the last one includes ``high``."""

    low: int
    high: int
    count: int

    @classmethod
    def spanning(
        cls, df: DataFrame, columns: Sequence[str], num_bins: int
    ) -> list[Bins]:
        """Build bins from the minimum to the maximum of each column, in a single pass."""
        if num_bins < 1:
            raise ValueError("there must be at least one bin")
        bounds = df.agg(
            *(F.array(F.min(name), F.max(name)) for name in columns)
        ).first()
        return [cls(low or 0, high or 0, num_bins) for low, high in bounds]

    def index(self, value: Column) -> Column:
        """Return the zero-based bin index. Integer division avoids rounding errors at bin edges."""
        scaled = (value.cast("bigint") - self.low) * self.count
        index = integer_divide(scaled, max(self.high - self.low, 1))
        return F.when(index >= self.count, self.count - 1).otherwise(index).cast("int")

    def start(self, index: Column) -> Column:
        """Return the lower edge of a bin."""
        return index.cast("bigint") * (self.high - self.low) / self.count + self.low
