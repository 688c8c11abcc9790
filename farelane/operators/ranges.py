"""Partition rows by sort key into numbered ranges of roughly equal size.

This allows a window over a very large group to run in parallel. ``repartitionByRange`` is
unsuitable because it resamples its bounds on every execution, so two reads of its result are only
consistent after a full checkpoint. Here the bounds are computed once, from a bounded sample. A
row's range then depends only on its values, so it is deterministic across plan branches and
retries. The sample only affects how the work is distributed, never the result.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.literal import array_literal, from_rows

RANGE = "_range"
IS_COPY = "_is_copy"

RANGE_ROWS_SETTING = "spark.farelane.window.rangeRows"
DEFAULT_RANGE_ROWS = 4_000_000
MAX_RANGES = 32_768
MAX_SAMPLED_KEYS = 1_000_000

_MIN_ROWS_PER_TASK = 20_000
_SAMPLED_KEYS_PER_RANGE = 100


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort as the smallest value, as they do in Spark."""

    name: str
    descending: bool = False

    def sort_order(self) -> Column:
        """Return the sort expression for ``orderBy``."""
        return F.desc(self.name) if self.descending else F.asc(self.name)


Order = Sequence[str | SortKey]


def descending(name: str) -> SortKey:
    """Return a descending sort key with nulls last."""
    return SortKey(name, descending=True)


def sort_keys(order: Order) -> tuple[SortKey, ...]:
    """Normalize ``order`` to sort keys, treating plain column names as ascending."""
    return tuple(SortKey(key) if isinstance(key, str) else key for key in order)


def sort_orders(order: Order) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [key.sort_order() for key in sort_keys(order)]


def _target_range_count(spark: SparkSession, row_count: int) -> int:
    rows_per_range = int(spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return min(max(math.ceil(row_count / rows_per_range), parallelism, 1), MAX_RANGES)


def _sample_sorted_keys(
    keys_df: DataFrame, order: Order, row_count: int, sample_size: int
) -> list[tuple]:
    """Collect about ``sample_size`` distinct sorted keys, as strings for a lossless round trip."""
    sample = keys_df.sample(min(sample_size / row_count, 1.0), seed=1)
    sorted_sample = sample.orderBy(sort_orders(order)).limit(2 * sample_size)
    string_keys = sorted_sample.select(
        [F.col(name).cast("string") for name in keys_df.columns]
    )
    return [tuple(key) for key, _ in itertools.groupby(string_keys.collect())]


@dataclass(frozen=True)
class Ranges:
    """A range partitioning of a table by a sort order. Rows with equal sort keys share a range.

    ``bounds[i]`` is the first key of range ``i + 1``. The rows from ``margin_starts[i]`` up to that
    bound, and from it up to ``margin_ends[i]``, form the overlap that the adjacent range may need.
    With no bounds, all rows are in range 0 and windows behave like regular Spark windows.
    """

    order: tuple[SortKey, ...]
    types: tuple[str, ...]
    rows: int
    bounds: Sequence[tuple] = ()
    margin_starts: Sequence[tuple] = ()
    margin_ends: Sequence[tuple] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Order,
        before: int = 0,
        after: int = 0,
    ) -> Ranges:
        """Compute bounds that split the ``by`` groups, unless every group fits in a single task.

        The margins cover window frames of ``before`` preceding and ``after`` following rows:
        sampled keys come from actual rows, so a margin of n sampled keys contains at least n rows.
        """
        order = sort_keys([*by, *order])
        keys_df = df.select([key.name for key in order])
        types = tuple(dtype for _, dtype in keys_df.dtypes)
        row_count = keys_df.count()
        range_count = _target_range_count(df.sparkSession, row_count)
        sample_size = min(range_count * _SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS)
        sample = (
            _sample_sorted_keys(keys_df, order, row_count, sample_size)
            if range_count > 1
            else []
        )

        stride = max(math.ceil(len(sample) / range_count), before, after, 1)
        max_group_size = max(
            Counter(key[: len(by)] for key in sample).values(), default=0
        )
        bound_indices = (
            range(stride, len(sample) - after, stride)
            if max_group_size > stride / 2
            else ()
        )
        return cls(
            order,
            types,
            row_count,
            bounds=[sample[i] for i in bound_indices],
            margin_starts=[sample[i - before] for i in bound_indices] if before else (),
            margin_ends=[sample[i + after] for i in bound_indices] if after else (),
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``RANGE`` ID column by binary search over the bounds, one bit per step."""
        df = df.withColumn(RANGE, F.lit(0))
        leading_bits = F.col(RANGE)
        for bit in reversed(range(len(self.bounds).bit_length())):
            midpoints = self.bounds[2**bit - 1 :: 2 ** (bit + 1)]
            in_upper_half = self._has_reached(midpoints, leading_bits)
            df = df.withColumn(RANGE, leading_bits * 2 + in_upper_half.cast("int"))
        return df

    def spread(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition by range, replicating margins to adjacent ranges as ``IS_COPY`` rows."""
        range_id = F.col(RANGE)
        first_range = last_range = range_id
        if self.margin_starts:
            last_range = range_id + self._has_reached(
                self.margin_starts, range_id
            ).cast("int")
        if self.margin_ends:
            first_range = range_id - (
                (range_id > 0) & ~self._has_reached(self.margin_ends, range_id - 1)
            ).cast("int")
        has_margins = self.margin_starts or self.margin_ends
        target_range = (
            F.explode(F.sequence(first_range, last_range)) if has_margins else range_id
        )
        routed_df = labelled_df.withColumn("_to", target_range)
        routed_df = routed_df.withColumns(
            {IS_COPY: F.col("_to") != range_id, RANGE: F.col("_to")}
        ).drop("_to")
        return (
            routed_df.repartitionById(len(self.bounds) + 1, RANGE)
            if self.bounds
            else routed_df
        )

    def divided_groups(self, df: DataFrame, prefix_length: int) -> DataFrame:
        """Filter to the groups that contain a range bound, at most one group per bound.

        Groups are keyed by the first ``prefix_length`` sort columns.
        """
        if prefix_length == 0:
            return df
        bound_cols = [f"_bound_{i}" for i in range(prefix_length)]
        schema = ", ".join(f"{name} string" for name in bound_cols)
        group_keys = from_rows(
            df.sparkSession, {bound[:prefix_length] for bound in self.bounds}, schema
        )
        join_conditions = [
            F.col(key.name).eqNullSafe(F.col(name).cast(dtype))
            for name, key, dtype in zip(bound_cols, self.order, self.types)
        ]
        return df.join(F.broadcast(group_keys), join_conditions, "left_semi")

    def _has_reached(self, bounds: Sequence[tuple], index: Column) -> Column:
        """Check whether the row sorts at or after ``bounds[index]``; false if no such bound exists."""
        left_fields, right_fields = [], []
        for key, dtype, string_values in zip(self.order, self.types, zip(*bounds)):
            values = array_literal(string_values, "string").cast(f"array<{dtype}>")
            bound_value = F.get(values, index).alias(key.name)
            row_value = F.col(key.name)
            # Structs compare field by field in ascending order, so swap sides for descending keys.
            left_fields.append(row_value if key.descending else bound_value)
            right_fields.append(bound_value if key.descending else row_value)
        return (index < len(bounds)) & (
            F.struct(*left_fields) <= F.struct(*right_fields)
        )
