"""Approximate distinct counts using mergeable HyperLogLog sketches, so rollups need no rescan."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch with m registers has a relative standard error of 1.04 / sqrt(m).
_ERROR_FACTOR = 1.04
_MIN_PRECISION_BITS = 4


def distinct_sketch(col_name: str, relative_error: float) -> Column:
    """Aggregate a column of any type into an HLL sketch within a relative standard error."""
    bits = max(
        math.ceil(2 * math.log2(_ERROR_FACTOR / relative_error)) + 1,
        _MIN_PRECISION_BITS,
    )
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), bits
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Return an aggregate that merges a column of HLL sketches and estimates the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
