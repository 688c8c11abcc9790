"""Set operations between two tables with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.columns import union_with_label


def compare_sets(
    left: DataFrame, right: DataFrame, difference: str = "left_only"
) -> DataFrame:
    """Compute UNION ALL, UNION, INTERSECT and EXCEPT in a single shuffle.

    Returns the distinct result rows of each ``operation``, with their counts in ``occurrences``.
    Comparisons are null-safe, as in SQL set operations.
    """
    combined = union_with_label({True: left, False: right}, "_is_left")
    counts = combined.groupBy(left.columns).agg(
        F.count_if("_is_left").alias("_left"),
        F.count_if(~F.col("_is_left")).alias("_right"),
    )
    in_left = F.col("_left") > 0
    in_right = F.col("_right") > 0
    occurrences = {
        "union_all": F.col("_left") + F.col("_right"),
        "union_distinct": in_left | in_right,
        "intersect": in_left & in_right,
        difference: in_left & ~in_right,
    }
    values = [value.cast("bigint").alias(name) for name, value in occurrences.items()]
    results = counts.unpivot(left.columns, values, "operation", "occurrences")
    return results.filter("occurrences > 0").select(
        "operation", *left.columns, "occurrences"
    )
