"""Set operations and fuzzy matching on first names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.ranking import top_ranked
from farelane.operators.sets import compare_sets
from farelane.sources.tables import raw_table


def first_name_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the union, intersection and difference of driver and rider first names.

    Matching is exact and null-safe. ``occurrences`` exceeds 1 only in the union that keeps
    duplicates (UNION ALL).
    """
    drivers = raw_table(spark, data_dir, "drivers").select("first_name")
    riders = raw_table(spark, data_dir, "riders").select("first_name")
    return compare_sets(drivers, riders, difference="drivers_only")


def similar_first_names(
    spark: SparkSession, data_dir: str, target: str = "Brian", size: int = 20
) -> DataFrame:
    """Return the rider first names closest to ``target`` by Levenshtein distance.

    Useful for finding spelling variants and typos. Names are deduplicated first, and ties are
    broken lexicographically.
    """
    riders = raw_table(spark, data_dir, "riders")
    names = riders.select("first_name").filter("first_name IS NOT NULL").distinct()
    distances = names.withColumn(
        "edit_distance", F.levenshtein("first_name", F.lit(target))
    )
    return top_ranked(distances, ["edit_distance", "first_name"], size)
