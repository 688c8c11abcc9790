"""Derived driver and rider attributes, and missing-value analysis."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.measures import age, rounded_ratio
from farelane.functions.parsing import block_group, block_prefix
from farelane.operators.columns import union_with_label
from farelane.operators.grouping import count_condition_outcomes
from farelane.operators.missing import MissingPolicy, compare_policies
from farelane.sources.tables import raw_table

# Fill values for null sex and ethnicity.
UNKNOWN, MISSING = "OTHER/UNKNOWN", "MISSING"
_FILL_VALUES_BY_COLUMN = {"sex": UNKNOWN, "ethnicity": MISSING}

MISSING_VALUE_POLICIES = {
    "drop_any": MissingPolicy(drop="any"),
    "drop_all": MissingPolicy(drop="all"),
    "fill_one": MissingPolicy(fill={"sex": UNKNOWN, "ethnicity": UNKNOWN}),
    "fill_each": MissingPolicy(fill=_FILL_VALUES_BY_COLUMN),
    "replace_one": MissingPolicy(
        fill=_FILL_VALUES_BY_COLUMN, replace={UNKNOWN: "NA", MISSING: "NA"}
    ),
    "replace_each": MissingPolicy(
        fill=_FILL_VALUES_BY_COLUMN, replace={UNKNOWN: "NA", MISSING: "NO RESPONSE"}
    ),
}


def derive_rider_columns(
    spark: SparkSession, data_dir: str, as_of: str = "2018-07-01"
) -> DataFrame:
    """Derive each rider's age on ``as_of``, normalized gender, student flag and block group.

    Implausible birth dates are not corrected. ``block_group`` is empty when it can't be parsed
    from a malformed home block.
    """
    return raw_table(spark, data_dir, "riders").select(
        F.col("id").alias("rider_id"),
        age(F.col("birth_date"), datetime.date.fromisoformat(as_of)).alias("age"),
        F.upper(F.trim("sex")).alias("gender"),
        (F.col("student") == 1).alias("is_student"),
        block_prefix(F.col("home_block")).alias("block_prefix"),
        block_group(F.col("home_block")).alias("block_group"),
    )


def driver_rating_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's full name and average rating, using the totals in the drivers table.

    The average is rounded to two decimal places and is null for drivers with no rides.
    """
    return raw_table(spark, data_dir, "drivers").select(
        F.col("id").alias("driver_id"),
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "rides",
        "stars",
        rounded_ratio(F.col("stars"), F.col("rides"), 2).alias("average_stars"),
    )


def handle_missing_rider_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six missing-value policies on the riders' sex and ethnicity columns.

    Lets an analyst see what each policy drops or imputes before choosing one. Empty strings are
    not treated as missing.
    """
    riders = raw_table(spark, data_dir, "riders")
    riders = riders.select(F.col("id").alias("rider_id"), "sex", "ethnicity")
    return compare_policies(riders, ["sex", "ethnicity"], MISSING_VALUE_POLICIES)


def segments() -> dict[str, Column]:
    """Return named predicates for filtering or counting raw drivers or riders."""
    is_student = F.col("student") == 1
    is_male = F.col("sex") == "male"
    is_female = F.col("sex") == "female"
    return {
        "student": is_student,
        "female": is_female,
        "not_male": ~is_male,
        "male_and_student": is_male & is_student,
        "male_or_student": is_male | is_student,
        "female_not_white": is_female & (F.col("ethnicity") != "White"),
        "female_not_known_white": is_female & ~F.col("ethnicity").eqNullSafe("White"),
    }


def count_people_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drivers and riders for which each segment predicate is true, false or null.

    Filters silently drop rows where the predicate is null, so avoid filtering on a segment with
    a large ``unknown_count``.
    """
    conditions = segments()
    counts = {
        name: count_condition_outcomes(
            raw_table(spark, data_dir, name), conditions, "segment"
        )
        for name in ("drivers", "riders")
    }
    return union_with_label(counts, "population")
