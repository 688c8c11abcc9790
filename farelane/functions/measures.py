"""Unit conversions, ratios, ages and great-circle distances."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIMETRES_PER_MILE = 1_609_344
EARTH_RADIUS_METRES = 6_372_800.0
HIGH_RATING_ABOVE = 4.5


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the truncated integer quotient using SQL ``div``, which is exact at any magnitude."""
    return F.call_function("div", numerator, F.lit(denominator))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers, rounding half away from zero. Division by zero returns null.

    Rounding uses integer arithmetic because ties such as 1.005 have no exact binary representation.
    """
    scale = 10**decimals
    numerator = numerator.cast("bigint")
    denominator = denominator.cast("bigint")
    abs_denom = F.abs(denominator)
    scaled = integer_divide(
        F.abs(numerator) * (2 * scale) + abs_denom, F.nullifzero(abs_denom * 2)
    )
    return (
        F.when((numerator < 0) != (denominator < 0), -scaled).otherwise(scaled) / scale
    )


def metres_to_miles(metres: Column) -> Column:
    """Convert integer metres to miles, rounded to two decimal places."""
    return rounded_ratio(metres.cast("bigint") * 1000, F.lit(MILLIMETRES_PER_MILE), 2)


def seconds_to_minutes(seconds: Column) -> Column:
    """Convert integer seconds to minutes, rounded to one decimal place."""
    return rounded_ratio(seconds, F.lit(60), 1)


def is_high_rating(rating: Column) -> Column:
    """Return whether a rating counts as five stars."""
    return rating > HIGH_RATING_ABOVE


def age(birth_date: Column, as_of: datetime.date) -> Column:
    """Return the age in full years on ``as_of``. The explicit date keeps reruns reproducible."""
    birthday = F.month(birth_date) * 100 + F.dayofmonth(birth_date)
    is_before_birthday = birthday > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def great_circle_metres(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    squared_half_chord = F.abs(
        haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1)
    )
    # For antipodal points, rounding error can push the value just above 1, where asin returns NaN.
    half_angle = F.nanvl(F.asin(F.sqrt(squared_half_chord)), F.pi() / 2)
    return half_angle * (2 * EARTH_RADIUS_METRES)
