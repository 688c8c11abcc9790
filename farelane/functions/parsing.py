"""Parse raw fields. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_GROUP_LENGTH = 12
TRACE_OF_RAIN = "T"

_MINUTE_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d\z"
_DECIMAL_PATTERN = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)\s*+\z"


def minute_time(text: Column, kind: str = "timestamp") -> Column:
    """Parse a timestamp that strictly matches ``yyyy-MM-dd HH:mm``.

    With ``kind="timestamp_ntz"``, the hour is preserved even in a DST gap of the session time zone.
    """
    return F.when(
        text.rlike(_MINUTE_TIMESTAMP_PATTERN) & (text >= "0001"), text.try_cast(kind)
    )


def flag(number: Column) -> Column:
    """Return whether a number is non-zero. Unlike a cast, this allows predicate pushdown."""
    return number != 0


def parse_int(text: Column) -> Column:
    """Parse an optionally signed base-10 string as a 32-bit integer."""
    return text.try_cast("int")


def parse_numeric_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 ASCII digits as a bigint."""
    return F.when(text.rlike(r"^\d{1,18}\z"), text.try_cast("bigint"))


def precipitation(text: Column) -> Column:
    """Parse precipitation in inches to two decimal places, treating trace amounts as zero."""
    inches = F.when(text == TRACE_OF_RAIN, "0").when(text.rlike(_DECIMAL_PATTERN), text)
    return inches.try_cast("decimal(4,2)")


def block_prefix(block_code: Column) -> Column:
    """Return the block group prefix of a census block code."""
    return F.substring(block_code, 1, BLOCK_GROUP_LENGTH)


def block_group(block_code: Column) -> Column:
    """Like ``block_prefix``, but return an empty string if the prefix is short or non-numeric."""
    return F.regexp_extract(block_code, rf"^\d{{{BLOCK_GROUP_LENGTH}}}", 0)
