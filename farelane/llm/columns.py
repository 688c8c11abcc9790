"""Column expressions and a join helper shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def digest(content: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to avoid collisions among a trillion values."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key from the id and the text.

    The text distinguishes rows that share an id, and the id prevents skew from duplicate texts.
    """
    id_string = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return digest(F.concat(F.md5(id_string), text_or_empty(text_column)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: ColumnDeriver
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_column = temp_column_name()
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(derive_columns(F.col(temp_column))))
        .drop(temp_column)
    )


def extract_fields(*names: str) -> ColumnDeriver:
    """Return a ``ColumnDeriver`` that extracts the named fields from a struct."""
    return lambda struct: {name: struct[name] for name in names}


def join_derived_columns(
    df: DataFrame, key: Column, lookup_df: DataFrame, derive_columns: ColumnDeriver
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column and add columns derived from the match.

    ``derive_columns`` receives the matching row as a struct, or null if there is no match.
    ``lookup_df`` should be materialized: Spark then broadcasts it only if its files are small, and
    otherwise splits the skewed keys of ``df``, which it doesn't do when joining directly to an
    aggregate.
    """
    key_column = temp_column_name()
    match_column = temp_column_name()
    values = F.struct(*(column for column in lookup_df.columns if column != "key"))
    packed = lookup_df.select(
        F.col("key").alias(key_column), values.alias(match_column)
    )
    joined = df.withColumn(key_column, key).join(packed, key_column, "left")
    return joined.withColumns(dict(derive_columns(F.col(match_column)))).drop(
        key_column, match_column
    )
