"""Select, rename and cast columns by type or position, and union DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from farelane.sources.literal import from_rows


def column_names_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns matching a type, or a base type such as ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def select_by_position(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Select the columns at the given zero-based positions."""
    return df.select([df.columns[position] for position in positions])


def prefix_columns(
    df: DataFrame, prefix: str, keep: Callable[[str], bool] = lambda name: False
) -> DataFrame:
    """Prefix the column names not matched by ``keep``, to identify the table's role in a join."""
    return df.toDF(*(name if keep(name) else prefix + name for name in df.columns))


def cast_by_type(
    df: DataFrame, type_mapping: Mapping[type[DataType], str]
) -> DataFrame:
    """Cast every column whose type is in ``type_mapping``, leaving the others unchanged."""
    return df.withColumns(
        {
            name: F.col(name).cast(target_type)
            for source_type, target_type in type_mapping.items()
            for name in column_names_of_type(df, source_type)
        }
    )


def cast_dates_to_timestamps(df: DataFrame) -> DataFrame:
    """Cast dates to midnight timestamps, for tools that have no date type."""
    return cast_by_type(df, {DateType: "timestamp"})


def cast_for_pandas(df: DataFrame) -> DataFrame:
    """Cast decimals and dates, which pandas would otherwise store as slow Python objects."""
    return cast_by_type(df, {DecimalType: "float", DateType: "timestamp"})


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the behaviour of delimited files."""
    string_columns = column_names_of_type(df, StringType)
    return df.withColumns({name: F.nullif(name, F.lit("")) for name in string_columns})


def select_without_pushdown(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select expensive expressions while blocking predicate pushdown from later filters.

    Spark pushes a filter through a projection by copying the expressions into it. It doesn't push
    one through a generator, so here every expression is evaluated once per row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending each row's source as ``label_col``."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return functools.reduce(DataFrame.unionByName, labelled_dfs)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore, so that empty input still yields a group."""
    single_row_df = df.sparkSession.range(0, 1, numPartitions=1).select()
    return df.unionByName(single_row_df, allowMissingColumns=True)


def schema_to_dataframe(df: DataFrame) -> DataFrame:
    """Return the schema as one row per column, with one-based positions."""
    rows = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, 1)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return from_rows(df.sparkSession, rows, schema)
