"""Build small DataFrames and array literals from driver-side values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so reading it doesn't start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, with missing values as nulls rather than NaN."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def array_literal(values: Sequence[str | float | None], element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element JVM call made by ``lit``."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
