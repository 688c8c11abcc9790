"""Wrap user-supplied Python functions as UDFs that can be passed to jobs as rules.

Built-in expressions are much faster, so use these only for logic that built-ins cannot express.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnFunction = Callable[..., Column]


def row_rule(function: Callable[..., object], returns: str) -> ColumnFunction:
    """Wrap a scalar function as a UDF that skips the call and returns null if any input is null."""

    def null_safe(*values):
        return None if any(value is None for value in values) else function(*values)

    return F.udf(null_safe, returns, useArrow=True)


def numeric_udf(function: Callable[..., object]) -> ColumnFunction:
    """Wrap a function of NumPy float arrays as a pandas UDF, called per batch on null-free rows."""

    @F.pandas_udf("double")
    def null_safe(pdf: pd.DataFrame) -> pd.Series:
        non_null_pdf = pdf.dropna()
        values = function(*non_null_pdf.to_numpy().T) if len(non_null_pdf) else []
        return pd.Series(values, non_null_pdf.index, dtype="float64").reindex(pdf.index)

    def apply_udf(*columns: Column) -> Column:
        fields = [
            column.cast("double").alias(f"_{i}") for i, column in enumerate(columns)
        ]
        return null_safe(F.struct(*fields))

    return apply_udf
