"""Missing-value policies: drop rows, fill nulls and replace placeholder values."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that no column is null. Unlike ``dropna``, it pushes down to the scan."""
    return functools.reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns)
    )


@dataclass(frozen=True)
class MissingPolicy:
    """Null-handling rules for a set of columns, applied in order: drop, fill, replace.

    ``drop`` removes rows with a null in "any" or in "all" of the columns. ``fill`` sets a default
    per column. ``replace`` maps exact values to replacements, or to None, in all of the columns.
    """

    drop: Literal["any", "all"] | None = None
    fill: Mapping[str, object] = field(default_factory=dict)
    replace: Mapping[object, object] = field(default_factory=dict)

    def keeps(self, columns: Sequence[str]) -> Column:
        """Return a predicate that matches the rows this policy retains."""
        if self.drop is None:
            return F.lit(True)
        combine = {"any": operator.and_, "all": operator.or_}[self.drop]
        return functools.reduce(combine, (F.col(name).isNotNull() for name in columns))

    def value(self, name: str) -> Column:
        """Return the column with nulls filled and replacements applied."""
        filled = (
            F.coalesce(name, F.lit(self.fill[name]))
            if name in self.fill
            else F.col(name)
        )
        result = filled
        for old, new in self.replace.items():
            result = F.when(filled == old, F.lit(new)).otherwise(result)
        return result

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Apply this policy to the given columns."""
        filtered_df = df.filter(self.keeps(columns))
        return filtered_df.withColumns({name: self.value(name) for name in columns})


def compare_policies(
    df: DataFrame, columns: Sequence[str], policies: Mapping[str, MissingPolicy]
) -> DataFrame:
    """Apply each named policy in a single scan, labelling the output rows with their ``policy``."""
    other_columns = [name for name in df.columns if name not in columns]
    policy_structs = [
        F.struct(
            F.lit(label).alias("policy"),
            policy.keeps(columns).alias("_kept"),
            *(policy.value(name).alias(name) for name in columns),
        )
        for label, policy in policies.items()
    ]
    exploded_df = df.select(*other_columns, F.inline(F.array(*policy_structs)))
    return exploded_df.filter("_kept").select("policy", *df.columns)
