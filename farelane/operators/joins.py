"""Left outer joins that handle data skew by salting hot keys.

If the right side is within the session's broadcast threshold, Spark joins it without a shuffle.
Otherwise, hot keys are detected by sampling. Their rows are salted to spread them over several
tasks, and the single matching row on the other side is replicated for every salt. Sampling affects
only how the work is partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.sizing import fits_broadcast, get_shuffle_partitions
from farelane.workspace import materialize

HOT_KEY_ROWS_SETTING = "spark.farelane.join.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Any key beyond this limit accounts for less than 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000

_SAMPLES_PER_HOT_KEY = 40
# Salts are hashed to tasks, so several per task are needed for an even load.
_SALTS_PER_TASK = 4
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The values of a join key that are too frequent for one task. May include null."""

    key: str
    values: tuple = ()
    salts: int = 1

    def matched(self) -> Column:
        """Return a predicate that matches rows with a non-null hot key."""
        non_null_values = [value for value in self.values if value is not None]
        return F.col(self.key).isNotNull() & F.col(self.key).isin(non_null_values)

    def including(self, values: Sequence, min_salts: int) -> HotKeys:
        """Return a copy with ``values`` added and at least ``min_salts`` salts."""
        return HotKeys(
            self.key,
            tuple(dict.fromkeys([*self.values, *values])),
            max(self.salts, min_salts),
        )

    def scatter(self, frame: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Salt the skewed side of the join.

        The salt is a hash of the key and ``spread_by`` plus the partition ID, which spreads even
        exact duplicates. Unlike a random salt, it is stable across task retries.
        """
        is_hot = self.matched() | F.col(self.key).isNull()
        row_hash = F.hash(self.key, *spread_by).cast("bigint") + F.spark_partition_id()
        salt = F.pmod(row_hash, self.salts).cast("int")
        return frame.withColumn(_SALT_COLUMN, F.when(is_hot, salt).otherwise(0))

    def repeat(self, frame: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt on the side with unique keys."""
        max_salt = F.when(self.matched(), self.salts - 1).otherwise(0)
        return frame.withColumn(_SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))


def find_hot_keys(frame: DataFrame, keys: Sequence[str]) -> dict[str, HotKeys]:
    """Estimate each key column's hot values from one sample, omitting columns that have none."""
    if not keys:
        return {}
    threshold = int(
        frame.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    min_hits = min(threshold, _SAMPLES_PER_HOT_KEY)
    sample_df = frame.select(*keys).sample(min_hits / threshold, seed=1)
    if len(keys) > 1:
        sample_df = materialize(sample_df)
    hot_keys = {}
    for key in keys:
        counts_df = sample_df.groupBy(key).count().filter(F.col("count") >= min_hits)
        if top_rows := counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS):
            tasks = min(
                math.ceil(top_rows[0]["count"] / min_hits),
                get_shuffle_partitions(frame),
            )
            salts = tasks * _SALTS_PER_TASK
            hot_keys[key] = HotKeys(key, tuple(row[key] for row in top_rows), salts)
    return hot_keys


def _joined_names(left: DataFrame, right: DataFrame, key: str) -> list[str]:
    right_columns = [name for name in right.columns if name != key]
    if duplicates := sorted(set(right_columns) & set(left.columns)):
        raise ValueError(
            f"both sides of the join on {key} have the columns {duplicates}"
        )
    return left.columns + right_columns


def get_shuffle_join_keys(dimensions: Mapping[str, DataFrame]) -> list[str]:
    """Return the join keys of the dimensions that are too large to broadcast."""
    return [
        key
        for key, dimension_df in dimensions.items()
        if not fits_broadcast(dimension_df)
    ]


def join_dimensions(
    facts_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    spread_by: Sequence[str] = (),
    hot_keys: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Left join the fact table to each dimension, salting any hot keys.

    ``dimensions`` maps each join key to a table in which that key is unique. A hot key is spread
    more evenly if ``spread_by`` names columns that vary among its fact rows. Passing known
    ``hot_keys`` skips the scan of ``facts_df`` that would detect them.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(facts_df, get_shuffle_join_keys(dimensions))
    result_df = facts_df
    for key, dimension_df in dimensions.items():
        columns = _joined_names(result_df, dimension_df, key)
        if hot_values := hot_keys.get(key):
            salted_df = hot_values.scatter(result_df, spread_by)
            result_df = salted_df.join(
                hot_values.repeat(dimension_df), [key, _SALT_COLUMN], "left"
            )
        else:
            result_df = result_df.join(dimension_df, key, "left")
        result_df = result_df.select(columns)
    return result_df


def join_details(
    facts_df: DataFrame, details_df: DataFrame, key: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Left join facts to their detail rows (one-to-many), salting hot keys in the details.

    ``key`` must be unique in ``facts_df``. Adaptive query execution (AQE) can't handle this skew:
    it never splits the right side of a left outer join.
    """
    columns = _joined_names(facts_df, details_df, key)
    details_df = details_df.filter(F.col(key).isNotNull())
    hot_values = (
        None
        if fits_broadcast(details_df)
        else find_hot_keys(details_df, [key]).get(key)
    )
    if hot_values is None:
        return facts_df.join(details_df, key, "left").select(columns)
    salted_df = hot_values.scatter(details_df, spread_by).withColumn(
        "_found", F.lit(True)
    )
    joined_df = hot_values.repeat(facts_df).join(salted_df, [key, _SALT_COLUMN], "left")
    # A hot key always has detail rows, so unmatched replicas of its fact row can be dropped.
    return joined_df.filter(F.col("_found").isNotNull() | ~hot_values.matched()).select(
        columns
    )


def join_group_summary(
    frame: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's ``summary`` row, using null-safe equality.

    This replaces an aggregate over a whole window partition, which would put the group in one
    task. AQE broadcasts the summary if it is small enough, or else splits the skewed groups.
    Without ``by``, the summary must be a single row.
    """
    if not by:
        summary_struct = summary.select(F.struct("*")).scalar()
        return frame.withColumn("_summary", summary_struct).select(
            *frame.columns, "_summary.*"
        )
    aliases = {name: f"_summary_{name}" for name in by}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    joined_df = frame.join(summary.withColumnsRenamed(aliases), join_conditions, "left")
    return joined_df.drop(*aliases.values())


def semi_join(frame: DataFrame, by: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``by``. Keys are deduplicated to limit data transfer."""
    return frame.join(by.select(key).distinct(), key, "left_semi").select(frame.columns)


def anti_join(frame: DataFrame, by: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``by``. Null keys in ``by`` are ignored."""
    return frame.join(by.select(key).distinct(), key, "left_anti").select(frame.columns)


def reconcile(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Full outer join two named tables, adding ``presence`` as "both" or "<name>_only"."""
    (left_name, left), (right_name, right) = tables.items()
    columns = _joined_names(left, right, key)
    left = left.withColumn("_left", F.lit(1))
    right = right.withColumn("_right", F.lit(1))
    presence = (
        F.when(F.col("_right").isNull(), f"{left_name}_only")
        .when(F.col("_left").isNull(), f"{right_name}_only")
        .otherwise("both")
    )
    return left.join(right, key, "full").select(*columns, presence.alias("presence"))
