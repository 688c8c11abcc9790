"""Tests that range-partitioned windows match native Spark windows and keep partitions balanced."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farelane.operators.ranges import RANGE, RANGE_ROWS_SETTING, Ranges, descending
from farelane.operators.windows import fold_in_order, moving_windows, running_totals
from farelane.sources.literal import from_rows
from tests.support.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 600


@pytest.fixture(scope="module")
def table(spark):
    """Return rows where a third share a group, a third a level, and only id has no nulls."""
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choices(["hot", None, "", f"é{rng.randrange(30)}"], [33, 15, 2, 50])[0],
            rng.choices([0.1, None, rng.randrange(-40, 40) / 3], [33, 12, 55])[0],
            rng.choice([None, None, rng.randrange(-5, 50)]),
        )
        for row_id in range(NUM_ROWS)
    ]
    return from_rows(spark, rows, "id int, grp string, level double, amount int")


@pytest.mark.parametrize("by", [[], ["grp"]])
@pytest.mark.parametrize("divide_ties_by", [[], ["id"]])
def test_running_totals_match_native_window(table, by, divide_ties_by):
    window = Window.partitionBy(*by)
    expected_df = table.select(
        "*",
        F.sum("amount").over(window.orderBy(F.desc("level"))),
        F.avg("amount").over(window),
    )
    actual_df = running_totals(
        table,
        {"so_far": F.col("amount")},
        by=by,
        order=[descending("level")],
        overall={"mean": F.avg("amount")},
        divide_ties_by=divide_ties_by,
    )
    assert_rows_equal(actual_df, expected_df)


@pytest.mark.parametrize(
    ("by", "before", "after"), [(["grp"], 4, 1), (["grp"], 0, 3), ([], 70, 45)]
)
def test_moving_windows_match_native_window(table, by, before, after):
    def build_window_columns(window):
        return {
            "earlier": F.lag("id", before).over(window),
            "later": F.lead("id", after).over(window),
            "mean": F.avg("amount").over(window.rowsBetween(-before, after)),
        }

    order_cols = ["level", "id"]
    expected_df = table.withColumns(
        build_window_columns(Window.partitionBy(*by).orderBy(order_cols))
    )
    actual_df = moving_windows(
        table, build_window_columns, by=by, order=order_cols, before=before, after=after
    )
    assert_rows_equal(actual_df, expected_df)


def test_fold_preserves_order_across_ranges(table):
    arrays_df = table.select("grp", "level", "id", F.array("id").alias("ids"))
    folded_df = fold_in_order(
        arrays_df,
        lambda rows: {"ids": F.flatten(rows["ids"])},
        by=["grp"],
        order=["level", "id"],
    )
    sorted_ids = F.sort_array(F.collect_list(F.struct("level", "id")))["id"]
    assert_rows_equal(folded_df, table.groupBy("grp").agg(sorted_ids))


def test_splits_skewed_group_into_balanced_ranges(table):
    ranges = Ranges.of(table, ["grp"], ["level", "id"])
    partitioned_df = ranges.spread(ranges.label(table)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_stats = (
        partitioned_df.groupBy("task")
        .agg(F.count("*"), F.count_distinct(RANGE))
        .collect()
    )
    assert len(partition_stats) == NUM_ROWS // 30
    assert all(
        num_rows <= 60 and num_ranges == 1
        for _, num_rows, num_ranges in partition_stats
    )


def test_small_groups_skip_range_partitioning(table):
    assert not Ranges.of(table, ["id"], ["level"]).bounds


def test_range_overlap_is_sufficient_with_sparsely_sampled_bounds(spark):
    spark.conf.set(RANGE_ROWS_SETTING, "4000")
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id % 50) AS grp")

    def build_window_columns(window):
        return {"sum": F.sum("id").over(window.rowsBetween(-9, 2))}

    actual_df = moving_windows(
        df, build_window_columns, by=["grp"], order=["id"], before=9, after=2
    )
    assert_rows_equal(
        actual_df,
        df.withColumns(build_window_columns(Window.partitionBy("grp").orderBy("id"))),
    )
