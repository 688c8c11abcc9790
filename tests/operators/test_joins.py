"""Tests that salted joins match standard joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from farelane.operators import joins
from farelane.sources.literal import from_rows
from tests.support.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 900


@pytest.fixture
def many(spark):
    """Return skewed rows: a third are duplicates with key 0; a fifth of the rest have null keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 <> 0 THEN id % 200 END AS key"
    return spark.range(NUM_ROWS, numPartitions=10).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS amount"
    )


@pytest.fixture
def unique(spark):
    rows = [(key, f"name {key}") for key in [None, *range(0, 300, 2)]]
    return from_rows(spark, rows, "key bigint, name string")


def test_join_dimensions_matches_left_join(many, unique):
    assert_rows_equal(
        joins.join_dimensions(many, {"key": unique}), many.join(unique, "key", "left")
    )


def test_join_dimensions_keeps_rows_with_unmatched_hot_key(many, unique):
    dimension_df = unique.filter("key <> 0")
    assert_rows_equal(
        joins.join_dimensions(many, {"key": dimension_df}),
        many.join(dimension_df, "key", "left"),
    )


def test_join_details_matches_left_join(many, unique):
    assert_rows_equal(
        joins.join_details(unique, many, "key"), unique.join(many, "key", "left")
    )


def test_hot_keys_beyond_the_limit_are_still_joined(many, unique, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    many = many.withColumn("key", F.col("key") % 4)
    assert_rows_equal(
        joins.join_dimensions(many, {"key": unique}), many.join(unique, "key", "left")
    )
    assert_rows_equal(
        joins.join_details(unique, many, "key"), unique.join(many, "key", "left")
    )


def test_salting_distributes_exact_duplicates(many):
    hot_keys = joins.find_hot_keys(many, ["key"])["key"]
    salted_df = hot_keys.scatter(many).drop("amount")
    assert set(hot_keys.values) == {0, None}
    assert (
        salted_df.groupBy(salted_df.columns).count().agg(F.max("count")).first()[0]
        == NUM_ROWS / 3 / 10
    )


def test_salting_by_column_splits_hot_key_within_single_partition(spark):
    df = spark.range(NUM_ROWS, numPartitions=1).withColumn("key", F.lit(7))
    hot_keys = joins.find_hot_keys(df, ["key"])["key"]
    salted_df = hot_keys.scatter(df, spread_by=["id"]).drop("id")
    assert (
        salted_df.groupBy(salted_df.columns).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 10
    )


def test_rejects_conflicting_column_names(many):
    with pytest.raises(ValueError, match="amount"):
        joins.join_dimensions(many, {"key": many})


def test_semi_join_and_anti_join_are_complementary(many, unique):
    matched_df = joins.semi_join(unique, many, "key")
    unmatched_df = joins.anti_join(unique, many, "key")
    assert_rows_equal(matched_df, unique.join(many, "key", "left_semi"))
    assert_rows_equal(matched_df.union(unmatched_df), unique)


def test_join_group_summary_is_null_safe(spark):
    df = from_rows(spark, [(None, 1), (None, 2), ("a", 4)], "grp string, n int")
    joined_df = joins.join_group_summary(df, df.groupBy("grp").sum("n"), ["grp"])
    assert_rows_equal(joined_df, [(None, 1, 3), (None, 2, 3), ("a", 4, 4)])


def test_reconcile_reports_which_sources_contain_each_key(spark):
    sources = {
        "ours": from_rows(spark, [(1, None), (2, "b")], "key int, ours string"),
        "theirs": from_rows(spark, [(1, None), (3, "c")], "key int, theirs string"),
    }
    expected = [
        (1, None, None, "both"),
        (2, "b", None, "ours_only"),
        (3, None, "c", "theirs_only"),
    ]
    assert_rows_equal(joins.reconcile(sources, "key"), expected)
