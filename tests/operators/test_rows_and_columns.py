"""Tests for column selection, type casting and missing-value operators."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import NumericType

from farelane.operators import columns
from farelane.operators.missing import MissingPolicy
from farelane.sources.literal import from_rows
from tests.support.compare import assert_rows_equal


@pytest.fixture
def mixed(spark):
    row = ("", Decimal("1.50"), datetime.date(2017, 1, 2), 4)
    return from_rows(spark, [row], "name string, price decimal(4,2), day date, n int")


def test_selects_columns_by_position_or_type(mixed):
    assert columns.select_by_position(mixed, [2, 0, -1]).columns == ["day", "name", "n"]
    assert columns.column_names_of_type(mixed, NumericType) == ["price", "n"]


def test_cast_for_pandas_converts_only_decimals_and_dates(mixed):
    converted_df = columns.cast_for_pandas(mixed)
    schema_df = columns.schema_to_dataframe(converted_df).select(
        "position", "data_type"
    )
    assert_rows_equal(schema_df, enumerate(["string", "float", "timestamp", "int"], 1))
    assert_rows_equal(converted_df, [("", 1.5, datetime.datetime(2017, 1, 2), 4)])


def test_replacements_do_not_chain_and_can_produce_null(spark):
    df = from_rows(spark, zip([-9, 1, 2, None]), "n int")
    policy = MissingPolicy(fill={"n": 2}, replace={-9: None, 1: 2, 2: 3})
    assert_rows_equal(policy.apply(df, ["n"]), zip([None, 2, 3, 3]))
