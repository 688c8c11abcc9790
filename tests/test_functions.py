"""Test column expressions on known values, and against plain Python on generated inputs."""

import datetime
import decimal
import json
import math
import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelane.functions import measures, parsing
from farelane.functions.custom import numeric_udf, row_rule
from farelane.functions.moments import TwoStageMoments
from farelane.plans.music.posts import flat_posts
from farelane.sources.literal import from_rows
from tests.support.awkward import INVALID_TIMESTAMPS
from tests.support.compare import assert_rows_equal, collect_rows

INTEGERS = st.integers(-(2**31), 2**31 - 1)
LOG_FRAGMENTS = [
    "artist=",
    "&playcount=",
    " HTTP",
    "USER=",
    '"',
    "1",
    "0",
    "7",
    "-",
    "é",
]

# Each example triggers a Spark job, so use a few examples with many rows each.
few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)


def apply_column_function(spark, function, rows, schema):
    """Apply a column function to each row of arguments and return the results in input order."""
    df = from_rows(spark, rows, schema)
    return [
        value for (value,) in collect_rows(df.select(function(*map(F.col, df.columns))))
    ]


def test_minute_time_parses_only_valid_timestamps(spark):
    timestamps = apply_column_function(
        spark,
        parsing.minute_time,
        zip(["2016-02-29 23:59", *INVALID_TIMESTAMPS]),
        "t string",
    )
    assert timestamps == [datetime.datetime(2016, 2, 29, 23, 59)] + [None] * len(
        INVALID_TIMESTAMPS
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(INTEGERS, INTEGERS | st.sampled_from([0, 8, -200])), min_size=100
    )
)
def test_rounded_ratio_matches_decimal_half_up_rounding(spark, pairs):
    def expected_ratio(dividend, divisor):
        ratio = decimal.Decimal(dividend) / divisor
        return float(ratio.quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))

    actual = apply_column_function(
        spark, lambda a, b: measures.rounded_ratio(a, b, 2), pairs, "a int, b int"
    )
    assert actual == [
        expected_ratio(dividend, divisor) if divisor else None
        for dividend, divisor in pairs
    ]


def test_leap_day_age_increments_on_march_first_in_non_leap_years(spark):
    def compute_ages(birth_date):
        dates = [
            datetime.date(2019, 2, 28),
            datetime.date(2019, 3, 1),
            datetime.date(2020, 2, 29),
        ]
        return F.array([measures.age(birth_date, as_of_date) for as_of_date in dates])

    assert apply_column_function(
        spark, compute_ages, [(datetime.date(2000, 2, 29),)], "born date"
    ) == [(18, 19, 20)]


def test_great_circle_metres_matches_known_distances(spark):
    trips = [
        (1, 2, 1, 2),
        (0, 0, 90, 77),
        (0, 179, 0, -179),
        (30, 5, -30, -175),
        (1, 2, 3, None),
    ]
    schema = "a double, b double, c double, d double"
    distances = [
        math.radians(angle) * measures.EARTH_RADIUS_METRES for angle in (0, 90, 2, 180)
    ]
    actual = apply_column_function(spark, measures.great_circle_metres, trips, schema)
    assert actual == pytest.approx([*distances, None])


def test_udfs_skip_null_inputs(spark):
    rows = [(3, 4), (None, 1), (1, None)]
    for udf in (row_rule(math.hypot, "double"), numeric_udf(np.hypot)):
        assert apply_column_function(spark, udf, rows, "x double, y double") == [
            5.0,
            None,
            None,
        ]


def test_corrupted_post_is_valid_only_if_it_parses_as_json_object(spark):
    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    # At each position, truncate a synthetic post, delete a character or insert one.
    post = '{"id":12,"x":[1.5,"a\\n",{"y":null}],"entities":{"urls":[{"url":"u"}]},"user":{}}'
    splits = [(post[:i], post[i:]) for i in range(len(post) + 1)]
    lines = [head + suffix for head, tail in splits for suffix in ("", tail[1:])]
    lines += [head + char + tail for head, tail in splits for char in '",}]{[:0\\ \x01']
    posts_df = flat_posts(from_rows(spark, zip(lines), "line string"))
    assert [row.is_valid for row in posts_df.collect()] == list(
        map(is_json_object, lines)
    )


def test_two_stage_moments_preserve_precision_near_max_int(spark):
    df = spark.range(30).selectExpr("id % 7 AS part", "int(2147483647 - id % 3) AS x")
    moments = TwoStageMoments("x")
    summary_df = (
        df.groupBy("part").agg(*moments.partial()).agg(*moments.spread_summary("x"))
    )
    assert_rows_equal(summary_df, [(30, 2147483646.0, math.sqrt(20 / 29))])
