"""Test user-defined rules and the reports that jobs emit alongside their results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.functions.custom import numeric_udf, row_rule
from farelane.jobs import stated_sql
from farelane.plans import quality, rides
from farelane.session import overridden
from tests.support.awkward import NUM_RIDES
from tests.support.compare import assert_matches_sql, assert_rows_equal, query_rows


@pytest.mark.parametrize("as_rule", [row_rule, F.udf])
def test_hour_and_weekday_udfs_do_not_require_null_checks(spark, awkward_dir, as_rule):
    hour_udf = as_rule(lambda ts: ts.hour, "int")
    weekday_udf = as_rule(lambda ts: ts.weekday(), "int")
    result = rides.rides_by_hour_and_weekday(spark, awkward_dir, hour_udf, weekday_udf)
    assert_matches_sql(result, awkward_dir, stated_sql(rides.rides_by_hour_and_weekday))


def test_distance_check_accepts_custom_formula(spark, awkward_dir, reports):
    euclidean_udf = numeric_udf(
        lambda y1, x1, y2, x2: np.hypot(y2 - y1, x2 - x1) * 100_000
    )
    result = quality.check_ride_distances(spark, awkward_dir, euclidean_udf)
    expected_sql = """
        SELECT
            sqrt((dest_lat - origin_lat) ^ 2 + (dest_lon - origin_lon) ^ 2) * 100000 > distance,
            count(*)
        FROM rides
        GROUP BY 1
    """
    expected_counts = dict(query_rows(awkward_dir, expected_sql))
    assert dict(result.groupBy("is_too_short").count().collect()) == expected_counts
    (report,) = reports()["distance_check"]
    reported_counts = [
        report[f"{outcome}_count"] for outcome in ("true", "false", "unknown")
    ]
    assert reported_counts == [
        expected_counts[True],
        expected_counts[False],
        expected_counts[None],
    ]


def test_current_rating_is_reported_per_driver(spark, skewed_dir, reports):
    rides.driver_recent_ratings(spark, skewed_dir)
    expected_sql = f"""
        SELECT driver_id, count(*), avg(star_rating), max(moving_rating) FILTER (is_latest)
        FROM ({stated_sql(rides.driver_recent_ratings)})
        GROUP BY driver_id
    """
    report_df = spark.read.parquet(reports()["current_ratings"][0]["folder"])
    assert_rows_equal(report_df, query_rows(skewed_dir, expected_sql))


def test_audited_tables_can_be_queried_in_sql(spark, awkward_dir):
    quality.audit_keys(spark, awkward_dir)
    assert_rows_equal(spark.sql("SELECT count(DISTINCT id) FROM rides"), [(NUM_RIDES,)])


def test_service_summary_accepts_custom_query(spark, awkward_dir):
    result = rides.sql_service_summary(
        spark, awkward_dir, "SELECT count(*) FROM raw_rides"
    )
    assert_rows_equal(result, [(NUM_RIDES,)])


def test_pivot_creates_separate_columns_per_service_spelling(
    spark, awkward_dir, tmp_path
):
    long_df = rides.pivot_found_services(spark, awkward_dir, str(tmp_path))
    wide_df = spark.read.parquet(str(tmp_path / "services_wide"))
    assert {"s6_noir_rides", "s7_noir_rides"} < set(wide_df.columns)
    assert len(wide_df.columns) == 1 + 2 * long_df.select("service").distinct().count()


@pytest.mark.parametrize(
    "job", [rides.derive_ride_columns, rides.rides_by_hour_and_weekday]
)
def test_hour_in_session_time_zone_dst_gap_is_preserved(spark, awkward_dir, job):
    with overridden(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, stated_sql(job))
