"""Ad hoc SQL queries against the raw rides table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.catalog import register_views
from farelane.sources.tables import raw_table

# Pre-aggregate so the median processes one row per distinct distance instead of one per ride.
SERVICE_SUMMARY_SQL = """
    WITH counted AS (
        SELECT service, distance, count(*) AS rides FROM raw_rides GROUP BY service, distance
    )
    SELECT
        service,
        sum(counted.rides) AS rides,
        sum(if(distance IS NULL, 0, counted.rides)) AS distance_count,
        percentile(distance, 0.5, counted.rides) AS median_distance
    FROM counted
    GROUP BY service
"""


def sql_service_summary(
    spark: SparkSession, data_dir: str, sql: str = SERVICE_SUMMARY_SQL
) -> DataFrame:
    """Run SQL against the ``raw_rides`` view; the default returns counts and medians per service.

    Uses raw data, so null and each spelling variant are treated as separate services.
    """
    register_views({"raw_rides": raw_table(spark, data_dir, "rides")})
    return spark.sql(sql)
