"""Size estimates from optimizer statistics, which derive from file sizes and trigger no job."""

from __future__ import annotations

from pyspark.sql import DataFrame

BYTES_PER_TASK = 128 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a table's size. Tends to overestimate, and is huge when statistics are missing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_task_count(df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Estimate a task count from the table's size, between 1 and the shuffle partition count."""
    return min(
        estimate_size_bytes(df) // bytes_per_task + 1, get_shuffle_partitions(df)
    )
