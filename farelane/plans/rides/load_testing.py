"""A load test of known size, for benchmarking a cluster and its configuration."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.moments import spread_summary
from farelane.operators.repeating import amplify
from farelane.reporting import write_report
from farelane.sources.files import store
from farelane.sources.tables import raw_table
from farelane.workspace import cached, job_folder, subfolder


def amplified_rider_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None, copies: int = 100
) -> DataFrame:
    """Replicate rides and aggregate distance per rider, timing the compute and the write from cache.

    Every copy is deliberately aggregated, since the purpose of the job is to generate load.
    """
    rides = amplify(
        raw_table(spark, data_dir, "rides").select("rider_id", "distance"), copies
    )
    agg_exprs = [F.count("*").alias("rides"), *spread_summary("distance")]
    rider_stats = rides.groupBy("rider_id").agg(*agg_exprs)
    output_dir = output or job_folder(spark, "amplified_rider_statistics", data_dir)
    with cached(rider_stats):
        start_time = time.perf_counter()
        rider_count = rider_stats.count()
        compute_end = time.perf_counter()
        stored_stats = store(rider_stats, subfolder(output_dir, "rider_statistics"))
        store_end = time.perf_counter()
    timings = {
        "compute_seconds": compute_end - start_time,
        "store_seconds": store_end - compute_end,
    }
    write_report(spark, output_dir, "load_test", riders=rider_count, **timings)
    return stored_stats
