"""Incrementally update the clean rides table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.files import PARQUET
from farelane.sources.schemas import RAW_SCHEMAS
from farelane.sources.tables import clean
from farelane.streaming.feeds import Feed, replay, new_replay_root


def update_clean_rides(spark: SparkSession, feed: Feed) -> DataFrame:
    """Clean and append the rides from new raw files, and return the full table.

    The query is stateless, so late-arriving rides are never dropped.
    """
    return feed.append(spark, clean(feed.read(spark, RAW_SCHEMAS["rides"])))


def stream_clean_rides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw rides as a file stream into the clean table, with exactly-once semantics."""
    root = output or new_replay_root(spark, "stream_clean_rides", data_dir)
    return update_clean_rides(spark, replay(spark, data_dir, "rides", root, PARQUET))
