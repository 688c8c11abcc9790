"""Score a stream of requests for ride duration estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.ml.isotonic import IsotonicCurve
from farelane.operators.repeating import drop_nearby_repeats
from farelane.plans.durations.scoring import score_requests, duration_model
from farelane.sources.files import PARQUET
from farelane.sources.schemas import RAW_SCHEMAS
from farelane.streaming.feeds import Feed, replay, new_replay_root


def update_replies(spark: SparkSession, feed: Feed, curve: IsotonicCurve) -> DataFrame:
    """Score new requests, deduplicate by request ID, and return all replies so far.

    Retries can arrive arbitrarily late, so IDs must not be expired by a watermark. The state store
    keeps one small key per request on disk.
    """
    scored = score_requests(feed.read(spark, RAW_SCHEMAS["score_requests"]), curve)
    replies = drop_nearby_repeats(scored, "request_id").dropDuplicates(["request_id"])
    return feed.append(spark, replies)


def stream_duration_replies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Replay the requests as a stream and score them with a saved model, deduplicating retries."""
    root = output or new_replay_root(spark, "stream_duration_replies", data_dir)
    curve = duration_model(spark, data_dir, root, model)
    return update_replies(
        spark, replay(spark, data_dir, "score_requests", root, PARQUET), curve
    )
