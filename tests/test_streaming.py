"""Test that streams match batch results, even when a restart reprocesses a micro-batch."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farelane import streaming
from farelane.jobs import stated_sql
from farelane.plans import warehouse
from farelane.plans.durations.scoring import duration_model
from farelane.sources.files import CSV_WITH_HEADER, PARQUET
from farelane.sources.tables import raw_table
from farelane.streaming import feeds
from farelane.streaming.feeds import Feed
from farelane.streaming.replies import update_replies
from farelane.streaming.rides import update_clean_rides
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows_equal


def list_commits(root) -> list[Path]:
    return sorted(
        Path(root, "checkpoint/commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )


def run_with_crash(df, feed, run_stream):
    """Stream a DataFrame in two halves, simulating a crash between a batch's write and commit."""
    in_first_half = F.monotonically_increasing_id() % 2 == 0
    feed.form.write(df.filter(in_first_half), feed.inbox, "append")
    run_stream()
    last_commit = list_commits(feed.root)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    feed.form.write(df.filter(~in_first_half), feed.inbox, "append")
    return run_stream()


def test_clean_rides_stream_recovers_from_crash(spark, awkward_dir, tmp_path):
    feed = Feed(str(tmp_path), CSV_WITH_HEADER, files_per_batch=2)
    rides_df = raw_table(spark, awkward_dir, "rides")
    result_df = run_with_crash(rides_df, feed, lambda: update_clean_rides(spark, feed))
    assert_matches_sql(result_df, awkward_dir, stated_sql(warehouse.clean_rides))


def test_replies_stream_handles_crash_and_late_retries(spark, awkward_dir, tmp_path):
    feed = Feed(str(tmp_path), PARQUET, files_per_batch=2, state_partitions=2)
    model = duration_model(spark, awkward_dir, feed.root, None)
    requests_df = raw_table(spark, awkward_dir, "score_requests")
    result_df = run_with_crash(
        requests_df, feed, lambda: update_replies(spark, feed, model)
    )
    assert_rows_equal(result_df, set(brute_force.replies(awkward_dir)))


def test_replayed_requests_are_answered_exactly_once(spark, filled_dir):
    replies_df = streaming.stream_duration_replies(spark, filled_dir)
    assert_rows_equal(replies_df, set(brute_force.replies(filled_dir)))


def test_replay_uses_multiple_batches_and_is_idempotent(spark, sample_dir, tmp_path):
    initial_count = streaming.stream_clean_rides(
        spark, sample_dir, str(tmp_path)
    ).count()
    commits = list_commits(tmp_path)
    assert len(commits) > 1
    assert (
        streaming.stream_clean_rides(spark, sample_dir, str(tmp_path)).count()
        == initial_count
    )
    assert list_commits(tmp_path) == commits


def test_batch_size_is_capped_for_large_tables(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "ROWS_PER_FILE", 1_000)
    monkeypatch.setattr(feeds, "FILES_PER_BATCH", 2)
    feed = feeds.replay(spark, sample_dir, "rides", str(tmp_path), PARQUET)
    assert len(list(tmp_path.glob("inbox/part-*"))) > 2 * feeds.REPLAY_BATCHES
    assert feed.files_per_batch == 2
