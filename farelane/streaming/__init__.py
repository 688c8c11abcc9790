"""Streaming jobs that update tables as files arrive and can resume after any interruption.

Each module has an ``update_*`` function to run on a schedule against a live ``Feed``, and a job
that replays an input table through it.
"""

from farelane.streaming.replies import stream_duration_replies
from farelane.streaming.rides import stream_clean_rides

__all__ = [
    "stream_clean_rides",
    "stream_duration_replies",
]
