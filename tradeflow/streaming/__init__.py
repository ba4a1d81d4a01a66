"""Structured Streaming jobs: ingest, keyed upsert and the windowed hourly rollup."""

from tradeflow.streaming.ingest import frames_to_topic, ingest_messages, ingest_topic_folder
from tradeflow.streaming.rollup import read_windows, stream_hourly_rollup, watermark_hourly_rollup
from tradeflow.streaming.upsert import upsert_stream

__all__ = [
    "frames_to_topic",
    "ingest_messages",
    "ingest_topic_folder",
    "read_windows",
    "stream_hourly_rollup",
    "upsert_stream",
    "watermark_hourly_rollup",
]
