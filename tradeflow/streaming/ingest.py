"""Ingest streams: topic messages or landed frames to the append-only trade log.

Both are stateless, append-mode Structured Streaming queries with a file sink,
so every micro-batch is committed exactly once against its checkpoint; a
restarted query resumes from the checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.frames import explode_entries
from tradeflow.operators.messages import parse_messages
from tradeflow.sources.trade_log import with_arrival_day


def _start(
    df: DataFrame,
    path: str | None,
    checkpoint: str,
    trigger: dict | None,
    partition_by: tuple[str, ...] = (),
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    writer = df.writeStream.format(format).options(**dict(options or {})).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def ingest_messages(messages: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse streamed topic messages into trades and append every one to the trade log.

    Output rows: ``partition, offset``, the ten trade fields and
    ``reject_reason`` (rows without a timestamp are flagged, not dropped),
    partitioned by the day the message reached the broker.  ``trigger``
    takes ``DataStreamWriter.trigger`` keywords; the default processes what
    is available and stops.
    """
    rows = parse_messages(messages.withColumnRenamed("timestamp", "timestamp_msg"), keep=("partition", "offset", "timestamp_msg"))
    return _start(with_arrival_day(rows), log_path, checkpoint, trigger, ("arrival_day",))


def frames_to_topic(
    frames: DataFrame,
    topic_path: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Unpack streamed frames into one unkeyed message per ``data`` entry, appended to a topic.

    With ``format="kafka"`` only key and value are sent; ``options`` name the
    servers and the topic, and ``topic_path`` is None.  In a topic folder each message keeps ``frame_id`` and ``pos`` (its 0-based position in the
    frame) so the topic folder can be traced back to the landed frames.
    """
    messages = explode_entries(frames, keep=("received_at",))
    out = messages.selectExpr("CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value", "frame_id", "pos", "received_at")
    if format == "kafka":
        out = out.select("key", "value")
    return _start(out, topic_path, checkpoint, trigger, format=format, options=options)


def ingest_topic_folder(messages: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse streamed messages of a frame-fed topic folder and append the trades to a trade log keyed by ``frame_id, pos``."""
    rows = parse_messages(messages, keep=("frame_id", "pos", "received_at"))
    return _start(with_arrival_day(rows), log_path, checkpoint, trigger, ("arrival_day",))
