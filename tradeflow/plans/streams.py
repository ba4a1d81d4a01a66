"""Streaming jobs over a data folder, run until the available input is processed.

Each job starts its query with an ``availableNow`` trigger (process every
file present, then stop), waits for it, and returns what the sink holds.  On
a cluster the same functions run continuously with a processing-time
trigger and a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.messages import parse_messages
from tradeflow.session import configure, work_dir
from tradeflow.sources import trade_log
from tradeflow.sources.keyed_table import init_keyed_table, read_keyed_table
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.sources.topic import read_topic_folder
from tradeflow.streaming.connections import connection_stream, read_sessions
from tradeflow.streaming.ingest import frames_to_topic, ingest_messages, ingest_topic_folder
from tradeflow.streaming.rollup import read_windows, stream_hourly_rollup
from tradeflow.streaming.upsert import upsert_stream

LOG_ID_COLUMNS = ("partition", "offset")
FRAME_ID_COLUMNS = ("frame_id", "pos")
FILES_PER_BATCH = 1000  # files that a micro-batch takes at most; they must land in the order that their rows arrived


def drain(query) -> None:
    """Wait until a query started with an ``availableNow`` trigger has processed its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages streamed from the earliest offset into the trade log, read back."""
    configure(spark)
    base = work_dir(spark, "ingest")
    drain(ingest_messages(stream_table(spark, data_dir, "trade_messages", FILES_PER_BATCH), base + "/trade_log", base + "/checkpoint"))
    return trade_log.read(spark, base + "/trade_log", LOG_ID_COLUMNS)


def topic_trades_for_rollup(messages: DataFrame) -> DataFrame:
    """Parsed topic trades with their arrival order: broker timestamp, partition, offset."""
    renamed = messages.withColumnRenamed("timestamp", "arrived_at")
    return parse_messages(renamed, keep=("arrived_at", "partition", "offset")).select(
        "timestamp", "symbol", "size", "arrived_at", "partition", "offset"
    )


def stream_hourly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade log streamed in ``written_at`` order into one-hour windows per symbol; emitted windows read back."""
    configure(spark)
    base = work_dir(spark, "stream-rollup")
    trades = stream_table(spark, data_dir, "trade_log", FILES_PER_BATCH).select("timestamp", "symbol", "size", "written_at")
    drain(stream_hourly_rollup(trades, base + "/windows", base + "/state", base + "/checkpoint"))
    return read_windows(spark, base + "/windows")


def stream_topic_hourly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows per symbol straight off the topic, arrival by broker timestamp, partition, offset."""
    configure(spark)
    base = work_dir(spark, "topic-rollup")
    trades = topic_trades_for_rollup(stream_table(spark, data_dir, "trade_messages", FILES_PER_BATCH))
    query = stream_hourly_rollup(
        trades,
        base + "/windows",
        base + "/state",
        base + "/checkpoint",
        arrival=("arrived_at", "partition", "offset"),
    )
    drain(query)
    return read_windows(spark, base + "/windows")


def keyed_upsert_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages streamed into the keyed trade table (seeded from the stored table); the table read back."""
    configure(spark)
    base = work_dir(spark, "upsert")
    init_keyed_table(read_table(spark, data_dir, "stored_trades"), base + "/table")
    drain(upsert_stream(stream_table(spark, data_dir, "trade_messages", FILES_PER_BATCH), base + "/table", base + "/quarantine", base + "/checkpoint"))
    return read_keyed_table(spark, base + "/table")


def frames_stream_to_topic(frames: DataFrame, topic_path: str, checkpoint: str) -> None:
    """Run the frame-to-message stream over landed frames until it is drained."""
    drain(frames_to_topic(frames, topic_path, checkpoint))


def topic_folder_to_log(spark: SparkSession, topic_path: str, log_path: str, checkpoint: str) -> None:
    """Run the ingest of a frame-fed topic folder into the trade log until it is drained."""
    schema = "key binary, value binary, frame_id bigint, pos int, received_at timestamp"
    messages = spark.readStream.schema(schema).parquet(topic_path)
    drain(ingest_topic_folder(messages, log_path, checkpoint))


def read_topic_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    """Messages of a frame-fed topic folder: ``frame_id, pos, value``."""
    return read_topic_folder(spark, topic_path).select("frame_id", "pos", "value")


def read_frame_log(spark: SparkSession, log_path: str) -> DataFrame:
    """A frame-fed trade log: ``frame_id, pos``, the ten trade fields and ``reject_reason``."""
    return trade_log.read(spark, log_path, FRAME_ID_COLUMNS)


def feed_stream_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames streamed into topic messages; the topic folder read back."""
    configure(spark)
    base = work_dir(spark, "feed-stream")
    frames_stream_to_topic(stream_table(spark, data_dir, "feed_frames", FILES_PER_BATCH), base + "/topic", base + "/checkpoint")
    return read_topic_messages(spark, base + "/topic")


def stream_feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live path as streams: landed frames to topic messages to parsed trades in the trade log."""
    configure(spark)
    base = work_dir(spark, "feed-ingest")
    frames_stream_to_topic(stream_table(spark, data_dir, "feed_frames", FILES_PER_BATCH), base + "/topic", base + "/checkpoints/frames")
    topic_folder_to_log(spark, base + "/topic", base + "/trade_log", base + "/checkpoints/ingest")
    return read_frame_log(spark, base + "/trade_log")


def connection_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames streamed into a record of when each connection was delivering; its sessions read back."""
    configure(spark)
    base = work_dir(spark, "connections")
    drain(connection_stream(stream_table(spark, data_dir, "feed_frames", FILES_PER_BATCH), base + "/slots", base + "/checkpoint"))
    return read_sessions(spark, base + "/slots")
