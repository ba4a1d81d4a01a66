"""Feed and topic jobs: frames to messages, messages to the trade log, trades back to messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.functions.json import encode_trade, trade_struct_from_columns
from tradeflow.operators.audit import repeated_messages
from tradeflow.operators.frames import explode_entries, frame_entry_counts
from tradeflow.operators.messages import parse_messages
from tradeflow.session import configure, table_path, work_dir
from tradeflow.sources import trade_log
from tradeflow.sources.tables import read_table
from tradeflow.sources.topic import publish, read_topic, read_topic_folder

TOPIC = "exchange.trades.v1"


def frames_to_messages(frames: DataFrame) -> DataFrame:
    """One message per element of each frame's top-level ``data`` array: ``frame_id, pos, value``.

    Frames without such an array yield nothing; repeated frame texts under
    different ``frame_id`` each yield their messages.  No symbol filter, no
    shuffle.
    """
    return explode_entries(frames)


def feed_to_topic(frames: DataFrame, topic_path: str) -> None:
    """Unpack frames and publish one unkeyed message per trade entry to the topic folder."""
    publish(frames_to_messages(frames), topic_path, extra_columns=("frame_id", "pos"), topic=TOPIC)


def feed_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames to topic messages, read back from the topic folder: ``frame_id, pos, value``."""
    configure(spark)
    topic_path = work_dir(spark, "feed-topic") + "/topic"
    feed_to_topic(read_table(spark, data_dir, "feed_frames"), topic_path)
    return read_topic_folder(spark, topic_path).select("frame_id", "pos", "value")


def frame_payload_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame with a ``data`` key, the number of trade entries it holds."""
    configure(spark)
    return frame_entry_counts(read_table(spark, data_dir, "feed_frames"))


def trades_to_messages(trades: DataFrame) -> DataFrame:
    """One message per trade row: ``value`` is the trade as JSON with the feed's camel-case keys, nulls kept."""
    return trades.select(encode_trade(trade_struct_from_columns()).alias("value"))


def trade_log_to_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every trade log row as a topic message and read the topic folder back: ``value``."""
    configure(spark)
    topic_path = work_dir(spark, "log-topic") + "/topic"
    publish(trades_to_messages(read_table(spark, data_dir, "trade_log")), topic_path, topic=TOPIC)
    return read_topic_folder(spark, topic_path).select("value")


def topic_backfill(spark: SparkSession, messages: DataFrame, log_path: str) -> None:
    """Parse a batch of topic messages and append every row to the trade log at ``log_path``."""
    trade_log.append(parse_messages(messages, keep=("partition", "offset", "timestamp_msg")), log_path)


def topic_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load: the topic's whole backlog parsed in one batch and appended to the trade log, read back."""
    configure(spark)
    log_path = work_dir(spark, "backfill") + "/trade_log"
    messages = read_topic(spark, table_path(data_dir, "trade_messages")).withColumnRenamed("timestamp", "timestamp_msg")
    topic_backfill(spark, messages, log_path)
    return trade_log.read(spark, log_path)


def message_repeat_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages that repeat an earlier message's value byte for byte, with the first copy's position."""
    configure(spark)
    return repeated_messages(read_table(spark, data_dir, "trade_messages"))
