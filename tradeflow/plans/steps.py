"""Single-step jobs: each runs one building block of the pipeline over a data folder.

They show what one step produces on real input - the frames as landed, the
decoded topic, the parsed and flattened trades, the time keys and range
bounds, the rollup before it is stored - which is how a pipeline is inspected
step by step.  The composed jobs in the sibling modules chain the same
functions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.json import decode_value, encode_trade, trade_struct_from_columns
from tradeflow.functions.timekeys import hour_key, report_bounds, report_bounds_text, trailing_bounds, trailing_bounds_text
from tradeflow.operators.frames import explode_entries, payload_frames
from tradeflow.operators.messages import parse_messages
from tradeflow.operators.rollup import completed_hours, hourly_rollup, report_columns, row_count
from tradeflow.operators.trades import latest_per_key, trailing_range, with_reject_reason
from tradeflow.plans.feed import TOPIC, trades_to_messages
from tradeflow.plans.rollups import run_rollup, seed_store
from tradeflow.plans.streams import drain
from tradeflow.schemas import TRADE_COLUMNS
from tradeflow.session import configure, table_path, work_dir
from tradeflow.sources.frames import read_frames
from tradeflow.sources.rollup_store import scan_rollup, write_rollup
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.sources.topic import publish, read_topic_folder

AsOf = datetime | str | None


def frames_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames as read with the declared frame schema."""
    configure(spark)
    return read_frames(spark, table_path(data_dir, "feed_frames"))


def topic_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from its earliest message; one field (symbol) per message, read back from the sink."""
    configure(spark)
    base = work_dir(spark, "topic-source")
    parsed = parse_messages(stream_table(spark, data_dir, "trade_messages")).select("partition", "offset", "symbol")
    query = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", base + "/checkpoint")
        .trigger(availableNow=True)
        .start(base + "/out")
    )
    drain(query)
    return spark.read.parquet(base + "/out")


def rollup_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rollup documents loaded into a rollup store and scanned back with the declared schema."""
    configure(spark)
    store = work_dir(spark, "rollup-scan") + "/rollup"
    seed_store(spark, data_dir, store)
    return scan_rollup(spark, store)


def topic_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade log rows published as messages, read back from the topic folder and parsed again."""
    configure(spark)
    topic = work_dir(spark, "topic-publish") + "/topic"
    publish(trades_to_messages(read_table(spark, data_dir, "trade_log")), topic, topic=TOPIC)
    parsed = parse_messages(read_topic_folder(spark, topic), keep=(), decode=False)
    return parsed.select(*TRADE_COLUMNS)


def rollup_append_job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """The six-hour rows of the stored rollup appended twice to an empty store: appends repeat rows."""
    configure(spark)
    store = work_dir(spark, "rollup-append") + "/rollup"
    lo, hi = report_bounds_text(as_of)
    rows = completed_hours(read_table(spark, data_dir, "hour_rollups"), lo, hi).drop("doc_id")
    write_rollup(rows, store, "append")
    write_rollup(rows, store, "append")
    return scan_rollup(spark, store)


def payload_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the frames that carry a top-level ``data`` key."""
    configure(spark)
    return payload_frames(read_table(spark, data_dir, "feed_frames")).select("frame_id")


def flatten_trade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed and flattened to the ten lower-case trade columns."""
    configure(spark)
    return parse_messages(read_table(spark, data_dir, "trade_messages")).drop("reject_reason")


def conform_storage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade log rows fitted to the keyed table's types, each with its reject reason (no writes)."""
    configure(spark)
    return with_reject_reason(read_table(spark, data_dir, "trade_log")).select("written_at", *TRADE_COLUMNS, "reject_reason")


def trailing_range_job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Trade log rows whose timestamp text lies in the trailing hour before ``as_of``."""
    configure(spark)
    lo, hi = trailing_bounds_text(as_of)
    return trailing_range(read_table(spark, data_dir, "trade_log"), lo, hi)


def completed_hours_job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Stored rollup documents of the six completed hours before ``as_of``."""
    configure(spark)
    lo, hi = report_bounds_text(as_of)
    return completed_hours(read_table(spark, data_dir, "hour_rollups"), lo, hi)


def report_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of the whole stored rollup: symbol, count and volume per stored row."""
    configure(spark)
    return report_columns(read_table(spark, data_dir, "hour_rollups"))


def row_count_job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Number of trade log rows in the trailing hour before ``as_of``."""
    configure(spark)
    lo, hi = trailing_bounds_text(as_of)
    return row_count(trailing_range(read_table(spark, data_dir, "trade_log"), lo, hi))


def skip_if_empty_job(spark: SparkSession, data_dir: str, as_of: AsOf = "2025-01-01T00:30:00Z") -> DataFrame:
    """A rollup run whose trailing hour holds no trade leaves the stored rollup untouched."""
    configure(spark)
    store = work_dir(spark, "skip-empty") + "/rollup"
    seed_store(spark, data_dir, store)
    run_rollup(spark, read_table(spark, data_dir, "trade_log"), store, as_of, mode="append")
    return scan_rollup(spark, store)


def hourly_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trade counts and volumes per symbol over the whole trade log (not stored)."""
    configure(spark)
    return hourly_rollup(read_table(spark, data_dir, "trade_log"))


def latest_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last written trade log row for each timestamp text (null timestamps form one key)."""
    configure(spark)
    return latest_per_key(read_table(spark, data_dir, "trade_log"), ["written_at"])


def parse_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame whose ``data`` is a non-empty array, the number of entries."""
    configure(spark)
    entries = explode_entries(read_table(spark, data_dir, "feed_frames"))
    return entries.groupBy("frame_id").agg(F.count(F.lit(1)).cast("int").alias("num_entries"))


def explode_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per frame entry with its position and parsed symbol."""
    configure(spark)
    entries = explode_entries(read_table(spark, data_dir, "feed_frames"))
    return parse_messages(entries, keep=("frame_id", "pos"), decode=False).select("frame_id", "pos", "symbol")


def encode_trade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade log row serialised as a message value with camel-case keys and nulls kept."""
    configure(spark)
    log = read_table(spark, data_dir, "trade_log")
    return log.select("written_at", encode_trade(trade_struct_from_columns()).alias("value"))


def decode_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's value decoded as UTF-8 text (invalid bytes as U+FFFD)."""
    configure(spark)
    msgs = read_table(spark, data_dir, "trade_messages")
    return msgs.select("partition", "offset", decode_value(F.col("value")).alias("value"))


def parse_trade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message parsed into the ten trade fields with its reject reason."""
    configure(spark)
    return parse_messages(read_table(spark, data_dir, "trade_messages"))


def hour_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade log row's timestamp text and hour key."""
    configure(spark)
    log = read_table(spark, data_dir, "trade_log")
    return log.select("timestamp", hour_key(F.col("timestamp")).alias("hour"))


def trailing_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, the trailing-hour bounds that a rollup run at its broker time would use."""
    configure(spark)
    msgs = read_table(spark, data_dir, "trade_messages")
    lo, hi = trailing_bounds(F.col("timestamp"))
    return msgs.select("partition", "offset", lo.alias("lo"), hi.alias("hi"))


def report_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, the six-hour report bounds that a request at its broker time would use."""
    configure(spark)
    msgs = read_table(spark, data_dir, "trade_messages")
    lo, hi = report_bounds(F.col("timestamp"))
    return msgs.select("partition", "offset", lo.alias("lo"), hi.alias("hi"))
