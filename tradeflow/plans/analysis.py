"""Stored tables and reports for analysis: prices, trade history, delays, the fields of the feed and unreadable inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.audit import field_kinds, stage_latency, unreadable_inputs
from tradeflow.operators.frames import explode_entries
from tradeflow.operators.messages import parse_messages
from tradeflow.operators.prices import price_bars, price_moves, return_correlations
from tradeflow.operators.trades import HISTORY_REJECTS, trade_history, with_uniform_time_and_symbol
from tradeflow.plans.streams import drain
from tradeflow.session import balanced, configure, work_dir
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.streaming.prices import latest_price_stream, read_latest_prices


def price_bars_job(spark: SparkSession, data_dir: str, width: str = "1 minute") -> DataFrame:
    """Price bars of the whole trade log, stored by day and read back."""
    configure(spark)
    path = work_dir(spark, "price-bars") + "/bars"
    bars = price_bars(read_table(spark, data_dir, "trade_log"), width)
    balanced(bars.withColumn("day", F.to_date("bar_start")), "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(bars.schema).parquet(path).select(*bars.columns)


def trade_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trade of the log, stored and read back; rows without time or symbol go to a quarantine."""
    configure(spark)
    base = work_dir(spark, "trade-history")
    log = with_uniform_time_and_symbol(read_table(spark, data_dir, "trade_log"))
    log.where(F.col("reject_reason").isin(*HISTORY_REJECTS)).write.parquet(base + "/quarantine")
    trade_history(log.where("reject_reason IS NULL")).write.parquet(base + "/history")
    return spark.read.parquet(base + "/history")


def stage_latency_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of the delay from trade to feed client, topic and trade log, per hour of trade time."""
    configure(spark)
    entries = explode_entries(read_table(spark, data_dir, "feed_frames"), keep=("received_at",))
    feed = parse_messages(entries, keep=("received_at",), decode=False).select(F.lit("feed").alias("stage"), "timestamp", F.col("received_at").alias("arrived_at"))
    messages = read_table(spark, data_dir, "trade_messages").withColumnRenamed("timestamp", "arrived_at")
    topic = parse_messages(messages, keep=("arrived_at",)).select(F.lit("topic").alias("stage"), "timestamp", "arrived_at")
    log = read_table(spark, data_dir, "trade_log").select(F.lit("log").alias("stage"), "timestamp", F.col("written_at").alias("arrived_at"))
    return stage_latency(feed.unionByName(topic).unionByName(log))


def unreadable_input_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames and topic messages that can't be read as trades, stored with their reason and read back."""
    configure(spark)
    path = work_dir(spark, "unreadable") + "/quarantine"
    unreadable_inputs(read_table(spark, data_dir, "feed_frames"), read_table(spark, data_dir, "trade_messages")).write.parquet(path)
    return spark.read.parquet(path)


def stream_latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest price of every symbol, kept from the topic as a stream; the table read back."""
    configure(spark)
    base = work_dir(spark, "latest-prices")
    drain(latest_price_stream(stream_table(spark, data_dir, "trade_messages"), base + "/prices", base + "/checkpoint"))
    return read_latest_prices(spark, base + "/prices")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct trades of the log that have a time and a symbol."""
    return trade_history(with_uniform_time_and_symbol(read_table(spark, data_dir, "trade_log")).where("reject_reason IS NULL"))


def price_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price move in the minute, ten minutes and hour after buys and after sells, per symbol."""
    configure(spark)
    path = work_dir(spark, "price-moves") + "/history"
    _history(spark, data_dir).select("event_time", "symbol", "side", "price", "first_written_at").write.parquet(path)  # read three times
    return price_moves(spark.read.parquet(path))


def return_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly returns for every pair of symbols in the trade log."""
    configure(spark)
    return return_correlations(_history(spark, data_dir))


def field_kinds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and kinds of values the feed and the topic carry, and since when."""
    configure(spark)
    return field_kinds(read_table(spark, data_dir, "feed_frames"), read_table(spark, data_dir, "trade_messages"))
