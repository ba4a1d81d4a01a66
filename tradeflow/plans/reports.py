"""The six-hour report and its end-to-end variants.

The report answers one question: for each subscribed symbol and each of the
last six completed UTC hours, how many trades were there and what was their
total size?  ``hourly_report`` reads it from the stored rollup;
``log_to_report``, ``feed_to_report`` and ``topic_to_report`` compute the
hourly groups straight from the trade log, the landed frames or the topic.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.timekeys import report_bounds_text
from tradeflow.operators.frames import explode_entries
from tradeflow.operators.joins import join_small
from tradeflow.operators.messages import parse_messages
from tradeflow.operators.rollup import completed_hours, hourly_rollup, preview, report_columns
from tradeflow.operators.subscriptions import config_status, filter_symbols, subscription_symbols, symbols_of
from tradeflow.operators.trades import trailing_range
from tradeflow.session import configure
from tradeflow.sources.tables import read_table

AsOf = datetime | str | None

log = logging.getLogger("tradeflow.reports")


def hourly_report(rollup: DataFrame, symbols: DataFrame, as_of: AsOf = None, hours: int = 6, with_hour: bool = False) -> DataFrame:
    """Report rows from stored rollup rows: one per stored row of a subscribed symbol in the last ``hours`` completed hours.

    Rows are not summed, deduplicated or ordered: a symbol with several stored
    rows for one hour appears several times.  The hour range is a text
    comparison that reaches the Parquet scan as pushed filters.
    """
    lo, hi = report_bounds_text(as_of, hours)
    kept = filter_symbols(completed_hours(rollup, lo, hi), symbols)
    return report_columns(kept, with_hour=with_hour)


def hourly_report_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, config_id: int = 1) -> DataFrame:
    """The six-hour report of one subscription config, from the stored rollup of ``data_dir``."""
    configure(spark)
    rollup = read_table(spark, data_dir, "hour_rollups")
    symbols = symbols_of(read_table(spark, data_dir, "sub_configs"), config_id)
    return hourly_report(rollup, symbols, as_of)


def hourly_report_with_hour_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, config_id: int = 1) -> DataFrame:
    """The six-hour report with the hour of each stored row, so repeated rows can be told apart."""
    configure(spark)
    rollup = read_table(spark, data_dir, "hour_rollups")
    symbols = symbols_of(read_table(spark, data_dir, "sub_configs"), config_id)
    return hourly_report(rollup, symbols, as_of, with_hour=True)


def hourly_report_all_configs_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, hours: int = 6) -> DataFrame:
    """The six-hour report for every subscription config at once.

    One row per config and stored row of a symbol it subscribes to:
    ``config_id, symbol, hour, num_transactions, total_volume``.  The stored
    rows are filtered to the hour range first, then joined with the
    size-checked (config, symbol) table.
    """
    configure(spark)
    lo, hi = report_bounds_text(as_of, hours)
    rollup = completed_hours(read_table(spark, data_dir, "hour_rollups"), lo, hi)
    subs = subscription_symbols(read_table(spark, data_dir, "sub_configs"))
    joined = join_small(rollup, subs, on="symbol", how="inner")
    return joined.select("config_id", "symbol", "hour", "num_transactions", "total_volume")


def report_from_trades(trades: DataFrame, symbols: DataFrame, as_of: AsOf = None, hours: int = 6) -> DataFrame:
    """Hourly groups of subscribed symbols in the last ``hours`` completed hours, computed from trades.

    Both filters run before the aggregation: a timestamp text lies in
    ``[lo, hi)`` exactly when its 13-character hour key does (the bounds are
    13-character hour keys), so the range filter is applied to the raw
    timestamp, where it can reach the scan.
    """
    lo, hi = report_bounds_text(as_of, hours)
    kept = filter_symbols(trailing_range(trades, lo, hi), symbols)
    return completed_hours(hourly_rollup(kept), lo, hi).select("symbol", "hour", "num_transactions", "total_volume")


def log_to_report_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, config_id: int = 1) -> DataFrame:
    """The report as the connected jobs intend it: hourly groups from the trade log."""
    configure(spark)
    log = read_table(spark, data_dir, "trade_log")
    symbols = symbols_of(read_table(spark, data_dir, "sub_configs"), config_id)
    return report_from_trades(log, symbols, as_of)


def feed_to_report_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, config_id: int = 1) -> DataFrame:
    """End to end in one batch: landed frames to trades to hourly groups to the report."""
    configure(spark)
    entries = explode_entries(read_table(spark, data_dir, "feed_frames"))
    trades = parse_messages(entries, keep=("frame_id", "pos"), decode=False)
    symbols = symbols_of(read_table(spark, data_dir, "sub_configs"), config_id)
    return report_from_trades(trades, symbols, as_of)


def topic_to_report_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, config_id: int = 1) -> DataFrame:
    """End to end in one batch: topic messages to parsed trades to hourly groups to the report."""
    configure(spark)
    trades = parse_messages(read_table(spark, data_dir, "trade_messages"))
    symbols = symbols_of(read_table(spark, data_dir, "sub_configs"), config_id)
    return report_from_trades(trades, symbols, as_of)


def table_preview_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored rollup documents by ``doc_id``, all columns unchanged (a top-k, not a sample)."""
    configure(spark)
    return preview(read_table(spark, data_dir, "hour_rollups"), n, order_by=[F.col("doc_id").asc()])


def flag_configs(configs: DataFrame) -> dict[str, int]:
    """Count the configs with each problem (invalid JSON, no ``currencies``, not a list) and log a warning for each kind.

    The result has one entry per problem kind, so only a handful of numbers
    reach the driver however many configs there are.
    """
    counts = config_status(configs).filter(F.col("problem").isNotNull()).groupBy("problem").agg(
        F.count(F.lit(1)).alias("n"), F.min("config_id").alias("first_id")
    )
    flagged = {}
    for r in counts.collect():
        flagged[r["problem"]] = r["n"]
        log.warning("%d subscription config(s) flagged %s (first config_id %s); they subscribe to nothing", r["n"], r["problem"], r["first_id"])
    return flagged


def subscription_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every config's subscribed symbols: ``config_id, symbol``; configs that are not valid JSON are flagged first."""
    configure(spark)
    configs = read_table(spark, data_dir, "sub_configs")
    flag_configs(configs)
    return subscription_symbols(configs)


def subscribed_trades_job(spark: SparkSession, data_dir: str, config_id: int = 1) -> DataFrame:
    """Trade log rows whose symbol belongs to the config's subscription, all eleven columns unchanged."""
    configure(spark)
    log = read_table(spark, data_dir, "trade_log")
    symbols = symbols_of(read_table(spark, data_dir, "sub_configs"), config_id)
    return filter_symbols(log, symbols)


def subscription_config_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscription config with the number of symbols it subscribes to and what is wrong with it, if anything.

    Columns: ``config_id, name, num_symbols, problem``; ``problem`` is
    ``invalid_json``, ``no_currencies``, ``currencies_not_a_list`` or null.
    """
    configure(spark)
    status = config_status(read_table(spark, data_dir, "sub_configs"))
    n = F.when(F.col("symbols").isNull(), F.lit(0)).otherwise(F.size(F.array_distinct("symbols")))
    return status.select("config_id", "name", n.alias("num_symbols"), "problem")


def symbol_normalisation_report_job(spark: SparkSession, data_dir: str, config_id: int = 1) -> DataFrame:
    """Trade log symbols that match one of a config's symbols only after trimming and upper-casing.

    One row per subscribed symbol and differing spelling: ``symbol``,
    ``spelling`` and ``num_trades``, the trades that exact matching leaves out
    of the report.  The config's symbols are a size-checked broadcast joined on
    the normalised spelling, then one aggregation.
    """
    configure(spark)
    symbols = symbols_of(read_table(spark, data_dir, "sub_configs"), config_id).select(
        F.col("symbol").alias("subscribed"), F.upper(F.trim(F.col("symbol"))).alias("_norm")
    )
    log = read_table(spark, data_dir, "trade_log").select(
        F.col("symbol").alias("spelling"), F.upper(F.trim(F.col("symbol"))).alias("_norm")
    )
    joined = join_small(log, symbols, on="_norm", how="inner").filter(F.col("spelling") != F.col("subscribed"))
    return joined.groupBy(F.col("subscribed").alias("symbol"), "spelling").agg(F.count(F.lit(1)).alias("num_trades"))
