"""Trade-log jobs: validation, the keyed trade table, and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.timekeys import hour_key, report_bounds_text
from tradeflow.operators.audit import key_collisions, late_trades
from tradeflow.operators.subscriptions import filter_symbols, symbols_of
from tradeflow.operators.trades import INT32_MAX, INT32_MIN, latest_per_key, trailing_range, with_reject_reason
from tradeflow.operators.trade_versions import trade_versions
from tradeflow.schemas import TRADE_COLUMNS
from tradeflow.session import balanced, configure, work_dir
from tradeflow.sources.keyed_table import init_keyed_table, merge_into_keyed_table, read_keyed_table
from tradeflow.sources.tables import read_table
from tradeflow.streaming.upsert import conformed_arrivals


def conform_trades(log: DataFrame) -> DataFrame:
    """Trade log rows fitted to the keyed table: grossvalue as 32-bit int and a ``reject_reason``."""
    return with_reject_reason(log).select("written_at", *TRADE_COLUMNS, "reject_reason")


def split_by_outcome(conformed: DataFrame, path: str) -> None:
    """Write conformed rows once, split into ``outcome=quarantine`` (rows with a reason) and ``outcome=clean``.

    A single pass over the input writes both folders.
    """
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    balanced(conformed.withColumn("outcome", outcome), "outcome").write.mode("overwrite").partitionBy("outcome").parquet(path)


def trade_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every trade log row, write rejected rows to a quarantine folder and the rest to a clean folder.

    Returns both folders read back: one row per trade log row with its reason.
    """
    configure(spark)
    path = work_dir(spark, "conform") + "/trades"
    split_by_outcome(conform_trades(read_table(spark, data_dir, "trade_log")), path)
    return spark.read.parquet(path).select("written_at", *TRADE_COLUMNS, "reject_reason")


def quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected rows, with their reason, to the quarantine folder."""
    rejected.write.mode("append").parquet(path)


def _rejects_of_log(log: DataFrame) -> DataFrame:
    # Only rows with a null key or an out-of-range grossvalue; the predicate
    # is pushed into the Parquet scan, so clean row groups are skipped.
    bad = F.col("timestamp").isNull() | (F.col("grossvalue") > INT32_MAX) | (F.col("grossvalue") < INT32_MIN)
    return conform_trades(log.filter(bad))


def _accepted_of_log(log: DataFrame) -> DataFrame:
    return with_reject_reason(log).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rebuild_keyed_table(log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Rebuild the keyed table from a trade log: the last written valid row per timestamp text.

    Rejected rows go to the quarantine; the table is written in place of any
    earlier one.  Different trades at one timestamp collapse to one row.
    """
    quarantine(_rejects_of_log(log), quarantine_path)
    accepted = _accepted_of_log(log).withColumnRenamed("written_at", "arrived_at")
    init_keyed_table(latest_per_key(accepted, ["arrived_at"]), table_path)


def keyed_table_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed trade table rebuilt from the trade log alone, read back."""
    configure(spark)
    base = work_dir(spark, "keyed-rebuild")
    rebuild_keyed_table(read_table(spark, data_dir, "trade_log"), base + "/table", base + "/quarantine")
    return read_keyed_table(spark, base + "/table")


def merge_log_into_keyed_table(spark: SparkSession, log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Merge a trade log into the keyed table: per key the accepted row with the latest ``written_at`` wins.

    Keys absent from the log keep their stored row.  Running the merge again
    with the same log changes nothing.
    """
    quarantine(_rejects_of_log(log), quarantine_path)
    accepted = _accepted_of_log(log).withColumnRenamed("written_at", "arrived_at")
    merge_into_keyed_table(spark, table_path, accepted)


def keyed_merge_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored keyed table with the whole trade log merged into it in one batch, read back."""
    configure(spark)
    base = work_dir(spark, "keyed-merge")
    init_keyed_table(read_table(spark, data_dir, "stored_trades"), base + "/table")
    merge_log_into_keyed_table(spark, read_table(spark, data_dir, "trade_log"), base + "/table", base + "/quarantine")
    return read_keyed_table(spark, base + "/table")


def key_collision_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp keys shared by different trades, which a table keyed on timestamp alone collapses."""
    configure(spark)
    return key_collisions(read_table(spark, data_dir, "trade_log"))


def late_trade_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and hour, all rows and the rows written more than an hour after their event time."""
    configure(spark)
    return late_trades(read_table(spark, data_dir, "trade_log"))


def trade_summary(
    trades: DataFrame,
    group_by: tuple[str, ...] = ("symbol", "side"),
    symbols: list[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Ad-hoc trade statistics per group over an optional symbol list and timestamp text range.

    Columns: the group columns, ``num_trades``, ``total_volume`` (sum of
    sizes), ``notional`` (sum of quote-currency notionals), ``vwap`` (size
    weighted price), ``min_price``, ``max_price``, ``first_timestamp`` and
    ``last_timestamp`` (as text).  All filters reach the scan; the
    aggregation is partial before its one shuffle.
    """
    df = trades
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(symbols))
    if start is not None:
        df = df.filter(F.col("timestamp") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("timestamp") < F.lit(end))
    size = F.col("size").cast("double")
    return df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("num_trades"),
        F.sum(F.col("size").cast("long")).alias("total_volume"),
        F.sum(F.col("foreignnotional").cast("double")).alias("notional"),
        (F.sum(F.col("price").cast("double") * size) / F.sum(F.when(F.col("price").isNotNull(), size))).alias("vwap"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def adhoc_trade_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-hoc statistics over the whole trade log per symbol and side."""
    configure(spark)
    return trade_summary(read_table(spark, data_dir, "trade_log"))


def hourly_vwap_report_job(spark: SparkSession, data_dir: str, as_of=None, config_id: int = 1, hours: int = 6) -> DataFrame:
    """Per subscribed symbol and completed hour of the last ``hours``: trades, volume, notional and VWAP, from the trade log.

    The same hour range and exact symbol rule as the six-hour report; the
    range reaches the log scan and the symbols are a size-checked broadcast
    semi join, both before the one aggregation.
    """
    configure(spark)
    lo, hi = report_bounds_text(as_of, hours)
    log = filter_symbols(trailing_range(read_table(spark, data_dir, "trade_log"), lo, hi), symbols_of(read_table(spark, data_dir, "sub_configs"), config_id))
    summary = trade_summary(log.withColumn("hour", hour_key(F.col("timestamp"))), group_by=("symbol", "hour"))
    return summary.select("symbol", "hour", "num_trades", "total_volume", "notional", "vwap")


def trade_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the keyed table's rows, from the stored table and the topic, written and read back.

    Rejected messages are kept with their reason in a quarantine folder beside it.
    """
    configure(spark)
    base = work_dir(spark, "trade-versions")
    arrivals = conformed_arrivals(read_table(spark, data_dir, "trade_messages"))
    split_by_outcome(arrivals, base + "/arrivals")
    accepted = spark.read.schema(arrivals.schema.add("outcome", "string")).parquet(base + "/arrivals").where("outcome = 'clean'")
    versions = trade_versions(read_table(spark, data_dir, "stored_trades"), accepted)
    versions.write.parquet(base + "/versions")
    return spark.read.schema(versions.schema).parquet(base + "/versions")
