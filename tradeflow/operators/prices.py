"""Prices over time: bars per symbol, latest prices, moves after trades, and which symbols move together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.timekeys import event_time
from tradeflow.operators.joins import join_small

LATEST_ORDER = ("event_time", "arrived_at", "partition", "offset")


def price_bars(trades: DataFrame, width: str = "1 minute") -> DataFrame:
    """Open, high, low and close price, trade count and volume per symbol and interval of ``width``.

    ``width`` divides an hour or is a number of hours.  Trades without a
    readable time, a symbol or a price are left out; repeated rows count each
    time.  Trades are ordered by event time, then ``written_at``, then price.
    One aggregation with partial sums, so a busy symbol is never gathered.
    """
    timed = trades.withColumn("event_time", event_time(F.col("timestamp"))).where("event_time IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
    order = F.struct("event_time", "written_at", "price")
    bars = timed.groupBy("symbol", F.window("event_time", width).alias("bar")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count("*").alias("num_transactions"),
        F.sum(F.col("size").cast("long")).alias("total_volume"),
    )
    return bars.select("symbol", F.col("bar.start").alias("bar_start"), "open", "high", "low", "close", "num_transactions", "total_volume")


def latest_prices(trades: DataFrame) -> DataFrame:
    """The last trade of each symbol by event time; among equal times the last arrival.

    Columns: symbol, event_time, price, side, size, and the arrival (arrived_at,
    partition, offset), so results of parts can be merged by the same function.
    """
    row = F.struct(*LATEST_ORDER, "price", "side", "size")
    last = trades.groupBy("symbol").agg(F.max_by(row, F.struct(*LATEST_ORDER)).alias("last"))
    return last.select("symbol", "last.event_time", "last.price", "last.side", "last.size", "last.arrived_at", "last.partition", "last.offset")


def with_usable_price(history: DataFrame) -> DataFrame:
    """Trades whose price is above 0 and finite; null and NaN prices are left out."""
    return history.where((F.col("price") > 0) & (F.col("price") < float("inf")))


def price_moves(history: DataFrame, horizons: Sequence[int] = (60, 600, 3600)) -> DataFrame:
    """Mean relative price move after trades: symbol, side, horizon (seconds), num_trades, mean_move.

    ``history`` has one row per trade with ``event_time``, ``symbol``,
    ``side``, ``price`` and ``first_written_at``.  A move compares the symbol's
    price at the end of the horizon with the trade's own; trades whose horizon
    ends after the symbol's last trade have none.

    Time is cut into slots as long as the longest horizon, so the price sought
    is in the trade's own slot or in the next one.  Each slot starts with the
    last price of the slot before, and is then worked out by itself: a busy
    symbol is spread over its slots, and nothing is joined but a table of one
    row per symbol.
    """
    length = max(horizons) * 1_000_000
    slot = F.floor(F.col("at") / length)
    trades = with_usable_price(history).select("symbol", "side", F.unix_micros("event_time").alias("at"), "first_written_at", F.col("price").cast("double").alias("price"))
    instants = trades.groupBy("symbol", "at").agg(F.max_by("price", F.struct("first_written_at", "price")).alias("price")).withColumn("slot", slot)
    closes = instants.groupBy("symbol", "slot").agg(F.max("at").alias("at"), F.max_by("price", "at").alias("price"))
    known = instants.unionByName(closes.withColumn("slot", F.col("slot") + 1)).select("symbol", "slot", "at", "price", *(F.lit(None).cast(t).alias(c) for c, t in (("side", "string"), ("horizon", "int"), ("own", "double"))))

    ends = closes.groupBy("symbol").agg(F.max("at").alias("last_at"))
    asked = trades.withColumn("horizon", F.explode(F.array(*map(F.lit, horizons)))).withColumn("at", F.col("at") + F.col("horizon").cast("long") * 1_000_000)
    asked = join_small(asked, ends, "symbol").where("at <= last_at")
    asked = asked.select("symbol", slot.alias("slot"), "at", F.lit(None).cast("double").alias("price"), "side", "horizon", F.col("price").alias("own"))

    so_far = Window.partitionBy("symbol", "slot").orderBy("at", F.col("horizon").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = known.unionByName(asked).withColumn("later", F.last("price", ignorenulls=True).over(so_far)).where("horizon IS NOT NULL")
    return found.groupBy("symbol", "side", "horizon").agg(F.count("*").alias("num_trades"), F.avg(F.col("later") / F.col("own") - 1).alias("mean_move"))


def hourly_returns(history: DataFrame) -> DataFrame:
    """Logarithmic return of each symbol and UTC hour whose preceding hour has trades too: symbol, hour_start, log_return."""
    order = F.struct("event_time", "first_written_at", "price")
    hours = with_usable_price(history).groupBy("symbol", F.date_trunc("hour", "event_time").alias("hour_start")).agg(F.max_by("price", order).cast("double").alias("close"))
    before = Window.partitionBy("symbol").orderBy("hour_start")  # one row per hour, however many trades it has
    known = hours.withColumn("log_return", F.log(F.col("close") / F.lag("close").over(before))).withColumn("previous", F.lag("hour_start").over(before))
    return known.where(F.col("previous") == F.col("hour_start") - F.expr("INTERVAL 1 HOUR")).select("symbol", "hour_start", "log_return")


def return_correlations(history: DataFrame) -> DataFrame:
    """Correlation of hourly returns for each pair of symbols: symbol_a, symbol_b, num_hours, correlation.

    Pairs have at least one common hour.  The correlation is null for a single
    hour and where a symbol's returns are all equal.  Trades are reduced to one
    row per symbol and hour first, so the work on pairs depends on the number of
    symbols and hours, not on that of trades.
    """
    returns = hourly_returns(history)
    a = returns.select("hour_start", F.col("symbol").alias("symbol_a"), F.col("log_return").alias("a"))
    b = returns.select("hour_start", F.col("symbol").alias("symbol_b"), F.col("log_return").alias("b"))
    pairs = a.join(b, "hour_start").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    found = pairs.agg(F.count("*").alias("num_hours"), F.corr("a", "b").alias("r"), *(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in "ab"))
    varied = (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    return found.select("symbol_a", "symbol_b", "num_hours", F.when(varied, F.col("r")).alias("correlation"))
