"""Hourly rollup, report shaping and preview operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.timekeys import hour_key
from tradeflow.operators.trades import text_range


def hourly_rollup(trades: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Per symbol and hour key: ``num_transactions`` and ``total_volume``.

    ``hour`` is the first 13 characters of the timestamp text.  Rows are
    counted whatever their size (repeats and null sizes included); the volume
    sums the non-null sizes and is null when all are null.  Null symbols and
    null hours form their own groups.  Planned as partial and final hash
    aggregation around one exchange, so a hot symbol is pre-aggregated on
    every map task before it is shuffled.
    """
    return trades.groupBy(F.col("symbol"), hour_key(F.col(ts)).alias("hour")).agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum(F.col("size").cast("long")).alias("total_volume"),
    )


def completed_hours(rollup: DataFrame, lo: str, hi: str, hour: str = "hour") -> DataFrame:
    """Rollup rows whose hour text lies in ``[lo, hi)``; compared as text, null out."""
    return rollup.filter(text_range(F.col(hour), lo, hi))


def report_columns(rollup: DataFrame, with_hour: bool = False) -> DataFrame:
    """Report rows: ``symbol, [hour,] num_transactions, total_volume``, one per stored row."""
    cols = ["symbol"] + (["hour"] if with_hour else []) + ["num_transactions", "total_volume"]
    return rollup.select(*cols)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    An ordered preview plans as a top-k (``TakeOrderedAndProject``): each task
    keeps its own best ``n`` rows and only those are merged.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row; a one-row probe, not a count."""
    return not df.isEmpty()


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``num_records``: the number of rows (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("num_records"))
