"""Hourly rollup jobs: trailing-hour refresh, repeatable refresh, catch-up, backfill, gap check, schedule.

The stored rollup keeps, per symbol and hour key, the number of trades and
their summed size.  Every job reads the trade log, aggregates with one
partial/final hash aggregation, and writes the store (append, or replacing
only the hours it recomputed).
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.timekeys import as_utc, hours_between, trailing_bounds_text
from tradeflow.operators.audit import rollup_gaps
from tradeflow.operators.rollup import has_rows, hourly_rollup
from tradeflow.operators.trades import trailing_range
from tradeflow.session import configure, work_dir
from tradeflow.sources.rollup_store import replace_hours, scan_rollup, write_rollup
from tradeflow.sources.tables import read_table
from tradeflow.sources.trade_store import read_trades, write_trades

log = logging.getLogger("tradeflow.rollup")

AsOf = datetime | str | None


@dataclass
class RollupRun:
    """Outcome of one rollup refresh."""

    as_of: datetime
    lo: str
    hi: str
    rows_in_range: int
    written: bool


def run_rollup(spark: SparkSession, trades: DataFrame, store_path: str, as_of: AsOf = None, hours: int = 1, mode: str = "append") -> RollupRun:
    """One refresh of the hourly rollup from the trades of the trailing range.

    ``mode="append"`` takes trades with timestamp text in
    ``[as_of - hours, as_of)`` and appends their groups (a repeated run
    appends them again).  ``mode="replace"`` floors the lower bound to the
    hour and replaces every stored row of the hours from there up to the hour
    of ``as_of``, so repeated runs leave the same store.  When no trade is in
    range nothing is written.  The number of rows in range is reported (the
    emptiness check is a one-row probe; the count is observed during the
    write, not by a separate scan).
    """
    t = as_utc(as_of)
    lo, hi = trailing_bounds_text(t, hours, floor_lower=(mode == "replace"))
    in_range = trailing_range(trades, lo, hi)
    if not has_rows(in_range):
        log.info("rollup at %s: 0 rows in [%s, %s); nothing written", hi, lo, hi)
        return RollupRun(t, lo, hi, 0, False)
    obs = Observation("rows_in_range")
    groups = hourly_rollup(in_range.observe(obs, F.count(F.lit(1)).alias("n")))
    if mode == "append":
        write_rollup(groups, store_path, "append")
    elif mode == "replace":
        keys = hours_between(as_utc(lo), t)
        replace_hours(spark, store_path, groups, keys)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    n = int(obs.get["n"])
    log.info("rollup at %s: %d rows in [%s, %s) written with %s", hi, n, lo, hi, mode)
    return RollupRun(t, lo, hi, n, True)


def catch_up(spark: SparkSession, trades: DataFrame, store_path: str, start: str, end: str) -> None:
    """Recompute the whole hours ``start <= hour < end`` (hour keys, compared as text) and replace them.

    Every stored row whose hour text lies in the range is removed, for every
    symbol, and the recomputed groups are added; other rows stay.  A
    timestamp text lies in the range exactly when its hour key does, so the
    range filter reaches the trade log scan.
    """
    groups = hourly_rollup(trailing_range(trades, start, end))
    replace_hours(spark, store_path, groups, (start, end), as_range=True)


def seed_store(spark: SparkSession, data_dir: str, store_path: str, format: str = "parquet") -> None:
    """Load the stored rollup documents of ``data_dir`` (without ``doc_id``) into a rollup store kept in ``format``."""
    write_rollup(read_table(spark, data_dir, "hour_rollups").drop("doc_id"), store_path, "overwrite", format)


def trailing_rollup_job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """One trailing-hour refresh appended to the stored rollup; returns the store read back."""
    configure(spark)
    store = work_dir(spark, "rollup-job") + "/rollup"
    seed_store(spark, data_dir, store)
    run_rollup(spark, read_table(spark, data_dir, "trade_log"), store, as_of, mode="append")
    return scan_rollup(spark, store)


def refresh_rollup_job(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Repeatable refresh replacing the hours touched by the trailing range; returns the store read back."""
    configure(spark)
    store = work_dir(spark, "rollup-refresh") + "/rollup"
    seed_store(spark, data_dir, store)
    run_rollup(spark, read_table(spark, data_dir, "trade_log"), store, as_of, mode="replace")
    return scan_rollup(spark, store)


def catchup_rollup_job(spark: SparkSession, data_dir: str, start: str = "2025-02-05T00", end: str = "2025-02-07T00") -> DataFrame:
    """Recompute the hours in ``[start, end)`` from the trade log and replace them in the store."""
    configure(spark)
    store = work_dir(spark, "rollup-catchup") + "/rollup"
    seed_store(spark, data_dir, store)
    catch_up(spark, read_table(spark, data_dir, "trade_log"), store, start, end)
    return scan_rollup(spark, store)


def backfill_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts and volumes over the whole trade log, written as the stored rollup (replacing it), read back."""
    configure(spark)
    store = work_dir(spark, "rollup-backfill") + "/rollup"
    write_rollup(hourly_rollup(read_table(spark, data_dir, "trade_log")), store, "overwrite")
    return scan_rollup(spark, store)


def rollup_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rollup rows against counts recomputed from the trade log, per symbol and hour."""
    configure(spark)
    return rollup_gaps(read_table(spark, data_dir, "hour_rollups"), read_table(spark, data_dir, "trade_log"))


def run_schedule(
    spark: SparkSession,
    trades: Callable[[], DataFrame],
    store_path: str,
    pause_seconds: float = 10.0,
    runs: int | None = None,
    clock: Callable[[], datetime] | None = None,
    sleep: Callable[[float], None] = time.sleep,
    mode: str = "append",
) -> list[RollupRun]:
    """The rollup's own loop: pause, then run the trailing-hour rollup, forever (or ``runs`` times).

    ``trades`` is called before every run so each run sees the log as it is
    then; ``clock`` gives each run's ``as_of`` (the wall clock by default).
    """
    clock = clock or (lambda: as_utc(None))
    done: list[RollupRun] = []
    while runs is None or len(done) < runs:
        sleep(pause_seconds)
        done.append(run_rollup(spark, trades(), store_path, clock(), mode=mode))
    return done


def rollup_loop_job(spark: SparkSession, data_dir: str, as_of: AsOf = None, runs: int = 3, pause_seconds: float = 1.0) -> DataFrame:
    """A bounded run of the rollup loop: ``runs`` appends, ``pause_seconds`` apart, starting at ``as_of``.

    The clock starts at ``as_of`` and advances by the pause, so the runs see
    overlapping trailing hours, as the loop does.  Returns the store read back.
    """
    configure(spark)
    store = work_dir(spark, "rollup-schedule") + "/rollup"
    seed_store(spark, data_dir, store)
    start = as_utc(as_of)
    ticks = iter(start + timedelta(seconds=pause_seconds * i) for i in range(runs))
    run_schedule(spark, lambda: read_table(spark, data_dir, "trade_log"), store, pause_seconds, runs, clock=lambda: next(ticks))
    return scan_rollup(spark, store)


def transfer_stores(spark: SparkSession, data_dir: str, store_path: str, format: str) -> None:
    """Copy the trade log and the stored rollup to ``trades`` and ``rollup`` under ``store_path``, kept in ``format``.

    Earlier copies there are replaced.  :func:`run_rollup` and the other jobs
    work on the copies as on the originals.
    """
    write_trades(read_table(spark, data_dir, "trade_log"), store_path + "/trades", format)
    seed_store(spark, data_dir, store_path + "/rollup", format)


def transfer_stores_job(spark: SparkSession, data_dir: str, format: str = "json") -> DataFrame:
    """The trade log and the stored rollup moved to another storage format; the new trade log read back."""
    configure(spark)
    base = work_dir(spark, "transfer")
    transfer_stores(spark, data_dir, base, format)
    return read_trades(spark, base + "/trades")
