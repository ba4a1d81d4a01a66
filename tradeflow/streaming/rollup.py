"""Hourly rollup as a stream: one-hour event-time windows per symbol, each emitted once.

Semantics.  A trade's event time is its timestamp text read as an instant.
A trade is *late*, and ignored, when its event time is more than
``lateness`` before the latest event time among trades that arrived before
it.  A window (a UTC hour) is emitted once, when the latest event time seen
reaches its end plus ``lateness``; windows that never get there are not
emitted.

Spark's built-in watermark judges lateness per micro-batch and only drops
rows whose window is already closed, so the result would depend on how the
input happens to be cut into batches.  This job keeps the rule per trade and
independent of batching:

* inside a micro-batch, the latest event times before and within each arrival
  minute settle nearly all rows; the few rows left open are compared with the
  single arrivals of their minute;
* across micro-batches, a one-row progress record keeps the last arrival and
  the latest event times with and without it, so trades that arrive together
  may be cut into two batches;
* accepted trades are added to the counts of the open windows, which each batch
  writes anew; a window that closes leaves them.  What a batch holds and writes
  grows with the batch and the open windows, not with the stream's past.

A window that only the very last arrival has closed could still gain trades of
that same arrival.  It is kept apart, as ``closing``, until a later arrival
settles it; readers see it once either way.

Every write is keyed by the batch id and overwrites that batch's folder, so a
micro-batch that Spark replays after a failure rewrites the same files, and a
restarted query continues from its checkpoint as if it had not stopped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from tradeflow.functions.timekeys import event_time

# Offsets that share a broker time are scanned in blocks of this many.
BLOCK_ROWS = 65_536

WINDOW_COLUMNS = ["symbol", "window_start", "window_end", "num_transactions", "total_volume"]
PROGRESS_DDL = "latest_before bigint, latest bigint, last string"
COUNTS_DDL = "symbol string, window_start timestamp, num_transactions bigint, total_volume bigint"
WINDOWS_DDL = "symbol string, window_start timestamp, window_end timestamp, num_transactions bigint, total_volume bigint, batch_id bigint"


def prior_max(rows: DataFrame, value: str, order: Sequence[str]) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` among rows strictly earlier in ``order``.

    Rows equal in ``order`` arrive together and do not see each other; they are
    collapsed to one row first (partial aggregation), so a hot arrival time is
    one row.  The maxima of arrival minutes, then of blocks of the last key
    (offsets) that share the other keys, are scanned before the rows inside a
    block, so no task sorts more than a minute's blocks or one block.
    """
    *lead, last = order
    per_key = rows.groupBy(*order).agg(F.max(value).alias("_m")).withColumn("_minute", F.date_trunc("minute", order[0]))
    earlier = _scan_maxima(per_key, [], ["_minute"])
    if lead:
        per_key = per_key.withColumn("_block", F.floor(F.col(last) / BLOCK_ROWS))
        blocks = _scan_maxima(per_key, ["_minute"], [*lead, "_block"])
        within = Window.partitionBy("_minute", *lead, "_block").orderBy(last)
        scanned = per_key.join(blocks.withColumnRenamed("_earlier", "_in_minute"), ["_minute", *lead, "_block"], "left")
    else:
        within = Window.partitionBy("_minute").orderBy(last)
        scanned = per_key.withColumn("_in_minute", F.lit(None).cast(rows.schema[value].dataType))
    scanned = scanned.withColumn("_in_block", F.max("_m").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    scanned = scanned.join(earlier, "_minute", "left").select(*order, F.greatest("_earlier", "_in_minute", "_in_block").alias("prior_max"))
    return rows.join(scanned, on=list(order), how="left")


def _scan_maxima(per_key: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """The largest ``_m`` of each group of ``within`` and ``order``, as ``_earlier`` on the groups that follow it."""
    before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    maxima = per_key.groupBy(*within, *order).agg(F.max("_m").alias("_high"))
    return maxima.select(*within, *order, F.max("_high").over(before).alias("_earlier"))


def drop_late(rows: DataFrame, order: Sequence[str], lateness: Column, latest: Column, hold: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The rows whose ``event_time`` is readable and at most ``lateness`` before that of any earlier arrival.

    ``latest`` is the latest event time of all earlier batches, or null.  The
    latest event time before and within each arrival minute settles nearly all
    rows; only rows that became late inside their own minute, if at all, are
    compared with the single arrivals of that minute.  ``hold`` may cache what
    is read several times: the minutes, those few rows and the ones before them.
    """
    timed = rows.where("event_time IS NOT NULL").withColumn("_minute", F.date_trunc("minute", order[0]))
    minutes = timed.groupBy("_minute").agg(F.max("event_time").alias("_high"))  # one row for each minute of the batch
    before = F.max("_high").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1))
    timed = timed.join(hold(minutes.withColumn("_before", before)), "_minute", "left")
    behind = lambda time: F.coalesce(F.col("event_time") < time - lateness, F.lit(False))
    timed = timed.where(~behind(F.greatest("_before", latest)))
    unclear = hold(timed.where(behind(F.col("_high"))))
    least = unclear.groupBy("_minute").agg(F.min("event_time").alias("_least"))
    ahead = hold(timed.join(least, "_minute").where(F.col("event_time") > F.col("_least") + lateness))
    seen = unclear.select(*rows.columns, F.lit(True).alias("_unclear")).unionByName(ahead.select(*rows.columns, F.lit(False).alias("_unclear")))
    cleared = prior_max(seen, "event_time", order).where("_unclear").where(~behind(F.col("prior_max")))
    return timed.where(~behind(F.col("_high"))).select(*rows.columns).unionByName(cleared.select(*rows.columns))


def _later(*times: int | None) -> int | None:
    return max((t for t in times if t is not None), default=None)


def _instant(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


class HourlyWindowRollup:
    """State folders and the per-batch step of the windowed hourly rollup."""

    def __init__(self, out_path: str, state_path: str, arrival: Sequence[str], lateness_hours: int = 1):
        self.out_path, self.state_path = out_path.rstrip("/"), state_path.rstrip("/")
        self.arrival = list(arrival)
        self.lateness = F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
        self.made: dict[int, list[str]] = {}  # folders that this run has written, by batch

    def _write(self, df: DataFrame, folder: str, batch_id: int) -> None:
        path = f"{folder}/batch_id={batch_id}"
        df.coalesce(1).write.mode("overwrite").parquet(path)  # open windows only: a few hours of every symbol
        self.made.setdefault(batch_id, []).append(path)

    def _forget(self, spark: SparkSession, batch_id: int) -> None:
        """Remove this run's state of batches before the previous one, which Spark never delivers again."""
        for old in [b for b in self.made if b < batch_id - 1]:
            for path in self.made.pop(old):
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    def _before(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None, list | None, DataFrame]:
        """After the previous batch: latest event time without and with the last arrival, that arrival, and the open windows."""
        if batch_id == 0:
            return None, None, None, spark.createDataFrame([], COUNTS_DDL)
        before, latest, last = spark.read.schema(PROGRESS_DDL).parquet(f"{self.state_path}/progress/batch_id={batch_id - 1}").first()  # its only row
        counts = spark.read.schema(COUNTS_DDL).parquet(f"{self.state_path}/counts/batch_id={batch_id - 1}")
        return before, latest, json.loads(last), counts

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        types = {c: batch.schema[c].dataType for c in self.arrival}
        keys = {c: F.unix_micros(c) if isinstance(t, TimestampType) else F.col(c) for c, t in types.items()}
        arrived = F.struct(*[key.alias(c) for c, key in keys.items()])
        equals = lambda last: reduce(Column.__and__, [key.eqNullSafe(F.lit(v)) for key, v in zip(keys.values(), last)])
        before, latest, last, counts = self._before(spark, batch_id)
        rows = batch.select("symbol", "size", *self.arrival, event_time(F.col("timestamp")).alias("event_time")).persist()
        held = [rows]

        def hold(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            df.count()  # fills the cache, so that its size is known when joins are planned
            return df

        try:
            seen = F.when(equals(last), _instant(before)).otherwise(_instant(latest)) if last else _instant(latest)
            accepted = drop_late(rows, self.arrival, self.lateness, seen, hold)
            new = accepted.select("symbol", F.date_trunc("hour", "event_time").alias("window_start"), F.lit(1).cast("long").alias("num_transactions"), F.col("size").cast("long").alias("total_volume"))
            counts = counts.unionByName(new).groupBy("symbol", "window_start").agg(*[F.sum(c).alias(c) for c in ("num_transactions", "total_volume")]).persist()
            held.append(counts)

            newest = rows.agg(F.max(arrived)).first()[0]
            if newest is not None:
                is_last = equals(newest)
                high = lambda which: F.unix_micros(F.max(F.when(which, F.col("event_time"))))
                earlier, now = rows.agg(high(~is_last), high(is_last)).first()  # two numbers
                before = _later(before if list(newest) == last else latest, earlier)
                last, latest = list(newest), _later(latest, earlier, now)

            windows = counts.withColumn("window_end", F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(1)))
            closed_by = lambda time: F.coalesce(F.col("window_end") <= _instant(time) - self.lateness, F.lit(False))
            closed, closing = closed_by(before), closed_by(latest) & ~closed_by(before)
            closed_rows = windows.where(closed).select(*WINDOW_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
            closed_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.out_path}/closed")
            self._write(windows.where(~closed).drop("window_end"), f"{self.state_path}/counts", batch_id)
            self._write(spark.createDataFrame([(before, latest, json.dumps(last))], PROGRESS_DDL), f"{self.state_path}/progress", batch_id)
            self._write(windows.where(closing).select(*WINDOW_COLUMNS), f"{self.out_path}/closing", batch_id)  # last: readers go by it
        finally:
            for df in reversed(held):
                df.unpersist()
        self._forget(spark, batch_id)


def stream_hourly_rollup(
    trades: DataFrame,
    out_path: str,
    state_path: str,
    checkpoint: str,
    arrival: Sequence[str] = ("written_at",),
    lateness_hours: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the hourly rollup of a stream of trades (``timestamp, symbol, size`` plus arrival columns).

    ``arrival`` orders the trades as they arrived: ``written_at`` for the
    trade log (rows with equal ``written_at`` arrive together), or broker
    timestamp, partition and offset for the topic.  Files must land in arrival
    order; rows that arrive together may lie in several micro-batches.  Bound
    micro-batches on the source (``maxFilesPerTrigger`` /
    ``maxOffsetsPerTrigger``); each batch is cached while it is processed.
    Windows are kept under ``out_path``; read them with :func:`read_windows`.
    """
    job = HourlyWindowRollup(out_path, state_path, arrival, lateness_hours)
    writer = trades.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """Emitted windows: ``symbol, window_start, window_end, num_transactions, total_volume``; none before the first batch has ended."""
    ended = spark._jvm.org.apache.hadoop.fs.Path(f"{out_path.rstrip('/')}/closing/batch_id=*/_SUCCESS")
    found = ended.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(ended) or []
    batches = [int(status.getPath().getParent().getName().removeprefix("batch_id=")) for status in found]
    if not batches:
        return spark.createDataFrame([], WINDOWS_DDL).select(*WINDOW_COLUMNS)
    closed = spark.read.schema(WINDOWS_DDL).parquet(f"{out_path}/closed").where(F.col("batch_id") <= max(batches))
    closing = spark.read.schema(WINDOWS_DDL).parquet(f"{out_path}/closing/batch_id={max(batches)}")
    return closed.select(*WINDOW_COLUMNS).unionByName(closing.select(*WINDOW_COLUMNS))


def watermark_hourly_rollup(
    trades: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """The hourly rollup with Spark's own event-time watermark and tumbling windows.

    A cheaper alternative to :func:`stream_hourly_rollup` when lateness may
    be judged per micro-batch: the window state lives in Spark's state store,
    each window is appended once when the watermark (latest event time of
    earlier batches minus ``lateness``) passes its end, and rows of windows
    already closed are dropped.  Unlike the exact job it keeps late rows whose
    window is still open, and rows inside one micro-batch never make each
    other late.  Trades without a readable event time are ignored.
    """
    timed = trades.select("symbol", "size", event_time(F.col("timestamp")).alias("event_time")).filter(
        F.col("event_time").isNotNull()
    )
    windows = (
        timed.withWatermark("event_time", lateness)
        .groupBy("symbol", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("num_transactions"), F.sum(F.col("size").cast("long")).alias("total_volume"))
        .select(
            "symbol",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "num_transactions",
            "total_volume",
        )
    )
    writer = windows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(out_path)
