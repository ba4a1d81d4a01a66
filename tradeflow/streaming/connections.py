"""A record of when each socket connection was delivering frames, kept from the live frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.json import data_entry_count
from tradeflow.sources.versions import VersionedTable

GAP_SECONDS = 1800
_SCHEMA = "conn_id int, slot bigint, session_start timestamp, session_end timestamp, num_frames bigint, num_entries bigint"


def _add_up(parts: DataFrame) -> DataFrame:
    sums = (F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("num_frames").alias("num_frames"), F.sum("num_entries").alias("num_entries"))
    return parts.groupBy("conn_id", "slot").agg(*sums)


def _table(spark: SparkSession, path: str) -> VersionedTable:
    def combine(parts: list[tuple[str, list[dict]]], format: str) -> DataFrame:
        return _add_up(reduce(DataFrame.unionByName, (spark.read.schema(_SCHEMA).format(format).load(folder) for folder, _ in parts)))

    return VersionedTable(spark, path, combine)


def connection_stream(frames: DataFrame, table_path: str, checkpoint: str, gap_seconds: int = GAP_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of how many frames each connection delivered in each slot of ``gap_seconds``.

    Frames of one slot are always less than the gap apart, so they belong to
    one session.  The table therefore needs no frames and no open state, and
    neither the order of frames nor their cut into batches matters.
    """
    slot = F.floor(F.unix_micros("received_at") / (gap_seconds * 1_000_000))
    at = F.col("received_at")
    counted = frames.select("conn_id", slot.alias("slot"), at.alias("session_start"), at.alias("session_end"), F.lit(1).cast("long").alias("num_frames"), F.coalesce(data_entry_count(F.col("value")), F.lit(0)).cast("long").alias("num_entries"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        _table(batch.sparkSession, table_path).add(_add_up(batch), batch=(checkpoint, batch_id))

    return counted.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_sessions(spark: SparkSession, table_path: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Unbroken runs of frames: conn_id, session_start, session_end, num_frames, num_entries.

    A frame that comes ``gap_seconds`` or more after the one before it on its
    connection starts a new session.  The gap is the one the table is kept
    with, or a multiple of it.
    """
    table = _table(spark, table_path)
    slots = table.read() if table.current().number else spark.createDataFrame([], _SCHEMA)
    before = Window.partitionBy("conn_id").orderBy("slot")  # one row per slot, however many frames it has
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(before))
    starts = F.when(pause < gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = slots.withColumn("starts", starts).withColumn("slot", F.sum("starts").over(before))
    return _add_up(numbered).drop("slot")
