"""Audits of the trade log and the stored rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.json import data_array_of, data_entry_texts, decode_value, has_data_key_of, is_object_of, json_fields, parse_json_text
from tradeflow.functions.timekeys import event_time, hour_key
from tradeflow.schemas import TRADE_COLUMNS


def key_collisions(log: DataFrame) -> DataFrame:
    """Timestamp keys shared by different trades.

    A trade is a distinct combination of the ten trade fields (nulls equal,
    ``written_at`` ignored).  One row per timestamp text with at least two
    distinct trades: ``timestamp, num_rows, num_trades, num_symbols``.
    Two aggregations, each with map-side partial aggregation: exact repeats
    collapse before the first shuffle and per-timestamp counts before the
    second, so hot keys stay cheap.
    """
    trades = log.filter(F.col("timestamp").isNotNull()).groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = trades.groupBy("timestamp").agg(
        F.sum("_rows").alias("num_rows"),
        F.count(F.lit(1)).alias("num_trades"),
        F.count_distinct("symbol").alias("num_symbols"),
    )
    return per_key.filter(F.col("num_trades") >= 2)


def late_trades(log: DataFrame, lateness_hours: int = 1) -> DataFrame:
    """Per symbol and hour key: all rows, and rows written more than ``lateness_hours`` after their event time."""
    et = event_time(F.col("timestamp"))
    late = F.col("written_at") > et + F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
    return log.groupBy(F.col("symbol"), hour_key(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def rollup_gaps(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Stored rollup against counts recomputed from the trade log, per symbol and hour.

    ``stored_rows`` and ``stored_max`` come from the stored rows,
    ``log_count`` from the log; a side without rows gives nulls.  Both sides
    are tagged, unioned and aggregated once, which matches null keys with null
    keys and needs a single shuffle instead of two aggregations and a full
    outer join.
    """
    s = stored.select(
        "symbol",
        "hour",
        F.lit(1).cast("long").alias("_s"),
        F.col("num_transactions").alias("_n"),
        F.lit(None).cast("long").alias("_l"),
    )
    lg = log.select(
        "symbol",
        hour_key(F.col("timestamp")).alias("hour"),
        F.lit(None).cast("long").alias("_s"),
        F.lit(None).cast("long").alias("_n"),
        F.lit(1).cast("long").alias("_l"),
    )
    return s.unionByName(lg).groupBy("symbol", "hour").agg(
        F.sum("_s").alias("stored_rows"),
        F.max("_n").alias("stored_max"),
        F.sum("_l").alias("log_count"),
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value repeats an earlier message byte for byte (producer retries).

    "Earlier" is arrival order: broker timestamp, then partition, then offset.
    One row per repeat: ``partition, offset, timestamp, first_partition,
    first_offset, first_timestamp, delay_seconds``; the first copy of each
    value is not listed and null values are ignored.  The first copy of every
    value comes from a partial/final aggregation, so a value copied into a
    third of all messages is still one row per map task before the shuffle.
    Only values with copies are joined back (usually a small fraction, which
    AQE can broadcast from its measured size); a hot value on the message side
    is split by AQE's skew-join handling.
    """
    arrival = F.struct(F.col("timestamp").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"))
    msgs = messages.filter(F.col("value").isNotNull()).select("value", "partition", "offset", "timestamp", arrival.alias("_arrival"))
    firsts = (
        msgs.groupBy("value")
        .agg(F.min("_arrival").alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") >= 2)
        .drop("_copies")
    )
    joined = msgs.join(firsts, on="value", how="inner").filter(F.col("_arrival") != F.col("_first"))
    return joined.select(
        "partition",
        "offset",
        "timestamp",
        F.col("_first.p").alias("first_partition"),
        F.col("_first.o").alias("first_offset"),
        F.col("_first.t").alias("first_timestamp"),
        (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("_first.t"))).cast("double").__truediv__(1e6).alias("delay_seconds"),
    )


def stage_latency(arrivals: DataFrame) -> DataFrame:
    """Delay between trade and arrival in seconds, per stage and UTC hour of trade time.

    ``arrivals`` has stage, timestamp (trade time as text) and arrived_at.
    Trades without a readable time are left out.  The quantiles come from
    mergeable sketches with a rank error of a ten-thousandth.
    """
    timed = arrivals.select("stage", "arrived_at", event_time(F.col("timestamp")).alias("event_time")).where("event_time IS NOT NULL")
    delay = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / 1e6
    quantiles = F.percentile_approx(delay, [0.5, 0.99], 10_000)
    hours = timed.groupBy("stage", F.date_trunc("hour", "event_time").alias("hour_start")).agg(F.count("*").alias("num_transactions"), quantiles.alias("delays"))
    return hours.select("stage", "hour_start", "num_transactions", F.col("delays")[0].alias("median_delay"), F.col("delays")[1].alias("p99_delay"))


def unreadable_inputs(frames: DataFrame, messages: DataFrame) -> DataFrame:
    """Frames and messages that can't be read as trades: source, frame_id, partition, offset, reason, value.

    The first reason that applies counts: ``null``, ``not_json`` (not exactly
    one JSON value), ``not_object``, and for frames ``data_not_array``.
    """
    feed = frames.selectExpr("'feed' AS source", "frame_id", "CAST(NULL AS INT) AS partition", "CAST(NULL AS BIGINT) AS offset", "value")
    topic = messages.select(F.lit("topic").alias("source"), F.lit(None).cast("long").alias("frame_id"), "partition", "offset", decode_value(F.col("value")).alias("value"))
    parsed = feed.unionByName(topic).withColumn("parsed", parse_json_text(F.col("value")))
    v = F.col("parsed")
    reason = (
        F.when(F.col("value").isNull(), "null")
        .when(v.isNull(), "not_json")
        .when(~is_object_of(v), "not_object")
        .when((F.col("source") == "feed") & has_data_key_of(v) & data_array_of(v).isNull(), "data_not_array")
    )
    return parsed.select("source", "frame_id", "partition", "offset", reason.alias("reason"), "value").where("reason IS NOT NULL")


def field_kinds(frames: DataFrame, messages: DataFrame) -> DataFrame:
    """Fields and kinds of values that trades really have: source, field, kind, num_trades, first_seen, last_seen.

    Looks at each entry of the frames and at each message, without any schema;
    what isn't one JSON object is left out.  Names count as written.
    """
    feed = frames.select(F.lit("feed").alias("source"), F.col("received_at").alias("seen"), F.explode(data_entry_texts(F.col("value"))).alias("text"))
    topic = messages.select(F.lit("topic").alias("source"), F.col("timestamp").alias("seen"), decode_value(F.col("value")).alias("text"))
    found = feed.unionByName(topic).select("source", "seen", F.inline(json_fields(F.col("text"))))
    return found.groupBy("source", "field", "kind").agg(F.count("*").alias("num_trades"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
