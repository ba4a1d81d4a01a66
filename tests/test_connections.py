"""Sessions of socket connections against a frame-by-frame count, in one batch and in many."""

from datetime import datetime, timedelta

from tradeflow.functions.json import data_entry_count
from tradeflow.plans import streams
from tradeflow.schemas import FRAME_SCHEMA
from tradeflow.sources.tables import read_table
from tradeflow.streaming.connections import connection_stream, read_sessions


def sessions(frames, gap):
    """Sessions of rows (conn_id, received_at, entries)."""
    found = {}
    for conn, at, entries in sorted(frames):
        runs = found.setdefault(conn, [])
        if not runs or at - runs[-1][1] >= gap:
            runs.append([at, at, 0, 0])
        runs[-1][1:] = at, runs[-1][2] + 1, runs[-1][3] + entries
    return {(conn, *run) for conn, runs in found.items() for run in runs}


def test_sessions_of_the_feed(spark, sf_tiny):
    frames = read_table(spark, sf_tiny, "feed_frames").select("conn_id", "received_at", data_entry_count("value"))
    rows = streams.connection_sessions_job(spark, sf_tiny).collect()
    assert {tuple(r) for r in rows} == sessions([(c, at, n or 0) for c, at, n in frames.collect()], timedelta(minutes=30))
    assert sum(r["num_frames"] for r in rows) == frames.count()


def test_batches_restarts_and_order_do_not_matter(spark, scratch):
    start = datetime(2025, 2, 1)
    # Made up: pauses just below, equal to and above a gap of a minute, and frames of one instant.
    pauses = [0, 59.999999, 60, 60.000001, 1, 30, 30, 200, 0] * 8
    frames = [(i, i % 2, start + timedelta(seconds=sum(pauses[: i // 2 + 1])), ['{"data":[1,2]}', None, "{"][i % 3]) for i in range(2 * len(pauses))]
    streamed = lambda: spark.readStream.schema(FRAME_SCHEMA).option("maxFilesPerTrigger", 1).parquet(scratch + "/frames")
    for part in (frames[1::2] + frames[:40:2], frames[40::2]):
        spark.createDataFrame(part, FRAME_SCHEMA).repartition(3).write.mode("append").parquet(scratch + "/frames")
        streams.drain(connection_stream(streamed(), scratch + "/slots", scratch + "/checkpoint", gap_seconds=60))
    expected = sessions([(c, at, 2 if value and "data" in value else 0) for _, c, at, value in frames], timedelta(minutes=1))
    assert {tuple(r) for r in read_sessions(spark, scratch + "/slots", 60).collect()} == expected and len(expected) > 40
    assert read_sessions(spark, scratch + "/none").collect() == []
