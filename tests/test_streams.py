"""Streaming jobs on small files built here: ingest resume, keyed upsert replay, exact lateness."""

import glob
import os
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests import brute
from tests.test_operators import LOG_DDL, trade
from tradeflow.plans.streams import drain
from tradeflow.schemas import MESSAGE_SCHEMA, TRADE_LOG_SCHEMA
from tradeflow.sources import trade_log
from tradeflow.sources.keyed_table import init_keyed_table, read_keyed_table
from tradeflow.streaming.ingest import ingest_messages
from tradeflow.streaming.rollup import read_windows, stream_hourly_rollup
from tradeflow.streaming.upsert import upsert_stream


def message(offset, text, ts, partition=0):
    value = None if text is None else bytearray(text.encode())
    return (None, value, "exchange.trades.v1", partition, offset, ts, 0)


T0 = datetime(2025, 2, 1, 0, 0)

# Made-up topic messages, some malformed.
MESSAGES = [
    message(0, '{"timestamp":"k1","symbol":"AAA","size":1,"grossValue":5}', T0),
    message(1, '{"timestamp":"k1","symbol":"BBB","size":2,"grossValue":6}', T0 + timedelta(seconds=1)),
    message(2, '{"symbol":"NOKEY","size":3}', T0 + timedelta(seconds=2)),
    message(3, "not json", T0 + timedelta(seconds=3)),
    message(4, '{"timestamp":"k2","symbol":"CCC","grossValue":3000000000}', T0 + timedelta(seconds=4)),
    message(0, '{"timestamp":"k3","symbol":"DDD","size":"7"}', T0 + timedelta(seconds=5), partition=1),
    message(5, None, T0 + timedelta(seconds=6)),
    message(6, '{"timestamp":"k1","symbol":"EEE"}', T0 + timedelta(seconds=7)),
]


def drop_last_commit(ckpt):
    """Remove the newest commit marker (and its local checksum) so Spark delivers that micro-batch again."""
    commits = sorted(int(n) for n in os.listdir(ckpt + "/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    crc = f"{ckpt}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def land(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_resume_keeps_every_message_once(spark, scratch):
    landing, log, ckpt = scratch + "/landing", scratch + "/log", scratch + "/ckpt"
    land(spark, MESSAGES[:4], landing)
    drain(ingest_messages(spark.readStream.schema(MESSAGE_SCHEMA).parquet(landing), log, ckpt))
    land(spark, MESSAGES[4:], landing)
    drain(ingest_messages(spark.readStream.schema(MESSAGE_SCHEMA).parquet(landing), log, ckpt))
    got = Counter((r["partition"], r["offset"], r["timestamp"], r["symbol"], r["reject_reason"]) for r in trade_log.read(spark, log).collect())
    want = Counter()
    for m in MESSAGES:
        t = brute.parse_message_bytes(m[1])
        want[(m[3], m[4], t["timestamp"], t["symbol"], None if t["timestamp"] else "null_key:timestamp")] += 1
    assert got == want


def test_upsert_replay_leaves_table_unchanged(spark, scratch):
    landing, table, quarantine, ckpt = (scratch + p for p in ("/landing", "/table", "/quarantine", "/ckpt"))
    base = spark.createDataFrame(
        [("k1", "OLD", None, None, None, None, None, None, None, None), ("k9", "KEEP", None, None, None, None, None, None, None, None)],
        "timestamp string, symbol string, side string, size int, price float, tickdirection string, grossvalue int, homenotional float, foreignnotional float, trdtype string",
    )
    init_keyed_table(base, table)
    land(spark, MESSAGES[:5], landing)
    drain(upsert_stream(spark.readStream.schema(MESSAGE_SCHEMA).parquet(landing), table, quarantine, ckpt))
    drop_last_commit(ckpt)
    land(spark, MESSAGES[5:], landing)
    drain(upsert_stream(spark.readStream.schema(MESSAGE_SCHEMA).parquet(landing), table, quarantine, ckpt))
    got = {r["timestamp"]: r["symbol"] for r in read_keyed_table(spark, table).collect()}
    assert got == {"k1": "EEE", "k3": "DDD", "k9": "KEEP"}
    rejected = Counter(r["reject_reason"] for r in spark.read.parquet(quarantine).collect())
    assert rejected == Counter({"null_key:timestamp": 3, "cast:grossvalue": 1})


def _log_rows():
    """Made-up trade log rows in arrival order, with late, tied and unparseable rows."""
    w = datetime(2025, 2, 1, 0, 0)
    rows = [
        trade("2025-02-01T00:10:00.000Z", "AAA", 1, written_at=w),
        trade("2025-02-01T02:30:00.000Z", "AAA", 2, written_at=w + timedelta(minutes=1)),
        # arrives with the row above's successor: both see only earlier arrivals
        trade("2025-02-01T01:20:00.000Z", "BBB", 3, written_at=w + timedelta(minutes=2)),
        trade("2025-02-01T03:40:00.000Z", "AAA", None, written_at=w + timedelta(minutes=2)),
        # more than an hour before the latest earlier event time (03:40): late
        trade("2025-02-01T02:35:00.000Z", "CCC", 4, written_at=w + timedelta(minutes=3)),
        # within the hour: kept although its window is older
        trade("2025-02-01T02:45:00.000Z", None, 5, written_at=w + timedelta(minutes=3)),
        trade("junk", "AAA", 6, written_at=w + timedelta(minutes=4)),
        trade(" 2025-02-01 05:10:00+02:00", "AAA", 7, written_at=w + timedelta(minutes=5)),
        trade("2025-02-01T06:00:00", "BBB", 8, written_at=w + timedelta(minutes=6)),
    ]
    return rows


def _expected(rows):
    got = brute.window_rollup([(r[10], r[0], r[1], r[3]) for r in rows])
    return Counter((s, w.replace(tzinfo=None), n, v) for s, w, n, v in got)


def _windows(spark, out):
    return Counter((r["symbol"], r["window_start"], r["num_transactions"], r["total_volume"]) for r in read_windows(spark, out).collect())


def test_stream_rollup_matches_per_row_rule_in_one_batch(spark, scratch):
    rows = _log_rows()
    spark.createDataFrame(rows, LOG_DDL).write.parquet(scratch + "/landing")
    trades = spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(scratch + "/landing").select("timestamp", "symbol", "size", "written_at")
    drain(stream_hourly_rollup(trades, scratch + "/out", scratch + "/state", scratch + "/ckpt"))
    want = _expected(rows)
    assert ("CCC", datetime(2025, 2, 1, 2), 1, 4) not in want
    assert _windows(spark, scratch + "/out") == want


def test_stream_rollup_same_result_when_split_and_restarted(spark, scratch):
    rows = _log_rows()
    for k, part in enumerate([rows[:3], rows[3:5], rows[5:]]):
        spark.createDataFrame(part, LOG_DDL).coalesce(1).write.mode("append").parquet(scratch + "/landing")
        trades = spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(scratch + "/landing").select("timestamp", "symbol", "size", "written_at")
        drain(stream_hourly_rollup(trades, scratch + "/out", scratch + "/state", scratch + "/ckpt"))
    assert _windows(spark, scratch + "/out") == _expected(rows)


@pytest.mark.parametrize("order", [1, -1])
def test_trades_that_arrive_together_may_be_cut_into_batches(spark, scratch, order):
    """The trade that closes the first window arrives together with one that belongs to it."""
    together, later = datetime(2025, 2, 1, 8), datetime(2025, 2, 1, 9)
    first = trade("2025-02-01T01:10:00.000Z", "AAA", 1, written_at=datetime(2025, 2, 1, 7))
    pair = [trade("2025-02-01T03:00:00.000Z", "AAA", 2, written_at=together), trade("2025-02-01T01:50:00.000Z", "AAA", 4, written_at=together)][::order]
    rows = [first, *pair, trade("2025-02-01T01:55:00.000Z", "AAA", 8, written_at=later), trade("2025-02-01T06:00:00.000Z", "AAA", 16, written_at=later)]
    for name, parts in (("whole", [rows]), ("cut", [rows[:2], rows[2:3], rows[3:4], rows[4:]])):
        folder = f"{scratch}/{name}"
        for n, part in enumerate(parts):
            spark.createDataFrame(part, LOG_DDL).coalesce(1).write.mode("append").parquet(folder + "/landing")
            trades = spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(folder + "/landing").select("timestamp", "symbol", "size", "written_at")
            drain(stream_hourly_rollup(trades, folder + "/out", folder + "/state", folder + "/ckpt"))
            assert _windows(spark, folder + "/out") == _expected([r for p in parts[: n + 1] for r in p])


def test_stream_rollup_keeps_open_windows_only(spark, scratch):
    rows = [trade(f"2025-02-{d:02d}T{h:02d}:30:00.000Z", "AAA", 1, written_at=datetime(2025, 2, d, h, 31)) for d in (1, 2) for h in range(0, 24, 2)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], LOG_DDL).coalesce(1).write.mode("append").parquet(scratch + "/landing")
        os.utime(max(glob.glob(scratch + "/landing/*.parquet"), key=os.path.getmtime), (1_700_000_000 + i, 1_700_000_000 + i))
    trades = spark.readStream.schema(TRADE_LOG_SCHEMA).option("maxFilesPerTrigger", 6).parquet(scratch + "/landing").select("timestamp", "symbol", "size", "written_at")
    drain(stream_hourly_rollup(trades, scratch + "/out", scratch + "/state", scratch + "/ckpt"))
    assert _windows(spark, scratch + "/out") == _expected(rows)
    kept = sorted(glob.glob(scratch + "/state/counts/*"))
    assert len(kept) == 2 and spark.read.parquet(kept[-1]).count() <= 2


def test_stream_rollup_replayed_batch_emits_nothing_twice(spark, scratch):
    rows = _log_rows()
    spark.createDataFrame(rows[:6], LOG_DDL).coalesce(1).write.parquet(scratch + "/landing")
    trades = spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(scratch + "/landing").select("timestamp", "symbol", "size", "written_at")
    drain(stream_hourly_rollup(trades, scratch + "/out", scratch + "/state", scratch + "/ckpt"))
    drop_last_commit(scratch + "/ckpt")
    spark.createDataFrame(rows[6:], LOG_DDL).coalesce(1).write.mode("append").parquet(scratch + "/landing")
    trades = spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(scratch + "/landing").select("timestamp", "symbol", "size", "written_at")
    drain(stream_hourly_rollup(trades, scratch + "/out", scratch + "/state", scratch + "/ckpt"))
    assert _windows(spark, scratch + "/out") == _expected(rows)


def test_topic_rollup_orders_by_broker_time_partition_offset(spark, scratch):
    from tradeflow.plans.streams import topic_trades_for_rollup

    texts = [
        ("2025-02-01T03:00:00.000Z", 0, 0, T0),
        ("2025-02-01T01:30:00.000Z", 0, 1, T0),  # 1.5 h before 03:00: late
        ("2025-02-01T02:30:00.000Z", 1, 0, T0),  # same broker time, later partition: after 03:00, kept
        ("2025-02-01T05:00:00.000Z", 0, 2, T0 + timedelta(seconds=1)),
    ]
    rows = [message(o, f'{{"timestamp":"{ts}","symbol":"AAA","size":1}}', b, partition=p) for ts, p, o, b in texts]
    land(spark, rows, scratch + "/landing")
    trades = topic_trades_for_rollup(spark.readStream.schema(MESSAGE_SCHEMA).parquet(scratch + "/landing"))
    drain(stream_hourly_rollup(trades, scratch + "/out", scratch + "/state", scratch + "/ckpt", arrival=("arrived_at", "partition", "offset")))
    assert _windows(spark, scratch + "/out") == Counter({("AAA", datetime(2025, 2, 1, 2), 1, 1): 1, ("AAA", datetime(2025, 2, 1, 3), 1, 1): 1})


def test_watermark_rollup_equals_exact_rollup_without_late_rows(spark, scratch):
    from tradeflow.streaming.rollup import watermark_hourly_rollup

    # Arrivals in event-time order: no trade can be late, so both rules keep every row.
    timed = sorted((brute.event_time(r[0]), r) for r in _log_rows() if brute.event_time(r[0]) is not None)
    rows = [r[:10] + (datetime(2025, 2, 1) + timedelta(minutes=i),) for i, (_, r) in enumerate(timed)]
    spark.createDataFrame(rows, LOG_DDL).write.parquet(scratch + "/landing")
    trades = spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(scratch + "/landing").select("timestamp", "symbol", "size", "written_at")
    drain(watermark_hourly_rollup(trades, scratch + "/out", scratch + "/ckpt"))
    got = Counter((r["symbol"], r["window_start"], r["num_transactions"], r["total_volume"]) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == _expected(rows)


def test_prior_max_with_a_hot_arrival_time(spark):
    import random

    from tradeflow.streaming.rollup import prior_max

    rnd = random.Random(7)
    base = datetime(2025, 2, 1)
    arrivals = [base + timedelta(seconds=rnd.randint(0, 500)) for _ in range(200)] + [base + timedelta(seconds=250)] * 100
    rows = [(i, a, rnd.randint(0, 10_000)) for i, a in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "id int, written_at timestamp, v int")
    got = {r["id"]: r["prior_max"] for r in prior_max(df, "v", ["written_at"]).collect()}
    for i, a, _ in rows:
        earlier = [v for _, b, v in rows if b < a]
        assert got[i] == (max(earlier) if earlier else None)


def test_prior_max_with_a_hot_broker_time(spark):
    import random

    from tradeflow.streaming.rollup import prior_max

    rnd = random.Random(11)
    base = datetime(2025, 2, 1)
    keys = [(base + timedelta(seconds=rnd.randint(0, 100)), rnd.randint(0, 3), o) for o in range(150)]
    keys += [(base + timedelta(seconds=50), p, 1000 + o) for p in range(3) for o in range(50)]
    keys += [(base + timedelta(seconds=50, microseconds=1), 0, 5000 + o) for o in range(5)]
    rows = [(i, t, p, o, rnd.randint(0, 10_000)) for i, (t, p, o) in enumerate(keys)]
    df = spark.createDataFrame(rows, "id int, arrived_at timestamp, partition int, offset bigint, v int")
    got = {r["id"]: r["prior_max"] for r in prior_max(df, "v", ["arrived_at", "partition", "offset"]).collect()}
    for i, t, p, o, _ in rows:
        earlier = [v for _, t2, p2, o2, v in rows if (t2, p2, o2) < (t, p, o)]
        assert got[i] == (max(earlier) if earlier else None)


def test_rows_late_within_their_own_minute_are_found(spark):
    import random

    from pyspark.sql import functions as F

    from tradeflow.streaming.rollup import drop_late

    rnd = random.Random(3)
    base = datetime(2025, 2, 1)
    rows = [("S", i, base + timedelta(seconds=rnd.randint(0, 240)), rnd.randint(0, 2), i * 9_000, base + timedelta(minutes=rnd.randint(0, 150))) for i in range(300)]
    rows.append(("S", 300, base, 0, 0, None))
    df = spark.createDataFrame(rows, "symbol string, size int, arrived_at timestamp, partition int, offset bigint, event_time timestamp")
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    for order, key in ((["arrived_at"], lambda r: r[2:3]), (["arrived_at", "partition", "offset"], lambda r: r[2:5])):
        for latest in (None, base + timedelta(minutes=70)):
            got = drop_late(df, order, hour, F.lit(latest).cast("timestamp"))
            want = set()
            for r in rows[:-1]:
                seen = [s[5] for s in rows[:-1] if key(s) < key(r)] + [latest] * (latest is not None)
                if not seen or r[5] >= max(seen) - timedelta(hours=1):
                    want.add(r[1])
            assert sorted(r["size"] for r in got.collect()) == sorted(want)


def test_rollup_of_a_log_without_readable_times_is_empty(spark, scratch):
    spark.createDataFrame([trade("junk", "AAA", 1, written_at=datetime(2025, 2, 1))], LOG_DDL).write.parquet(scratch + "/landing")
    trades = spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(scratch + "/landing").select("timestamp", "symbol", "size", "written_at")
    drain(stream_hourly_rollup(trades, scratch + "/out", scratch + "/state", scratch + "/ckpt"))
    assert read_windows(spark, scratch + "/out").count() == 0


def test_rollup_scans_a_batch_once_for_its_counts(spark, scratch, monkeypatch):
    """Arrival minutes and the few unclear trades are worked out once, not again wherever they are used."""
    from tradeflow.streaming import rollup

    scans, drop_late = [], rollup.drop_late

    def counted(*args):
        accepted = drop_late(*args)
        leaves = accepted._jdf.queryExecution().optimizedPlan().collectLeaves()
        columns = [leaves.apply(i).output().mkString(",") for i in range(leaves.size())]
        scans.append(sum("symbol#" in c and "_minute#" not in c for c in columns))
        return accepted

    monkeypatch.setattr(rollup, "drop_late", counted)
    rows = _log_rows()
    batch = spark.createDataFrame(rows, LOG_DDL)
    rollup.HourlyWindowRollup(scratch + "/out", scratch + "/state", ["written_at"]).process(batch, 0)
    assert scans == [1]
    assert _windows(spark, scratch + "/out") == _expected(rows)
