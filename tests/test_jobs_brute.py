"""Jobs without reference SQL, checked against plain-Python versions at sf0.01 and on the odd tables."""

import json
import os
from decimal import Decimal
from collections import Counter
from datetime import timezone

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import _norm
from tradeflow.plans import feed, reports, steps, streams, trades

AS_OF = "2025-02-07T12:30:00Z"
COLS = ["timestamp", "symbol", "side", "size", "price", "tickdirection", "grossvalue", "homenotional", "foreignnotional", "trdtype"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def messages(sf):
    return pd.read_parquet(f"{sf}/trade_messages.parquet")


@pytest.fixture(scope="module")
def frames(sf):
    return pd.read_parquet(f"{sf}/feed_frames.parquet")


def frame_entries(frames):
    """(frame_id, pos, entry object) for every element of a frame's top-level data array."""
    out = []
    for fid, text in zip(frames["frame_id"], frames["value"]):
        try:
            obj = json.loads(text, parse_float=Decimal, parse_int=Decimal) if text is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("data"), list):
            out += [(int(fid), i, e) for i, e in enumerate(obj["data"])]
    return out


def canonical(value):
    """A JSON value in a form where key order, spacing and number spelling do not matter."""
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(canonical(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return Decimal(repr(value)).normalize()
    return value


def _number(d):
    # Decimal back to a JSON number with its original spelling
    return int(d) if d == d.to_integral_value() and "." not in str(d) and "E" not in str(d).upper() else float(d)


def parsed_row(t):
    return tuple(_norm(t[c]) for c in COLS)


def test_topic_parse_jobs(spark, sf, messages):
    want = Counter()
    for p, o, v in zip(messages["partition"], messages["offset"], messages["value"]):
        t = brute.parse_message_bytes(v)
        want[(int(p), int(o)) + parsed_row(t) + (None if t["timestamp"] is not None else "null_key:timestamp",)] += 1
    for job in (streams.stream_ingest_job, feed.topic_backfill_job, steps.parse_trade_job):
        got = Counter(tuple(_norm(x) for x in r) for r in job(spark, sf).collect())
        assert got == want, job.__name__


def test_feed_to_topic(spark, sf, frames):
    want = Counter((f, p, canonical(e)) for f, p, e in frame_entries(frames))
    rows = feed.feed_to_topic_job(spark, sf).collect()
    got = Counter((r["frame_id"], r["pos"], canonical(json.loads(r["value"], parse_float=Decimal, parse_int=Decimal))) for r in rows)
    assert got == want


def test_stream_feed_ingest(spark, sf, frames):
    want = Counter()
    for f, p, e in frame_entries(frames):
        t = brute.parse_trade_text(json.dumps(e, default=_number))
        want[(f, p) + parsed_row(t) + (None if t["timestamp"] is not None else "null_key:timestamp",)] += 1
    got = Counter(tuple(_norm(x) for x in r) for r in streams.stream_feed_ingest_job(spark, sf).collect())
    assert got == want


def _subscribed(sf):
    cfg = pd.read_parquet(f"{sf}/sub_configs.parquet")
    body = cfg.loc[cfg["config_id"] == 1, "body"].iloc[0]
    return {s for s in json.loads(body)["currencies"] if isinstance(s, str)}


def _report(trades_iter, symbols):
    groups = {}
    for ts, sym, size in trades_iter:
        hour = None if ts is None else ts[:13]
        if sym in symbols and hour is not None and "2025-02-07T06" <= hour < "2025-02-07T12":
            g = groups.setdefault((sym, hour), [0, None])
            g[0] += 1
            if size is not None:
                g[1] = (g[1] or 0) + size
    return Counter((s, h, n, v) for (s, h), (n, v) in groups.items())


def test_end_to_end_reports(spark, sf, messages, frames):
    symbols = _subscribed(sf)
    topic = (brute.parse_message_bytes(v) for v in messages["value"])
    want = _report(((t["timestamp"], t["symbol"], t["size"]) for t in topic), symbols)
    got = Counter(map(tuple, reports.topic_to_report_job(spark, sf, as_of=AS_OF).collect()))
    assert got == want
    entries = (brute.parse_trade_text(json.dumps(e, default=_number)) for _, _, e in frame_entries(frames))
    want = _report(((t["timestamp"], t["symbol"], t["size"]) for t in entries), symbols)
    assert Counter(map(tuple, reports.feed_to_report_job(spark, sf, as_of=AS_OF).collect())) == want


def test_keyed_upsert_sink(spark, sf, messages):
    stored = pq.read_table(f"{sf}/stored_trades.parquet").to_pylist()
    table = {row["timestamp"]: tuple(_norm(row[c]) for c in COLS) for row in stored}
    order = sorted(zip(messages["timestamp"], messages["partition"], messages["offset"], messages["value"]), key=lambda m: (m[0], m[1], m[2]))
    for _, _, _, v in order:
        t = brute.parse_message_bytes(v)
        g = t["grossvalue"]
        if t["timestamp"] is None or (g is not None and not -(2**31) <= g < 2**31):
            continue
        table[t["timestamp"]] = parsed_row(t)
    want = Counter(table.values())
    got = Counter(tuple(_norm(x) for x in r) for r in streams.keyed_upsert_sink_job(spark, sf).collect())
    assert got == want


def test_trade_log_to_topic_round_trip(spark, sf):
    log = pq.read_table(f"{sf}/trade_log.parquet").to_pylist()
    want = Counter(tuple(_norm(row[c]) for c in COLS) for row in log)
    values = [r["value"] for r in feed.trade_log_to_topic_job(spark, sf).collect()]
    assert all(set(json.loads(v)) == set(brute.FIELDS) for v in values)
    got = Counter(parsed_row(brute.parse_trade_text(v)) for v in values)
    assert got == want


def test_windowed_rollups(spark, sf, messages):
    log = pd.read_parquet(f"{sf}/trade_log.parquet")
    size = [None if pd.isna(z) else int(z) for z in log["size"]]
    rows = list(zip(log["written_at"], log["timestamp"], log["symbol"], size))
    want = Counter((s, w.astimezone(timezone.utc).replace(tzinfo=None), n, v) for s, w, n, v in brute.window_rollup(rows))
    got = Counter((r["symbol"], r["window_start"], r["num_transactions"], r["total_volume"]) for r in streams.stream_hourly_rollup_job(spark, sf).collect())
    assert got == want
    rows = []
    for b, p, o, v in zip(messages["timestamp"], messages["partition"], messages["offset"], messages["value"]):
        t = brute.parse_message_bytes(v)
        rows.append(((b, int(p), int(o)), t["timestamp"], t["symbol"], t["size"]))
    want = Counter((s, w.astimezone(timezone.utc).replace(tzinfo=None), n, v) for s, w, n, v in brute.window_rollup(rows))
    got = Counter((r["symbol"], r["window_start"], r["num_transactions"], r["total_volume"]) for r in streams.stream_topic_hourly_rollup_job(spark, sf).collect())
    assert got == want


def test_adhoc_summary(spark, sf):
    log = pd.read_parquet(f"{sf}/trade_log.parquet")
    got = {(r["symbol"], r["side"]): r for r in trades.adhoc_trade_query_job(spark, sf).collect()}
    for (sym, side), g in log.groupby(["symbol", "side"], dropna=False):
        r = got[(None if pd.isna(sym) else sym, None if pd.isna(side) else side)]
        assert r["num_trades"] == len(g)
        assert r["total_volume"] == (None if g["size"].isna().all() else int(g["size"].sum()))


def test_single_step_jobs(spark, sf, messages, frames):
    # Topic source: one field per message.
    want = Counter((int(p), int(o), brute.parse_message_bytes(v)["symbol"]) for p, o, v in zip(messages["partition"], messages["offset"], messages["value"]))
    assert Counter(map(tuple, steps.topic_source_job(spark, sf).collect())) == want
    # Decoded values: UTF-8 with replacement characters.
    want = Counter((int(p), int(o), None if v is None else bytes(v).decode("utf-8", errors="replace")) for p, o, v in zip(messages["partition"], messages["offset"], messages["value"]))
    assert Counter(map(tuple, steps.decode_value_job(spark, sf).collect())) == want
    # Flattened trades.
    want = Counter((int(p), int(o)) + parsed_row(brute.parse_message_bytes(v)) for p, o, v in zip(messages["partition"], messages["offset"], messages["value"]))
    assert Counter(tuple(_norm(x) for x in r) for r in steps.flatten_trade_job(spark, sf).collect()) == want
    # Exploded frame entries with their symbols.
    want = Counter((f, p, brute.parse_trade_text(json.dumps(e, default=_number))["symbol"]) for f, p, e in frame_entries(frames))
    assert Counter(map(tuple, steps.explode_trades_job(spark, sf).collect())) == want
    # Publishing the log and parsing it back gives the log's ten fields.
    log = pq.read_table(f"{sf}/trade_log.parquet").to_pylist()
    want = Counter(tuple(_norm(row[c]) for c in COLS) for row in log)
    assert Counter(tuple(_norm(x) for x in r) for r in steps.topic_publish_job(spark, sf).collect()) == want
    encoded = Counter(parsed_row(brute.parse_trade_text(r["value"])) for r in steps.encode_trade_job(spark, sf).collect())
    assert encoded == want


def test_refresh_loop_appends_each_run(spark, sf):
    from datetime import datetime, timedelta, timezone

    from tradeflow.plans.rollups import run_schedule, seed_store
    from tradeflow.session import work_dir
    from tradeflow.sources.rollup_store import scan_rollup
    from tradeflow.sources.tables import read_table

    store = work_dir(spark, "loop-test") + "/rollup"
    seed_store(spark, sf, store)
    start = datetime(2025, 2, 7, 12, 30, tzinfo=timezone.utc)
    ticks = iter([start, start + timedelta(minutes=20), start + timedelta(minutes=40)])
    runs = run_schedule(spark, lambda: read_table(spark, sf, "trade_log"), store, 0, runs=3, clock=lambda: next(ticks), sleep=lambda s: None)
    seed = pq.read_table(f"{sf}/hour_rollups.parquet").select(["symbol", "hour", "num_transactions", "total_volume"])
    want = Counter(tuple(d.values()) for d in seed.to_pylist())
    log = pq.read_table(f"{sf}/trade_log.parquet").to_pylist()
    for run in runs:
        groups = {}
        for row in log:
            ts = row["timestamp"]
            if ts is not None and run.lo <= ts < run.hi:
                g = groups.setdefault((row["symbol"], ts[:13]), [0, None])
                g[0] += 1
                if row["size"] is not None:
                    g[1] = (g[1] or 0) + row["size"]
        want += Counter((s, h, n, v) for (s, h), (n, v) in groups.items())
    assert Counter(map(tuple, scan_rollup(spark, store).collect())) == want


def test_subscription_config_check(spark, sf):
    want = {}
    for row in pq.read_table(f"{sf}/sub_configs.parquet").to_pylist():
        try:
            body = json.loads(row["body"])
        except ValueError:
            want[row["config_id"]] = (0, "invalid_json")
            continue
        if not isinstance(body, dict) or "currencies" not in body:
            want[row["config_id"]] = (0, "no_currencies")
        elif not isinstance(body["currencies"], list):
            want[row["config_id"]] = (0, "currencies_not_a_list")
        else:
            want[row["config_id"]] = (len({s for s in body["currencies"] if isinstance(s, str)}), None)
    got = {r["config_id"]: (r["num_symbols"], r["problem"]) for r in reports.subscription_config_check_job(spark, sf).collect()}
    assert got == want
