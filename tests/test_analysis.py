"""Price bars, trade history, latest prices, delays and unreadable inputs on the given tables, against plain Python."""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from statistics import correlation

from pyspark.sql import functions as F

from tradeflow.functions.json import data_entry_count, decode_value, parse_trade
from tradeflow.functions.timekeys import event_time
from tradeflow.plans import analysis
from tradeflow.schemas import TRADE_COLUMNS
from tradeflow.session import configure
from tradeflow.sources.tables import read_table


def timed_log(spark, data_dir):
    return [r.asDict() for r in read_table(spark, data_dir, "trade_log").withColumn("at", event_time(F.col("timestamp"))).collect()]


def test_price_bars(spark, sf_tiny):
    bars = defaultdict(list)
    for r in timed_log(spark, sf_tiny):
        if r["at"] and r["symbol"] is not None and r["price"] is not None and not math.isnan(r["price"]):
            bars[r["symbol"], r["at"].replace(second=0, microsecond=0)].append((r["at"], r["written_at"], r["price"], r["size"]))
    expected = set()
    for key, rows in bars.items():
        rows.sort(key=lambda x: x[:3])
        prices, sizes = [x[2] for x in rows], [x[3] for x in rows if x[3] is not None]
        expected.add((*key, prices[0], max(prices), min(prices), prices[-1], len(rows), sum(sizes) if sizes else None))
    assert {tuple(r) for r in analysis.price_bars_job(spark, sf_tiny).collect()} == expected


def test_trade_history(spark, sf_tiny):
    found, rejected = defaultdict(list), 0
    for r in timed_log(spark, sf_tiny):
        symbol = (r["symbol"] or "").strip(" ").upper()
        if not r["at"] or not symbol:
            rejected += 1
            continue
        found[r["at"], symbol, *(r[c] for c in TRADE_COLUMNS if c not in ("timestamp", "symbol"))].append(r["written_at"])
    assert rejected
    rows = analysis.trade_history_job(spark, sf_tiny).collect()
    assert {tuple(r) for r in rows} == {(*k, min(v), len(v)) for k, v in found.items()} and len(rows) == len(found)


def test_latest_prices_do_not_depend_on_batches(spark, sf_tiny, scratch):
    from tradeflow.plans.streams import drain
    from tradeflow.streaming.prices import latest_price_stream, read_latest_prices

    messages = read_table(spark, sf_tiny, "trade_messages")
    parsed = messages.select("timestamp", "partition", "offset", parse_trade(decode_value(F.col("value"))).alias("t")).withColumn("at", event_time(F.col("t.timestamp")))
    best = {}
    for r in parsed.collect():
        if r["at"] and r["t"]["symbol"] is not None and r["t"]["price"] is not None:
            order = (r["at"], r["timestamp"], r["partition"], r["offset"])
            best[r["t"]["symbol"]] = max(best.get(r["t"]["symbol"], ((r["at"].min,),)), (order, (r["at"], r["t"]["price"], r["t"]["side"], r["t"]["size"])), key=lambda x: x[0])
    expected = {(s, *row) for s, (_, row) in best.items()}
    assert {tuple(r) for r in analysis.stream_latest_prices_job(spark, sf_tiny).collect()} == expected
    messages.repartition(5).write.parquet(scratch + "/topic")
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(scratch + "/topic")
    drain(latest_price_stream(stream, scratch + "/prices", scratch + "/checkpoint"))
    assert {tuple(r) for r in read_latest_prices(spark, scratch + "/prices").collect()} == expected


def test_stage_latency_quantiles(spark, sf_tiny):
    delays = defaultdict(list)
    for r in timed_log(spark, sf_tiny):
        if r["at"]:
            delays[r["at"].replace(minute=0, second=0, microsecond=0)].append((r["written_at"] - r["at"]).total_seconds())
    rows = analysis.stage_latency_report_job(spark, sf_tiny).collect()
    assert {r["stage"] for r in rows} == {"feed", "topic", "log"}
    log = {r["hour_start"]: r for r in rows if r["stage"] == "log"}
    assert log.keys() == delays.keys()
    for hour, found in delays.items():
        found.sort()
        at = lambda q: found[max(0, math.ceil(q * len(found) - 1e-9) - 1)]
        assert log[hour]["num_transactions"] == len(found)
        assert at(0.495) <= log[hour]["median_delay"] <= at(0.505) and at(0.985) <= log[hour]["p99_delay"] <= at(0.995)


def reason_of(text, frame):
    def no_constant(_):
        raise ValueError

    if text is None:
        return "null"
    try:
        value = json.loads(text, parse_constant=no_constant)
    except ValueError:
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"
    return "data_not_array" if frame and "data" in value and not isinstance(value["data"], list) else None


def test_unreadable_inputs(spark, sf_tiny):
    expected = set()
    for r in read_table(spark, sf_tiny, "feed_frames").collect():
        if reason := reason_of(r["value"], True):
            expected.add(("feed", r["frame_id"], None, None, reason, r["value"]))
    for r in read_table(spark, sf_tiny, "trade_messages").collect():
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        if reason := reason_of(text, False):
            expected.add(("topic", None, r["partition"], r["offset"], reason, text))
    assert {tuple(r) for r in analysis.unreadable_input_quarantine_job(spark, sf_tiny).collect()} == expected


def test_only_exact_json_is_read(spark):
    configure(spark)
    good = '{"timestamp":"t","symbol":"X","price":1.5}'
    texts = [good, f" {good}\n", good + " x", good + "," + good, good + "]", "{'symbol':'X'}", '{"timestamp":5,"symbol":true,"side":{"a":1},"price":"NaN"}', '{"symbol":"A","symbol":"X"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_trade(F.col("t")).alias("p")).select("p.timestamp", "p.symbol", "p.side", "p.price").collect()
    assert [tuple(r) for r in rows] == [("t", "X", None, 1.5)] * 2 + [(None,) * 4] * 5 + [(None, "X", None, None)]
    frames = ['{"data":[1,2],"a":1,"a":2}', '{"data":[{"b":1,"b":2}]} x', '{"data":[{"b":1,"b":2}]}', '{"data":null}']
    counts = spark.createDataFrame([(t,) for t in frames], "t string").select(data_entry_count(F.col("t"))).collect()
    assert [r[0] for r in counts] == [2, None, 1, 0]


def history_rows(spark, data_dir):
    """Distinct trades with a usable price: symbol to (time, first written, price, side)."""
    found = defaultdict(list)
    for r in timed_log(spark, data_dir):
        symbol = (r["symbol"] or "").strip(" ").upper()
        if r["at"] and symbol and r["price"] is not None and 0 < r["price"] < math.inf:
            found[r["at"], symbol, *(r[c] for c in TRADE_COLUMNS if c not in ("timestamp", "symbol"))].append(r["written_at"])
    trades = defaultdict(list)
    for (at, symbol, side, _, price, *_), written in found.items():
        trades[symbol].append((at, min(written), price, side))
    return trades


def test_price_moves(spark, sf_tiny):
    moves = defaultdict(list)
    for symbol, rows in history_rows(spark, sf_tiny).items():
        rows.sort(key=lambda r: r[:3])
        times = [r[0] for r in rows]
        for at, _, price, side in rows:
            for horizon in (60, 600, 3600):
                end = at + timedelta(seconds=horizon)
                if end <= times[-1]:
                    moves[symbol, side, horizon].append(rows[bisect_right(times, end) - 1][2] / price - 1)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in analysis.price_moves_job(spark, sf_tiny).collect()}
    assert got.keys() == moves.keys()
    for key, found in moves.items():
        assert got[key][0] == len(found) and math.isclose(got[key][1], sum(found) / len(found), rel_tol=1e-9, abs_tol=1e-12)


def test_return_correlations(spark, sf_tiny):
    returns = {}
    for symbol, rows in history_rows(spark, sf_tiny).items():
        closes = {at.replace(minute=0, second=0, microsecond=0): price for at, _, price, _ in sorted(rows, key=lambda r: r[:3])}
        returns[symbol] = {h: math.log(p / closes[h - timedelta(hours=1)]) for h, p in closes.items() if h - timedelta(hours=1) in closes}
    expected = {}
    for a, b in combinations(sorted(returns), 2):
        if hours := returns[a].keys() & returns[b].keys():
            x, y = ([returns[s][h] for h in sorted(hours)] for s in (a, b))
            expected[a, b] = len(hours), correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None
    got = {(r["symbol_a"], r["symbol_b"]): (r["num_hours"], r["correlation"]) for r in analysis.return_correlations_job(spark, sf_tiny).collect()}
    assert got.keys() == expected.keys() and any(r is None for _, r in got.values())
    for key, (hours, r) in expected.items():
        assert got[key][0] == hours and (got[key][1] is r is None or math.isclose(got[key][1], r, abs_tol=1e-9))


def kinds_of(text):
    """Pairs of field and kind of one JSON object, none for other text."""
    names = {str: "string", int: "integer", float: "decimal", bool: "boolean", dict: "object", list: "array", type(None): "null"}

    class Pairs(list):
        pass

    try:
        value = json.loads(text or "", object_pairs_hook=Pairs, parse_constant=lambda _: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None, set()
    return value, {(k, "object" if isinstance(v, Pairs) else names[type(v)]) for k, v in value} if isinstance(value, Pairs) else set()


def test_field_kinds(spark, sf_tiny):
    from tradeflow.operators.audit import field_kinds

    frames, messages = read_table(spark, sf_tiny, "feed_frames"), read_table(spark, sf_tiny, "trade_messages")
    at = datetime(2025, 1, 1)
    # Made up for this test: repeated keys, numbers in unusual forms, an object inside a string, and text after the object.
    odd = ['{"a":1,"a":"1","a":2,"A":1.0,"b":123456789012345678901234567890,"c":1e3,"d":-0,"":{"x":[1]},"e":[],"f":null,"g":false}', '{"z":1} x', '{"z":1},{"z":2}', "[1]", "{}", None]
    messages = messages.unionByName(spark.createDataFrame([(None, t and t.encode(), "t", 0, i, at, 0) for i, t in enumerate(odd)], messages.schema))
    frames = frames.unionByName(spark.createDataFrame([(-1, 1, at, f'{{"data":[{odd[0]},{json.dumps(odd[0])},5,null,[{odd[0]}]]}}'), (-2, 1, at, '{"data":{"z":1}}')], frames.schema))
    seen = defaultdict(list)
    for r in messages.collect():
        for key in kinds_of(None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace"))[1]:
            seen["topic", *key].append(r["timestamp"])
    for r in frames.collect():
        value = kinds_of(r["value"])[0]
        data = dict(value).get("data") if type(value).__name__ == "Pairs" else None
        for entry in data if type(data) is list else []:
            if type(entry).__name__ == "Pairs":
                for key in {(k, next(iter(kinds_of(json.dumps({"k": dict(v) if type(v).__name__ == "Pairs" else v}))[1]))[1]) for k, v in entry}:
                    seen["feed", *key].append(r["received_at"])
    got = [tuple(r) for r in field_kinds(frames, messages).collect()]
    assert set(got) == {(*k, len(v), min(v), max(v)) for k, v in seen.items()} and len(got) == len(seen)
