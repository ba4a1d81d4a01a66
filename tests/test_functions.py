"""Column functions on small rows built here, including malformed and edge rows."""

import json

import pytest
from pyspark.sql import functions as F

from tests import brute
from tradeflow.functions.json import data_entries, data_entry_count, decode_value, has_data_key, parse_trade
from tradeflow.functions.timekeys import event_time, hour_key, hours_between, as_utc, report_bounds_text, trailing_bounds_text
from tradeflow.operators.trades import trailing_range
from tradeflow.schemas import TRADE_COLUMNS

# Made-up trade texts for the tests, covering the documented malformed shapes.
TRADE_TEXTS = [
    '{"timestamp":"2024-01-15T11:45:00.000Z","symbol":"XBTUSD","side":"Buy","size":100,"price":42000.5,'
    '"tickDirection":"Up","grossValue":238000,"homeNotional":0.125,"foreignNotional":100.0,"trdType":"Regular"}',
    '{"timestamp":"t","symbol":"X","size":"7","price":1,"grossValue":1}',
    '{"timestamp":"t","symbol":"X","size":1.5,"price":"1.5","grossValue":1.0}',
    '{"timestamp":"t","symbol":"X","size":3000000000,"grossvalue":5,"trdMatchID":"abc"}',
    '{"timestamp":"t","symbol":"X","size":7',
    '[{"timestamp":"t","symbol":"X"}]',
    "",
    None,
    "null",
    '"text"',
    '{"timestamp":null,"side":"Sell","size":null}',
    '{"grossValue":9223372036854775807,"size":-2147483648,"price":-0.0}',
]


def test_parse_trade_matches_plain_python_rules(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TRADE_TEXTS)], "i int, t string")
    got = df.select("i", parse_trade(F.col("t")).alias("p")).select("i", *[F.col("p." + c).alias(c.lower()) for c in brute.FIELDS])
    rows = {r["i"]: r for r in got.collect()}
    for i, text in enumerate(TRADE_TEXTS):
        want = brute.parse_trade_text(text)
        have = rows[i].asDict()
        for c in TRADE_COLUMNS:
            assert have[c] == pytest.approx(want[c]) if isinstance(want[c], float) else have[c] == want[c], (text, c)


def test_size_errors_null_only_that_field(spark):
    df = spark.createDataFrame([('{"timestamp":"t","symbol":"X","size":"7"}',)], "t string")
    r = df.select(parse_trade(F.col("t")).alias("p")).select("p.*").first()
    assert r["size"] is None and r["timestamp"] == "t" and r["symbol"] == "X"


def test_decode_replaces_invalid_utf8(spark):
    df = spark.createDataFrame([(bytearray(b'{"symbol":"A\x80B"}'),)], "v binary")
    text = df.select(decode_value(F.col("v")).alias("s")).first()["s"]
    assert text == '{"symbol":"A�B"}'


def test_encode_then_parse_is_identity_and_keeps_nulls(spark):
    rows = [
        ("2025-02-01T00:00:00.000Z", "ABCUSD", "Buy", 5, 1.5, "Up", 3_000_000_000, 0.25, 7.5, "Regular"),
        (None, None, None, None, None, None, None, None, None, None),
        (" 2025-02-01 00:00:00", "abcusd ", "Sell", -1, -2.0, "ZeroDown", -5, None, 0.0, "Block"),
    ]
    schema = "timestamp string, symbol string, side string, size int, price float, tickdirection string, grossvalue bigint, homenotional float, foreignnotional float, trdtype string"
    df = spark.createDataFrame(rows, schema)
    from tradeflow.plans.feed import trades_to_messages

    msgs = trades_to_messages(df)
    texts = [r["value"] for r in msgs.collect()]
    assert all(set(json.loads(t)) == {n for n in brute.FIELDS} for t in texts)
    back = msgs.select(parse_trade(F.col("value")).alias("p")).select(*[F.col("p." + n).alias(n.lower()) for n in brute.FIELDS])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


# Made-up socket frames.
FRAMES = [
    (1, '{"table":"trade","action":"insert","data":[{"a":1,"extra":"x"},{"b":1e-7}]}', 2),
    (2, '{"data":[]}', 0),
    (3, '{"data":null}', 0),
    (4, '{"data":{"a":1}}', 0),
    (5, '{"info":"Welcome"}', None),
    (6, '{"table":"trade","data":[{"a":1}', None),
    (7, None, None),
    (8, '[{"data":[1]}]', None),
    (9, '{"data":["s", 2, null]}', 3),
    (10, '{"data":"str"}', 0),
]


def test_frame_functions(spark):
    df = spark.createDataFrame([(i, v) for i, v, _ in FRAMES], "frame_id bigint, value string")
    got = {
        r["frame_id"]: (r["k"], r["n"], r["e"])
        for r in df.select(
            "frame_id",
            has_data_key(F.col("value")).alias("k"),
            data_entry_count(F.col("value")).alias("n"),
            data_entries(F.col("value")).alias("e"),
        ).collect()
    }
    for i, _, n in FRAMES:
        assert got[i][1] == n, i
        assert got[i][0] == (n is not None), i
    assert [json.loads(e) for e in got[1][2]] == [{"a": 1, "extra": "x"}, {"b": 1e-7}]
    assert [json.loads(e) for e in got[9][2]] == ["s", 2, None]
    assert got[2][2] == [] and got[3][2] is None and got[5][2] is None


@pytest.mark.parametrize(
    "text",
    [
        "2025-02-01T04:10:00.123Z",
        " 2025-02-01 04:10:00 ",
        "2025-02-01T04:10:00.123456+00:00",
        "2025-02-01T06:10:00+02:00",
        "2025-02-01T04:10:00",
        "",
        "2025-02-01",
        "yesterday",
        None,
    ],
)
def test_event_time(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.unix_micros(event_time(F.col("t"))).alias("us")).first()["us"]
    want = brute.event_time(text)
    assert got == (None if want is None else int(want.timestamp() * 1_000_000))


def test_bounds_text():
    assert report_bounds_text("2024-01-01T02:10:00Z") == ("2023-12-31T20", "2024-01-01T02")
    assert trailing_bounds_text("2025-02-07T12:30:00Z") == ("2025-02-07T11:30:00+00:00", "2025-02-07T12:30:00+00:00")
    assert trailing_bounds_text("2025-02-07T12:30:00.5Z")[1] == "2025-02-07T12:30:00.500000+00:00"
    assert trailing_bounds_text("2025-02-07T12:30:00Z", floor_lower=True)[0] == "2025-02-07T11:00:00+00:00"
    assert hours_between(as_utc("2025-02-07T11:00:00Z"), as_utc("2025-02-07T12:30:00Z")) == ["2025-02-07T11", "2025-02-07T12"]


def test_trailing_range_edges(spark):
    ts = ["2024-01-15T11:29:59.999Z", "2024-01-15T11:30:00.000Z", "2024-01-15T12:29:59.999Z", "2024-01-15T12:30:00.000Z", None]
    df = spark.createDataFrame([(t,) for t in ts], "timestamp string")
    lo, hi = trailing_bounds_text("2024-01-15T12:30:00Z")
    kept = [r["timestamp"] for r in trailing_range(df, lo, hi).collect()]
    assert sorted(kept) == ["2024-01-15T11:30:00.000Z", "2024-01-15T12:29:59.999Z"]


def test_hour_key(spark):
    df = spark.createDataFrame([("2025-02-01T04:10:00Z",), ("",), (None,), ("2025-02-01 04",)], "t string")
    assert [r[0] for r in df.select(hour_key(F.col("t"))).collect()] == ["2025-02-01T04", "", None, "2025-02-01 04"]


def test_column_bounds_match_literal_bounds(spark):
    from datetime import datetime, timezone

    from tradeflow.functions.timekeys import report_bounds, trailing_bounds

    instants = [datetime(2024, 1, 1, 2, 10, tzinfo=timezone.utc), datetime(2025, 2, 7, 12, 30, 0, 250000, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    tl, th = trailing_bounds(F.col("t"))
    rl, rh = report_bounds(F.col("t"))
    got = [tuple(r) for r in df.select(tl, th, rl, rh).collect()]
    want = [trailing_bounds_text(t) + report_bounds_text(t) for t in instants]
    assert got == want
