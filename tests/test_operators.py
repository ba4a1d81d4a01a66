"""Operators on small rows built here, with nulls, repeats and colliding keys."""

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tradeflow.operators.audit import key_collisions, late_trades, rollup_gaps
from tradeflow.operators.rollup import completed_hours, hourly_rollup, preview, row_count
from tradeflow.operators.subscriptions import config_status, filter_symbols, subscription_symbols, symbols_of
from tradeflow.operators.trades import latest_per_key, with_reject_reason

LOG_DDL = (
    "timestamp string, symbol string, side string, size int, price float, tickdirection string, "
    "grossvalue bigint, homenotional float, foreignnotional float, trdtype string, written_at timestamp"
)


def trade(ts, symbol="ABCUSD", size=1, grossvalue=10, written_at=datetime(2025, 2, 1, 0, 0), side="Buy"):
    return (ts, symbol, side, size, 1.0, "Up", grossvalue, 1.0, 1.0, "Regular", written_at)


def test_hourly_rollup_counts_null_sizes_and_null_keys(spark):
    rows = [
        trade("2025-02-01T04:10:00.000Z", size=5),
        trade("2025-02-01T04:20:00.000Z", size=None),
        trade("2025-02-01T05:00:00.000Z", size=None),
        trade(None, size=3),
        trade("2025-02-01T04:30:00.000Z", symbol=None, size=2),
    ]
    got = {(r["symbol"], r["hour"]): (r["num_transactions"], r["total_volume"]) for r in hourly_rollup(spark.createDataFrame(rows, LOG_DDL)).collect()}
    assert got == {
        ("ABCUSD", "2025-02-01T04"): (2, 5),
        ("ABCUSD", "2025-02-01T05"): (1, None),
        ("ABCUSD", None): (1, 3),
        (None, "2025-02-01T04"): (1, 2),
    }


def test_completed_hours_edges(spark):
    df = spark.createDataFrame([(h,) for h in ["2024-01-15T05", "2024-01-15T06", "2024-01-15T11", "2024-01-15T12", "2024-01-15 07", None]], "hour string")
    kept = sorted(r["hour"] for r in completed_hours(df, "2024-01-15T06", "2024-01-15T12").collect())
    assert kept == ["2024-01-15T06", "2024-01-15T11"]


def test_reject_reasons_and_narrowing(spark):
    rows = [trade(None), trade("a", grossvalue=2147483647), trade("b", grossvalue=2147483648), trade("c", grossvalue=None), trade("d", grossvalue=-2147483649)]
    got = {r["timestamp"]: (r["grossvalue"], r["reject_reason"]) for r in with_reject_reason(spark.createDataFrame(rows, LOG_DDL)).collect()}
    assert got == {
        None: (10, "null_key:timestamp"),
        "a": (2147483647, None),
        "b": (None, "cast:grossvalue"),
        "c": (None, None),
        "d": (None, "cast:grossvalue"),
    }


def test_latest_per_key_keeps_last_arrival_across_symbols(spark):
    rows = [
        trade("t1", symbol="AAA", written_at=datetime(2025, 2, 1, 0, 0)),
        trade("t1", symbol="BBB", written_at=datetime(2025, 2, 1, 0, 5)),
        trade("t2", symbol="AAA", written_at=datetime(2025, 2, 1, 0, 0)),
        trade("t2", symbol="AAA", written_at=datetime(2025, 2, 1, 0, 0)),
        trade("", symbol="CCC"),
    ]
    got = {r["timestamp"]: r["symbol"] for r in latest_per_key(spark.createDataFrame(rows, LOG_DDL), ["written_at"]).collect()}
    assert got == {"t1": "BBB", "t2": "AAA", "": "CCC"}


# Made-up subscription configs, including broken bodies.
CONFIGS = [
    (1, "a", '{"currencies": ["AAA", "BBB", "AAA"]}'),
    (2, "b", '{\n  "currencies": [" aaa ", 5, null, ["x"], "CCC"]\n}'),
    (3, "c", '{"currencies": ["AAA",'),
    (4, "d", '{"symbols": ["AAA"]}'),
    (5, "e", '{"currencies": "AAA"}'),
    (6, "f", '{"currencies": []}'),
    (7, "g", "not json"),
]


def configs(spark):
    return spark.createDataFrame([(i, n, b, datetime(2025, 1, 1)) for i, n, b in CONFIGS], "config_id bigint, name string, body string, updated_at timestamp")


def test_subscription_symbols(spark):
    got = sorted(map(tuple, subscription_symbols(configs(spark)).collect()))
    assert got == [(1, "AAA"), (1, "BBB"), (2, " aaa "), (2, "CCC")]
    problems = {r["config_id"]: r["problem"] for r in config_status(configs(spark)).collect()}
    assert problems == {1: None, 2: None, 3: "invalid_json", 4: "no_currencies", 5: "currencies_not_a_list", 6: None, 7: "invalid_json"}


def test_filter_symbols_exact_and_empty(spark):
    rows = [trade("t", symbol=s) for s in ["AAA", "aaa", "AAA ", None, "BBB", "AAA"]]
    df = spark.createDataFrame(rows, LOG_DDL)
    kept = Counter(r["symbol"] for r in filter_symbols(df, symbols_of(configs(spark), 1)).collect())
    assert kept == Counter({"AAA": 2, "BBB": 1})
    assert filter_symbols(df, symbols_of(configs(spark), 6)).count() == 0
    assert filter_symbols(df, symbols_of(configs(spark), 99)).count() == 0


def test_key_collisions(spark):
    rows = [
        trade("t1", symbol="AAA"),
        trade("t1", symbol="AAA", written_at=datetime(2025, 2, 2)),
        trade("t1", symbol="BBB"),
        trade("t2", symbol="AAA", size=None),
        trade("t2", symbol="AAA", size=None),
        trade("t3", symbol=None, size=1),
        trade("t3", symbol=None, size=2),
        trade(None, symbol="AAA", size=1),
        trade(None, symbol="AAA", size=2),
    ]
    got = {r["timestamp"]: (r["num_rows"], r["num_trades"], r["num_symbols"]) for r in key_collisions(spark.createDataFrame(rows, LOG_DDL)).collect()}
    assert got == {"t1": (3, 2, 2), "t3": (2, 2, 0)}


def test_late_trades(spark):
    rows = [
        trade("2025-02-01T04:00:00.000Z", written_at=datetime(2025, 2, 1, 5, 0, 0)),
        trade("2025-02-01T04:00:00.000Z", written_at=datetime(2025, 2, 1, 5, 0, 1)),
        trade("2025-02-01T06:00:00+02:00", written_at=datetime(2025, 2, 1, 5, 30)),
        trade("junk", written_at=datetime(2025, 2, 9)),
    ]
    got = {(r["symbol"], r["hour"]): (r["num_rows"], r["late_rows"]) for r in late_trades(spark.createDataFrame(rows, LOG_DDL)).collect()}
    assert got == {("ABCUSD", "2025-02-01T04"): (2, 1), ("ABCUSD", "2025-02-01T06"): (1, 1), ("ABCUSD", "junk"): (1, 0)}


def test_rollup_gaps_match_null_keys(spark):
    stored = spark.createDataFrame(
        [("AAA", "2025-02-01T04", 3, 3), ("AAA", "2025-02-01T04", 1, 1), (None, "2025-02-01T05", 2, None), ("BBB", None, 1, 1)],
        "symbol string, hour string, num_transactions bigint, total_volume bigint",
    )
    log = spark.createDataFrame([trade("2025-02-01T04:00:00Z", symbol="AAA")] * 4 + [trade("2025-02-01T05:00:00Z", symbol=None), trade("2025-02-01T06:00:00Z")], LOG_DDL)
    got = {(r["symbol"], r["hour"]): (r["stored_rows"], r["stored_max"], r["log_count"]) for r in rollup_gaps(stored, log).collect()}
    assert got == {
        ("AAA", "2025-02-01T04"): (2, 3, 4),
        (None, "2025-02-01T05"): (1, 2, 1),
        ("BBB", None): (1, 1, None),
        ("ABCUSD", "2025-02-01T06"): (None, None, 1),
    }


def test_preview_and_row_count(spark):
    df = spark.createDataFrame([(f"{i:03d}",) for i in range(50, 0, -1)], "doc_id string")
    assert [r["doc_id"] for r in preview(df, 3, [F.col("doc_id")]).collect()] == ["001", "002", "003"]
    assert row_count(df.filter("false")).first()["num_records"] == 0


def test_repeated_messages_with_a_hot_value(spark):
    from tradeflow.operators.audit import repeated_messages

    t0 = datetime(2025, 2, 1)
    hot = bytearray(b'{"timestamp":"t"}')
    rows = [(None, hot, "x", p, o, t0 + timedelta(seconds=o), 0) for p in range(3) for o in range(20)]
    rows += [(None, bytearray(b"once"), "x", 0, 100, t0, 0), (None, None, "x", 0, 101, t0, 0), (None, None, "x", 0, 102, t0, 0)]
    rows += [(None, bytearray(b"twice"), "x", 1, 100, t0 + timedelta(seconds=5), 0), (None, bytearray(b"twice"), "x", 0, 103, t0 + timedelta(seconds=9), 0)]
    from tradeflow.schemas import MESSAGE_SCHEMA

    got = repeated_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    firsts = {(r["partition"], r["offset"]): (r["first_partition"], r["first_offset"]) for r in got}
    assert len(got) == 60 - 1 + 1
    assert all(v == (0, 0) for k, v in firsts.items() if k != (0, 103))
    assert firsts[(0, 103)] == (1, 100)
    assert [r["delay_seconds"] for r in got if r["offset"] == 103] == [4.0]


def test_flag_configs_counts_each_problem(spark):
    from tradeflow.plans.reports import flag_configs

    assert flag_configs(configs(spark)) == {"invalid_json": 2, "no_currencies": 1, "currencies_not_a_list": 1}


def test_conform_to_a_narrower_schema(spark):
    from pyspark.sql import types as T

    from tradeflow.operators.trades import conform

    df = spark.createDataFrame([("a", 1, 5), (None, 2**40, 1), ("b", 2**40, 2**35), ("c", None, 7)], "k string, g bigint, h bigint")
    target = T.StructType([T.StructField("k", T.StringType()), T.StructField("g", T.IntegerType()), T.StructField("h", T.IntegerType())])
    got = sorted(map(tuple, conform(df, target, key=("k",)).collect()), key=str)
    assert got == sorted([("a", 1, 5, None), (None, None, 1, "null_key:k"), ("b", None, None, "cast:g"), ("c", None, 7, None)], key=str)


def test_config_that_is_valid_json_but_not_an_object(spark):
    df = spark.createDataFrame([(1, "a", '["AAA"]', datetime(2025, 1, 1)), (2, "b", '"AAA"', datetime(2025, 1, 1))], "config_id bigint, name string, body string, updated_at timestamp")
    assert {r["config_id"]: r["problem"] for r in config_status(df).collect()} == {1: "no_currencies", 2: "no_currencies"}
    assert subscription_symbols(df).count() == 0
