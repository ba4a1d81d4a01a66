"""Properties over generated rows: round trips, conservation of counts, order independence."""

import tempfile
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeflow.functions.json import parse_trade
from tradeflow.operators.rollup import hourly_rollup
from tradeflow.plans.feed import trades_to_messages
from tradeflow.sources.keyed_table import init_keyed_table, merge_into_keyed_table, read_keyed_table

TRADE_DDL = (
    "timestamp string, symbol string, side string, size int, price float, tickdirection string, "
    "grossvalue bigint, homenotional float, foreignnotional float, trdtype string"
)
FIELDS = ["timestamp", "symbol", "side", "size", "price", "tickDirection", "grossValue", "homeNotional", "foreignNotional", "trdType"]

text = st.one_of(st.none(), st.text(max_size=12))
f32 = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32))
trade = st.tuples(
    st.one_of(st.none(), st.sampled_from(["2025-02-01T00:00:00.000Z", "2025-02-01T01:30:00.000Z", " 2025-02-01 02:00:00", ""])),
    text,
    text,
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    f32,
    text,
    st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    f32,
    f32,
    text,
)
def _as_float32(row):
    return tuple(float(np.float32(v)) if isinstance(v, float) else v for v in row)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(trade, max_size=12))
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, TRADE_DDL)
    back = trades_to_messages(df).select(parse_trade(F.col("value")).alias("p")).select(
        *[F.col("p." + n).alias(n.lower()) for n in FIELDS]
    )
    assert Counter(map(_as_float32, back.collect())) == Counter(map(_as_float32, df.collect()))


@SETTINGS
@given(rows=st.lists(trade, max_size=20))
def test_rollup_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, TRADE_DDL)
    out = hourly_rollup(df).collect()
    assert sum(r["num_transactions"] for r in out) == len(rows)
    sizes = [r[3] for r in rows if r[3] is not None]
    total = sum(r["total_volume"] for r in out if r["total_volume"] is not None)
    assert total == sum(sizes)


update = st.tuples(st.sampled_from(["k1", "k2", "k3", "", " k1"]), st.sampled_from(["AAA", "BBB", None]), st.integers(0, 50))


@SETTINGS
@given(first=st.lists(update, max_size=6), second=st.lists(update, max_size=6))
def test_keyed_merge_ignores_batch_order(spark, first, second):
    ddl = TRADE_DDL.replace("grossvalue bigint", "grossvalue int") + ", arrived_at timestamp, arrival_partition int, arrival_offset bigint"
    t0 = datetime(2025, 2, 1)

    def batch(rows, start):
        data = [(k, s, None, None, None, None, None, None, None, None, t0 + timedelta(seconds=sec), 0, start + i) for i, (k, s, sec) in enumerate(rows)]
        return spark.createDataFrame(data, ddl)

    base = spark.createDataFrame([("k1", "OLD", None, None, None, None, None, None, None, None)], TRADE_DDL.replace("grossvalue bigint", "grossvalue int"))
    results = []
    for order in ((first, second), (second, first)):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
        init_keyed_table(base, path)
        offsets = {id(first): 0, id(second): 100}
        for rows in order:
            merge_into_keyed_table(spark, path, batch(rows, offsets[id(rows)]))
        results.append(Counter(map(tuple, read_keyed_table(spark, path).collect())))
    assert results[0] == results[1]
