"""Versions of the keyed trade table against a row-by-row history."""

from collections import Counter
from datetime import datetime, timedelta

from tradeflow.operators.trade_versions import table_as_of, trade_versions
from tradeflow.plans import streams, trades
from tradeflow.schemas import STORED_TRADE_SCHEMA, TRADE_COLUMNS
from tradeflow.sources.tables import read_table
from tradeflow.streaming.upsert import conformed_arrivals


def history(stored, arrivals):
    """Versions by key: the ten fields, version, valid_from, valid_to."""
    found = {r[0]: [[*r, 1, None, None]] for r in stored}
    for *trade, at, _, _ in sorted(arrivals, key=lambda r: r[10:]):
        known = found.setdefault(trade[0], [])
        if not known or known[-1][:10] != trade:
            if known:
                known[-1][-1] = at
            known.append([*trade, len(known) + 1, at, None])
    return Counter(tuple(r) for rows in found.values() for r in rows)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_versions_of_the_topic(spark, sf_tiny):
    stored = read_table(spark, sf_tiny, "stored_trades").select(*TRADE_COLUMNS)
    accepted = conformed_arrivals(read_table(spark, sf_tiny, "trade_messages")).where("reject_reason IS NULL").drop("reject_reason")
    versions = trades.trade_versions_job(spark, sf_tiny).cache()
    assert rows(versions) == history(map(tuple, stored.collect()), map(tuple, accepted.collect()))
    assert rows(versions.where("valid_to IS NULL").select(*TRADE_COLUMNS)) == rows(streams.keyed_upsert_sink_job(spark, sf_tiny))
    assert rows(table_as_of(versions, "2000-01-01")) == rows(stored)


def test_a_busy_key_over_many_hours(spark):
    trade = lambda key, size: (key, "X", None, size, 1.5, None, None, None, None, "Regular")
    start = datetime(2025, 2, 1, 0, 59)
    # Made up: sizes change now and then, some arrivals share an instant, and one hour brings nothing new.
    arrivals = [(*trade("busy", i // 3 % 4 if i < 150 or i > 250 else 7), start + timedelta(minutes=i - i % 2), i % 2, i) for i in range(400)]
    arrivals += [(*trade("once", 1), start, 0, 500), (*trade("known", 5), start, 0, 501)]
    stored = [trade("busy", 0), trade("known", 5), trade("quiet", None)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_TRADE_SCHEMA)
    table = spark.createDataFrame(arrivals + arrivals[:50], schema + ", arrived_at timestamp, arrival_partition int, arrival_offset bigint")
    versions = trade_versions(spark.createDataFrame(stored, schema), table)
    expected = history(stored, arrivals)
    assert rows(versions) == expected and len(expected) > 80
    at = start + timedelta(minutes=77)
    valid = Counter(r[:10] for r in expected if (r[11] is None or r[11] <= at) and (r[12] is None or r[12] > at))
    assert rows(table_as_of(versions, at)) == valid and len(valid) == 4
