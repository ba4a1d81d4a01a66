"""Moving the trade log and the rollup between storage formats changes no value."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tradeflow.plans import rollups
from tradeflow.schemas import TRADE_LOG_SCHEMA
from tradeflow.sources import append_trades, read_table, read_trades, scan_rollup, write_trades
from tradeflow.sources.trade_store import FORMATS

AS_OF = "2025-02-07T12:30:00Z"


def exact(df):
    """Rows with floats as their exact text, so that NaN equals itself and 0.0 isn't -0.0."""
    return Counter(tuple(repr(v) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("format", FORMATS)
def test_odd_values_survive(spark, scratch, format):
    texts = ["", None, " a ", "a\nb\r\nc\rd", '"q" \\ \' ,', " \u0085\x00\x1f﻿\U0001f600é", "null", "NaN"]
    bits = np.random.default_rng(3).integers(0, 2**32, 4000, dtype=np.uint32).view(np.float32)
    floats = [float("nan"), float("inf"), float("-inf"), -0.0, 1e-45, None, *map(float, bits)]
    at = datetime(2025, 3, 30, 1, 59, 59, 123456)
    rows = [(texts[i % len(texts)], texts[i // 8 % len(texts)], None, -(2**31), x, None, 2**63 - 1, x, None, "", at) for i, x in enumerate(floats)]
    trades = spark.createDataFrame(rows, TRADE_LOG_SCHEMA)
    write_trades(trades, scratch + "/copy", format)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_trades(read_trades(spark, scratch + "/copy"), scratch + "/next", format)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = read_trades(spark, scratch + "/next")
    assert got.schema == TRADE_LOG_SCHEMA and exact(got) == exact(trades)
    append_trades(trades.limit(3), scratch + "/next")
    assert read_trades(spark, scratch + "/next").count() == len(rows) + 3


def test_rollup_runs_on_the_copies(spark, sf_tiny, scratch):
    log = exact(read_table(spark, sf_tiny, "trade_log"))
    assert exact(rollups.transfer_stores_job(spark, sf_tiny)) == log
    for format in ("json", "orc", "json"):
        rollups.transfer_stores(spark, sf_tiny, scratch, format)
        assert exact(read_trades(spark, scratch + "/trades")) == log
    rollups.run_rollup(spark, read_trades(spark, scratch + "/trades"), scratch + "/rollup", AS_OF)
    assert exact(scan_rollup(spark, scratch + "/rollup")) == exact(rollups.trailing_rollup_job(spark, sf_tiny, AS_OF))


def test_lossy_formats_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="csv"):
        write_trades(spark.createDataFrame([], TRADE_LOG_SCHEMA), scratch, "csv")
