"""Writers and stores: rollup append/replace, keyed merges, table creation."""

import glob
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.test_operators import LOG_DDL, trade
from tradeflow.plans.rollups import catch_up, run_rollup
from tradeflow.plans.trades import merge_log_into_keyed_table
from tradeflow.sources.keyed_table import create_trade_table, init_keyed_table, merge_into_keyed_table, read_keyed_table
from tradeflow.sources.rollup_store import replace_hours, scan_rollup, write_rollup

ROLLUP_DDL = "symbol string, hour string, num_transactions bigint, total_volume bigint"


def rows(df):
    return Counter(map(tuple, df.collect()))


def seeded_store(spark, path):
    seed = spark.createDataFrame(
        [("AAA", "2025-02-07T11", 9, 9), ("AAA", "2025-02-07T10", 4, 4), ("BBB", "2025-02-07 11", 1, 1), (None, None, 2, None)],
        ROLLUP_DDL,
    )
    write_rollup(seed, path, "overwrite")
    return seed


def test_append_twice_repeats_rows(spark, scratch):
    store = scratch + "/rollup"
    seed = seeded_store(spark, store)
    log = spark.createDataFrame([trade("2025-02-07T12:00:00.000Z", size=2), trade("2025-02-07T11:40:00.000Z", size=None)], LOG_DDL)
    first = run_rollup(spark, log, store, "2025-02-07T12:30:00Z", mode="append")
    run_rollup(spark, log, store, "2025-02-07T12:30:00Z", mode="append")
    assert first.rows_in_range == 2 and first.written
    new = Counter({("ABCUSD", "2025-02-07T12", 1, 2): 2, ("ABCUSD", "2025-02-07T11", 1, None): 2})
    assert rows(scan_rollup(spark, store)) == rows(seed) + new


def test_empty_range_writes_nothing(spark, scratch):
    store = scratch + "/rollup"
    seed = seeded_store(spark, store)
    log = spark.createDataFrame([trade("2025-02-01T00:00:00.000Z")], LOG_DDL)
    run = run_rollup(spark, log, store, "2025-02-07T12:30:00Z", mode="append")
    assert run.rows_in_range == 0 and not run.written
    assert rows(scan_rollup(spark, store)) == rows(seed)


def test_replace_is_repeatable_and_keeps_other_hours(spark, scratch):
    store = scratch + "/rollup"
    seeded_store(spark, store)
    log = spark.createDataFrame([trade("2025-02-07T11:10:00.000Z", size=3), trade("2025-02-07T12:10:00.000Z", size=1)], LOG_DDL)
    run_rollup(spark, log, store, "2025-02-07T12:30:00Z", mode="replace")
    once = rows(scan_rollup(spark, store))
    run_rollup(spark, log, store, "2025-02-07T12:30:00Z", mode="replace")
    assert rows(scan_rollup(spark, store)) == once
    assert once == Counter(
        {
            ("AAA", "2025-02-07T10", 4, 4): 1,
            ("BBB", "2025-02-07 11", 1, 1): 1,
            (None, None, 2, None): 1,
            ("ABCUSD", "2025-02-07T11", 1, 3): 1,
            ("ABCUSD", "2025-02-07T12", 1, 1): 1,
        }
    )


def test_catch_up_clears_a_day_left_without_rows(spark, scratch):
    store = scratch + "/rollup"
    seed = spark.createDataFrame([("AAA", "2025-02-05T03", 1, 1), ("AAA", "2025-02-07T03", 2, 2), ("AAA", "2025-02-06 09", 5, 5)], ROLLUP_DDL)
    write_rollup(seed, store, "overwrite")
    log = spark.createDataFrame([trade("2025-02-06T01:00:00.000Z", size=7)], LOG_DDL)
    # As text, "2025-02-06 09" sorts before "2025-02-06T00" (a space before "T"), so it is in range too;
    # both days are left without rows and must be cleared.
    catch_up(spark, log, store, "2025-02-05T00", "2025-02-06T00")
    assert rows(scan_rollup(spark, store)) == Counter({("AAA", "2025-02-07T03", 2, 2): 1})
    catch_up(spark, log, store, "2025-02-05T00", "2025-02-07T00")
    assert rows(scan_rollup(spark, store)) == Counter({("AAA", "2025-02-07T03", 2, 2): 1, ("ABCUSD", "2025-02-06T01", 1, 7): 1})


def test_replace_hours_direct(spark, scratch):
    store = scratch + "/rollup"
    seeded_store(spark, store)
    replace_hours(spark, store, spark.createDataFrame([], ROLLUP_DDL), ("2025-02-07T00", "2025-02-08T00"), as_range=True)
    # "2025-02-07 11" sorts before "2025-02-07T00" as text, so it is outside the range and stays.
    assert rows(scan_rollup(spark, store)) == Counter({(None, None, 2, None): 1, ("BBB", "2025-02-07 11", 1, 1): 1})


def stored(spark):
    return spark.createDataFrame(
        [("t1", "OLD", "Buy", 1, 1.0, "Up", 1, 1.0, 1.0, "Regular"), ("t9", "KEEP", "Buy", 1, 1.0, "Up", 1, 1.0, 1.0, "Regular")],
        "timestamp string, symbol string, side string, size int, price float, tickdirection string, grossvalue int, homenotional float, foreignnotional float, trdtype string",
    )


def test_keyed_merge_is_repeatable(spark, scratch):
    table, quarantine = scratch + "/table", scratch + "/quarantine"
    init_keyed_table(stored(spark), table)
    log = spark.createDataFrame(
        [
            trade("t1", symbol="NEW", written_at=datetime(2025, 2, 1, 1)),
            trade("t1", symbol="OLDER", written_at=datetime(2025, 2, 1, 0)),
            trade("t2", symbol="BIG", grossvalue=2**40),
            trade(None, symbol="NOKEY"),
            trade("", symbol="EMPTY"),
        ],
        LOG_DDL,
    )
    merge_log_into_keyed_table(spark, log, table, quarantine)
    once = {r["timestamp"]: r["symbol"] for r in read_keyed_table(spark, table).collect()}
    assert once == {"t1": "NEW", "t9": "KEEP", "": "EMPTY"}
    merge_log_into_keyed_table(spark, log, table, quarantine)
    assert {r["timestamp"]: r["symbol"] for r in read_keyed_table(spark, table).collect()} == once


def test_keyed_merge_ignores_an_older_replay(spark, scratch):
    table = scratch + "/table"
    init_keyed_table(stored(spark), table)
    cols = "timestamp string, symbol string, side string, size int, price float, tickdirection string, grossvalue int, homenotional float, foreignnotional float, trdtype string, arrived_at timestamp, arrival_partition int, arrival_offset bigint"
    newer = spark.createDataFrame([("t1", "B", None, None, None, None, None, None, None, None, datetime(2025, 2, 2), 0, 5)], cols)
    older = spark.createDataFrame([("t1", "A", None, None, None, None, None, None, None, None, datetime(2025, 2, 1), 0, 4)], cols)
    merge_into_keyed_table(spark, table, newer)
    merge_into_keyed_table(spark, table, older)
    assert {r["timestamp"]: r["symbol"] for r in read_keyed_table(spark, table).collect()} == {"t1": "B", "t9": "KEEP"}


def test_create_trade_table_twice_keeps_rows(spark, scratch):
    name = "trades_" + scratch.rsplit("-", 1)[-1].lower()
    create_trade_table(spark, name, scratch + "/t")
    spark.createDataFrame([trade("t1")], LOG_DDL).drop("written_at").write.insertInto(name)
    create_trade_table(spark, name, scratch + "/t")
    assert spark.table(name).count() == 1
    assert spark.table(name).schema["grossvalue"].dataType.simpleString() == "bigint"


def test_upsert_writes_only_its_own_rows(spark, scratch):
    table = scratch + "/table"
    many = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("timestamp"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in stored(spark).schema.fields[1:]])
    init_keyed_table(many, table)
    before = set(glob.glob(table + "/data/*"))
    merge_into_keyed_table(spark, table, stored(spark))
    (added,) = set(glob.glob(table + "/data/*")) - before
    assert spark.read.parquet(added).count() == 2 and before <= set(glob.glob(table + "/data/*"))
    assert read_keyed_table(spark, table).count() == 5002


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_stores_keep_their_file_format(spark, scratch, format):
    init_keyed_table(stored(spark), scratch + "/table", format=format)
    merge_into_keyed_table(spark, scratch + "/table", stored(spark).limit(1))
    assert rows(read_keyed_table(spark, scratch + "/table")) == rows(stored(spark))
    new = spark.createDataFrame([("A", "2025-02-07T11", 1, None)], ROLLUP_DDL)
    write_rollup(new, scratch + "/rollup", format=format)
    write_rollup(new, scratch + "/rollup")
    assert rows(scan_rollup(spark, scratch + "/rollup")) == Counter({("A", "2025-02-07T11", 1, None): 2})
    assert glob.glob(f"{scratch}/rollup/data/*/day=2025-02-07/*.{format}")


def test_replacing_hours_keeps_rows_of_other_partitions(spark, scratch):
    """A new row with an odd hour key shares a partition with rows outside the range; those stay."""
    schema, path = "symbol string, hour string, num_transactions long, total_volume long", scratch + "/rollup"
    old = [("A", None, 1, 1), ("B", "", 2, 2), ("C", "2025-09-30T05", 3, 3), ("D", "2025-1-05T07", 4, 4)]
    write_rollup(spark.createDataFrame(old, schema), path)
    new = spark.createDataFrame([("E", "2025-1-05T12", 5, 5)], schema)
    for _ in range(2):  # a second run changes nothing
        replace_hours(spark, path, new, ("2025-09-30T00", "2025-10-02T00"), as_range=True)  # as text, "2025-1-" is in between
        assert {r["symbol"] for r in scan_rollup(spark, path).collect()} == {"A", "B", "E"}


def test_stream_reads_a_folder_of_part_files(spark, sf_tiny, scratch):
    from tradeflow.plans import streams

    parts = spark.read.parquet(f"{sf_tiny}/trade_messages.parquet")
    parts.repartition(3).write.parquet(f"{scratch}/data/trade_messages.parquet")
    assert streams.stream_ingest_job(spark, f"{scratch}/data").count() == parts.count()


def test_streams_of_empty_and_cut_tables(spark, sf_tiny, scratch):
    from tradeflow.plans import feed, streams

    for name in ("trade_messages", "feed_frames"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert streams.stream_ingest_job(spark, f"{scratch}/none").count() == 0
    assert feed.topic_backfill_job(spark, f"{scratch}/none").count() == 0
    spark.read.parquet(f"{sf_tiny}/feed_frames.parquet").repartition(3).write.parquet(f"{scratch}/cut/feed_frames.parquet")
    assert rows(streams.feed_stream_to_topic_job(spark, f"{scratch}/cut")) == rows(streams.feed_stream_to_topic_job(spark, sf_tiny))
