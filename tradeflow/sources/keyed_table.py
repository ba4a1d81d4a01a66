"""The keyed trade table: one row per timestamp key, kept by upserts.

An upsert writes its own rows only, as a new part of a versioned table.
Besides the ten trade columns every row carries its arrival order
(``arrived_at, arrival_partition, arrival_offset``).  Readers take the latest
arrival of each key, so replaying an old batch, or running a merge twice, can
never replace a newer row with an older one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.trades import latest_per_key
from tradeflow.schemas import STORED_TRADE_SCHEMA, TRADE_COLUMNS
from tradeflow.sources.versions import VersionedTable

ORDER_COLUMNS = ["arrived_at", "arrival_partition", "arrival_offset"]

KEYED_DDL = (
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_TRADE_SCHEMA.fields)
    + ", arrived_at timestamp, arrival_partition int, arrival_offset bigint"
)

TRADE_TABLE_DDL = (
    "timestamp string, symbol string, side string, size int, price float, tickdirection string, "
    "grossvalue bigint, homenotional float, foreignnotional float, trdtype string"
)


def create_trade_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the ten-column trade table ``name`` at ``path`` unless a table of that name exists.

    A repeated call keeps the table's rows and schema.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TRADE_TABLE_DDL}) USING parquet LOCATION '{path}'")


def _keyed_rows(rows: DataFrame) -> DataFrame:
    """The stored columns of ``rows``, one row per key; rows without arrival columns sort before every arrival."""
    types = ["timestamp", "int", "bigint"]
    order = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in zip(ORDER_COLUMNS, types)]
    return latest_per_key(rows.select(*TRADE_COLUMNS, *order), ORDER_COLUMNS)


def _table(spark: SparkSession, path: str) -> VersionedTable:
    def combine(parts: list[tuple[str, list[dict]]], format: str) -> DataFrame:
        oldest, *newer = (spark.read.schema(KEYED_DDL).format(format).load(folder) for folder, _ in parts)
        if not newer:
            return oldest
        # Keys of the newer parts, which together are smaller than the oldest one, so only its rows of those keys are compared.
        updates = reduce(DataFrame.unionByName, newer)
        keys = updates.select("timestamp").distinct()
        touched = oldest.join(keys, "timestamp", "left_semi").unionByName(updates)
        return oldest.join(keys, "timestamp", "left_anti").unionByName(latest_per_key(touched, ORDER_COLUMNS))

    return VersionedTable(spark, path, combine)


def init_keyed_table(rows: DataFrame, path: str, format: str = "parquet") -> None:
    """Make ``rows`` (the ten stored-trade columns) the content of the keyed table at ``path``, in a file format that Spark knows."""
    _table(rows.sparkSession, path).replace_all(_keyed_rows(rows), format)


def read_keyed_table(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """The keyed table's rows: the ten stored-trade columns (and the arrival order when asked)."""
    return _table(spark, path).read().select(*TRADE_COLUMNS, *(ORDER_COLUMNS if with_order else []))


def merge_into_keyed_table(spark: SparkSession, path: str, updates: DataFrame, batch: tuple[str, int] | None = None) -> None:
    """Upsert accepted trades into the keyed table at ``path``.

    ``updates`` holds the ten stored-trade columns and the arrival order
    columns.  For each timestamp key the row that arrived last - among the
    stored row and the updates - wins wholly, whatever its symbol.  ``batch``,
    a stream's name and batch number, keeps a batch that is delivered again
    from being written again.
    """
    _table(spark, path).add(_keyed_rows(updates), batch=batch)
