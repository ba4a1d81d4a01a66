"""The stored hourly rollup: a versioned table whose parts are partitioned by day.

Rows are ``symbol, hour, num_transactions, total_volume``; ``day`` (the first
ten characters of ``hour``) is the partition column, so readers of a time range
prune whole folders.  A refresh writes the new rows of its hours and hides the
old ones; a reader, or a refresh that fails, never finds hours half replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.trades import text_range
from tradeflow.schemas import ROLLUP_SCHEMA
from tradeflow.session import balanced
from tradeflow.sources.versions import VersionedTable

ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]
OTHER_DAY = "_other"

STORE_SCHEMA_DDL = "symbol string, hour string, num_transactions bigint, total_volume bigint, day string"


def day_of(text: Column) -> Column:
    """Partition day of an hour key or timestamp text: ``YYYY-MM-DD``, or ``_other`` for text without one."""
    d = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text.isNull() | (d == ""), F.lit(OTHER_DAY)).otherwise(d)


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.select(*ROLLUP_COLUMNS).withColumn("day", day_of(F.col("hour")))


def _hidden(hides: dict) -> Column:
    """Condition for the rows that a newer part replaces: given hour keys, or a range of hour text."""
    if "hours" in hides:
        return F.col("hour").isin(hides["hours"])
    return text_range(F.col("hour"), hides["start"], hides["end"])


def _table(spark: SparkSession, path: str, days: Sequence[str] | None = None) -> VersionedTable:
    def combine(parts: list[tuple[str, list[dict]]], format: str) -> DataFrame:
        found = []
        for folder, hides in parts:
            rows = spark.read.schema(STORE_SCHEMA_DDL).format(format).load(folder)
            if days is not None:
                rows = rows.filter(F.col("day").isin(list(days)))
            for hide in hides:
                rows = rows.filter(~F.coalesce(_hidden(hide), F.lit(False)))
            found.append(rows)
        return reduce(DataFrame.unionByName, found)

    return VersionedTable(spark, path, combine, partition_by=("day",))


def write_rollup(rows: DataFrame, path: str, mode: str = "append", format: str | None = None) -> None:
    """Write rollup rows to the store.

    ``append`` adds the rows (a repeated run adds them again); ``overwrite``
    replaces the whole store.  A new or replaced store is kept in ``format``,
    any file format that Spark knows (Parquet unless given).
    """
    table, rows = _table(rows.sparkSession, path), balanced(_with_day(rows), "day")
    if mode == "overwrite" or not table.current().number:
        table.replace_all(rows, format or "parquet")
    elif mode == "append":
        table.add(rows)
    else:
        raise ValueError(f"unknown mode {mode!r}")


def scan_rollup(spark: SparkSession, path: str, days: Sequence[str] | None = None) -> DataFrame:
    """Rollup rows of the store with the declared schema; ``days`` prunes partitions."""
    return _table(spark, path, days).read().select(*ROLLUP_COLUMNS)


def replace_hours(spark: SparkSession, path: str, new_rows: DataFrame, hours: Sequence[str] | tuple[str, str], as_range: bool = False) -> None:
    """Replace every stored row of the given hour keys with ``new_rows``.

    With ``as_range``, ``hours`` is a first and a last hour text, and all rows
    from the first up to, but without, the last are replaced.  Only the new
    rows are written.
    """
    hides = {"start": hours[0], "end": hours[1]} if as_range else {"hours": list(hours)}
    _table(spark, path).add(balanced(_with_day(new_rows), "day"), hides=[hides])
