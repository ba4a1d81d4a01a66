"""Copies of the trade log in a storage format of the user's choice.

The copy is a versioned table that knows its own format, so jobs read it the
same way whatever it is stored as.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradeflow.schemas import TRADE_LOG_SCHEMA
from tradeflow.sources.versions import VersionedTable

FORMATS = ("parquet", "orc", "json")  # these give back every value as it was; CSV, for one, changes line breaks

# For JSON: all fields in each document, and instants to the microsecond that don't depend on the session's time zone.
OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "ignoreNullFields": "false"}


def _table(spark: SparkSession, path: str) -> VersionedTable:
    def combine(parts: list[tuple[str, list[dict]]], format: str) -> DataFrame:
        return reduce(DataFrame.unionByName, (spark.read.schema(TRADE_LOG_SCHEMA).format(format).options(**OPTIONS).load(folder) for folder, _ in parts))

    return VersionedTable(spark, path, combine, options=OPTIONS)


def write_trades(trades: DataFrame, path: str, format: str = "parquet") -> None:
    """Make ``trades`` (the columns of the trade log) the whole content of the copy at ``path``."""
    if format not in FORMATS:
        raise ValueError(f"format {format!r} is none of {', '.join(FORMATS)}")
    _table(trades.sparkSession, path).replace_all(trades.select(*TRADE_LOG_SCHEMA.names), format)


def append_trades(trades: DataFrame, path: str) -> None:
    """Add trades to the copy at ``path``, in its own format."""
    _table(trades.sparkSession, path).add(trades.select(*TRADE_LOG_SCHEMA.names))


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """The trades of the copy at ``path``."""
    return _table(spark, path).read()
