"""The append-only trade log written by ingest jobs.

Rows are ``partition, offset`` (or ``frame_id, pos`` for frames), the ten
trade fields and ``reject_reason``; the log is partitioned by the day the
message arrived, so retention and incremental readers prune by folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.schemas import TRADE_COLUMNS, TRADE_SCHEMA
from tradeflow.session import balanced

ARRIVAL_COLUMNS = ("timestamp_msg", "received_at")
LOG_DDL = (
    "partition int, offset bigint, frame_id bigint, pos int, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRADE_SCHEMA.fields)
    + ", reject_reason string, arrival_day string"
)


def with_arrival_day(rows: DataFrame) -> DataFrame:
    """Add the ``arrival_day`` partition column from the message or frame arrival time."""
    for c in ARRIVAL_COLUMNS:
        if c in rows.columns:
            return rows.withColumn("arrival_day", F.date_format(F.col(c), "yyyy-MM-dd")).drop(c)
    return rows.withColumn("arrival_day", F.lit("_unknown"))


def append(rows: DataFrame, path: str) -> None:
    """Append parsed rows to the trade log (batch)."""
    balanced(with_arrival_day(rows), "arrival_day").write.mode("append").partitionBy("arrival_day").parquet(path)


def read(spark: SparkSession, path: str, id_columns: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The trade log read back: the id columns, the ten trade fields and ``reject_reason``; no rows if nothing was ingested."""
    return spark.read.schema(LOG_DDL).parquet(path).select(*id_columns, *TRADE_COLUMNS, "reject_reason")
