"""Keep the latest price of every symbol up to date from a stream of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.timekeys import event_time
from tradeflow.operators.messages import parse_messages
from tradeflow.operators.prices import latest_prices

_SCHEMA = "symbol string, event_time timestamp, price float, side string, size int, arrived_at timestamp, partition int, offset bigint"


def latest_price_stream(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge streamed topic messages into a table of latest prices.

    The table has two folders that take turns: a batch reads the one its
    predecessor wrote and overwrites the other, so a batch that is run again
    finds the same input.  Messages without a readable time, symbol or price
    change nothing.
    """
    parsed = parse_messages(messages.withColumnRenamed("timestamp", "arrived_at"), keep=("arrived_at", "partition", "offset"))
    trades = parsed.withColumn("event_time", event_time(F.col("timestamp"))).where("event_time IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL")

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = latest_prices(batch)
        if batch_id:
            known = batch.sparkSession.read.schema(_SCHEMA).parquet(f"{table_path}/turn-{(batch_id - 1) % 2}")
            found = latest_prices(found.unionByName(known))
        found.write.mode("overwrite").parquet(f"{table_path}/turn-{batch_id % 2}")

    return trades.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_latest_prices(spark: SparkSession, table_path: str) -> DataFrame:
    """The table of latest prices: symbol, event_time, price, side, size."""
    return latest_prices(spark.read.schema(_SCHEMA).parquet(f"{table_path}/turn-*")).select("symbol", "event_time", "price", "side", "size")
