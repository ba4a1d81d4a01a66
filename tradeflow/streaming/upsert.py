"""Keyed upsert stream: parsed trades merged into the keyed trade table.

Each micro-batch is handled in ``foreachBatch``: rejected rows (no key, or a
grossvalue that does not fit 32 bits) are written to the quarantine under
their batch id, accepted rows are merged into the keyed table.  A micro-batch
that Spark delivers again after a failure overwrites its quarantine partition,
and the table knows the last batch that it took from each checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.messages import parse_messages
from tradeflow.operators.trades import with_reject_reason
from tradeflow.schemas import TRADE_COLUMNS
from tradeflow.sources.keyed_table import merge_into_keyed_table


def _upsert_batch(table_path: str, quarantine_path: str, stream: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        try:
            rejected = rows.filter(F.col("reject_reason").isNotNull()).withColumn("batch_id", F.lit(batch_id))
            (
                rejected.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(quarantine_path)
            )
            accepted = rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
            merge_into_keyed_table(spark, table_path, accepted, batch=(stream, batch_id))
        finally:
            rows.unpersist()

    return handle


def conformed_arrivals(messages: DataFrame) -> DataFrame:
    """Trades of topic messages fitted to the keyed table, with their arrival order and the reason if they are rejected."""
    renamed = messages.withColumnRenamed("timestamp", "timestamp_msg")
    parsed = parse_messages(renamed, keep=("timestamp_msg", "partition", "offset"))
    return with_reject_reason(parsed.drop("reject_reason")).select(
        *TRADE_COLUMNS,
        F.col("timestamp_msg").alias("arrived_at"),
        F.col("partition").alias("arrival_partition"),
        F.col("offset").alias("arrival_offset"),
        "reject_reason",
    )


def upsert_stream(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream topic messages into the keyed trade table at ``table_path``.

    Arrival order is the broker timestamp, then partition, then offset; for
    each timestamp key the last accepted arrival replaces the stored row
    wholly, even across symbols.  Keys that never arrive keep their row.
    """
    writer = conformed_arrivals(messages).writeStream.foreachBatch(_upsert_batch(table_path, quarantine_path, checkpoint)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_quarantine(spark, quarantine_path: str) -> DataFrame:
    """Rejected rows held in the quarantine, one per rejected message."""
    return spark.read.parquet(quarantine_path)
