"""The trade topic: read messages (batch or stream) and publish messages.

On a cluster the topic is a Kafka topic (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` / ``subscribe`` options).  Without a broker the
same jobs run against a *topic folder*: Parquet files holding the broker's
columns, which is also how landed message exports look.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.schemas import MESSAGE_SCHEMA


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    streaming: bool = False,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema=MESSAGE_SCHEMA,
) -> DataFrame:
    """Messages of the topic: ``key, value, topic, partition, offset, timestamp, timestampType``.

    With ``format="kafka"`` the reader starts from the earliest offset unless
    ``options`` say otherwise, so a first run takes the whole backlog.  For a
    topic folder the declared message schema is used; a stream over a folder
    picks up every file already there on its first batch.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if streaming else spark.read
        if not streaming:
            opts.setdefault("endingOffsets", "latest")
        return reader.format("kafka").options(**opts).load()
    reader = (spark.readStream if streaming else spark.read).schema(schema).options(**opts)
    return reader.format(format).load(path)


def publish(
    messages: DataFrame,
    path: str | None = None,
    *,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    extra_columns: Sequence[str] = (),
    topic: str | None = None,
) -> None:
    """Publish one unkeyed message per row of ``messages`` (which has a ``value`` column).

    To Kafka, only ``key`` (null) and ``value`` are sent.  To a topic folder
    the rows are appended with a null ``key``, the ``value`` bytes and
    ``extra_columns`` that tell where each message came from.
    """
    out = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        *[F.col(c) for c in extra_columns],
    )
    if topic is not None:
        out = out.withColumn("topic", F.lit(topic))
    if format == "kafka":
        out.select("key", "value", *(["topic"] if topic else [])).write.format("kafka").options(**dict(options or {})).save()
        return
    out.write.mode("append").format(format).options(**dict(options or {})).save(path)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read back a topic folder written by :func:`publish`, with ``value`` as text."""
    return spark.read.parquet(path).withColumn("value", F.col("value").cast("string"))
