"""Landed socket frames: read them in batch or as a stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.schemas import FRAME_SCHEMA


def read_frames(spark: SparkSession, path: str, *, streaming: bool = False, max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Frames ``frame_id, conn_id, received_at, value`` with the declared frame schema.

    As a stream, every landed Parquet file in ``path`` is picked up once, in
    the order the files appear; ``max_files_per_trigger`` bounds the size of
    each micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(FRAME_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
