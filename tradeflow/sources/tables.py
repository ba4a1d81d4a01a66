"""Input tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.schemas import TABLE_SCHEMAS
from tradeflow.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` of ``data_dir`` with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` of ``data_dir`` with its declared schema.

    A table stored as a folder of part files is streamed from that folder.  A
    file stream needs a folder, so for a table that is one file the data folder
    is streamed with a glob filter.  A missing table raises an error.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if status.isDirectory():
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
