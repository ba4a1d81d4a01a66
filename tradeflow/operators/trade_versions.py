"""Every version of each row of the keyed trade table, with its period of validity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.schemas import TRADE_COLUMNS

ARRIVAL = ("arrived_at", "arrival_partition", "arrival_offset")


def trade_versions(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The ten trade columns, version, valid_from and valid_to: one row per key and version.

    ``stored`` is the keyed table at the start, whose rows have no
    ``valid_from``.  ``arrivals`` are accepted trades with their arrival order.
    An arrival that equals its key's current row starts no version.

    The arrivals of a key are worked out hour by hour: an hour begins with the
    last row of the one before, and counts of versions are summed over hours.
    So a key with a large part of all trades is spread over many tasks.
    """
    first = stored.select(*TRADE_COLUMNS, *(F.lit(None).cast(arrivals.schema[c].dataType).alias(c) for c in ARRIVAL))
    hour = F.coalesce(F.date_trunc("hour", "arrived_at"), F.lit("0001-01-01").cast("timestamp"))
    rows = first.unionByName(arrivals.select(*TRADE_COLUMNS, *ARRIVAL)).select("timestamp", hour.alias("hour"), *ARRIVAL, F.struct(*TRADE_COLUMNS).alias("trade"))

    hours = Window.partitionBy("timestamp").orderBy("hour")
    last = rows.groupBy("timestamp", "hour").agg(F.max_by("trade", F.struct(*ARRIVAL)).alias("trade"))
    carried = last.withColumn("trade", F.lag("trade").over(hours)).where("trade IS NOT NULL").withColumn("carried", F.lit(True))
    within = Window.partitionBy("timestamp", "hour").orderBy(*ARRIVAL)
    ordered = Window.partitionBy("timestamp", "hour").orderBy(F.col("carried").desc(), *ARRIVAL)
    both = rows.withColumn("carried", F.lit(False)).unionByName(carried, allowMissingColumns=True).withColumn("before", F.lag("trade").over(ordered))
    changed = both.where("NOT carried AND NOT (trade <=> before)").drop("carried", "before")

    counts = changed.groupBy("timestamp", "hour").agg(F.count("*").alias("n"), F.min("arrived_at").alias("starts"))
    earlier = F.coalesce(F.sum("n").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("timestamp", "hour", earlier.alias("earlier"), F.lead("starts").over(hours).alias("next"))
    return changed.join(counts, ["timestamp", "hour"]).select(
        "trade.*",
        (F.col("earlier") + F.row_number().over(within)).alias("version"),
        F.col("arrived_at").alias("valid_from"),
        F.coalesce(F.lead("arrived_at").over(within), "next").alias("valid_to"),
    )


def table_as_of(versions: DataFrame, instant: datetime | str) -> DataFrame:
    """The keyed table as it stood at ``instant``."""
    t = F.lit(instant).cast("timestamp")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return versions.where(valid).select(*TRADE_COLUMNS)
