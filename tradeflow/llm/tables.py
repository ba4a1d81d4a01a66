"""Helpers shared by the corpus operators: reading tables and cutting batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import table_path

BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a step's result to a new shared folder and go on from there."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """A narrow table marked for broadcast if it has at most ``BROADCAST_ROWS`` rows; joined by a shuffle otherwise."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive rows into runs of about ``limit`` summed size, at least one row each.

    Keeps the working memory of a vectorised step proportional to ``limit``
    (or to the longest single row) and not to the Arrow batch.
    """
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


class HashedLookup:
    """Fixed map from unsigned 64-bit keys to non-negative 32-bit values, looked up for whole arrays.

    Open addressing at a load of an eighth at most, so a lookup is a few gathers.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys, first = np.unique(np.asarray(keys, dtype=np.uint64), return_index=True)
        values = np.asarray(values, dtype=np.int32)[first]
        bits = max(4, int(np.ceil(np.log2(len(keys) + 1))) + 3)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.values = np.full(1 << bits, -1, dtype=np.int32)
        self.probes = 0
        left = np.arange(len(keys))
        while len(left):
            slot = (self._home(keys[left]) + self.probes) & self.mask
            free = self.values[slot] < 0
            _, one = np.unique(slot[free], return_index=True)  # one key for each free slot
            placed = np.flatnonzero(free)[one]
            self.keys[slot[placed]] = keys[left[placed]]
            self.values[slot[placed]] = values[left[placed]]
            left = np.delete(left, placed)
            self.probes += 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        home = self._home(keys)
        found = np.where(self.keys[home] == keys, self.values[home], np.int32(-1))
        open_ = np.flatnonzero((found < 0) & (self.values[home] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            slot = (home.flat[open_] + step) & self.mask
            hit = (self.keys[slot] == keys.flat[open_]) & (self.values[slot] >= 0)
            found.flat[open_[hit]] = self.values[slot[hit]]
            open_ = open_[~hit & (self.values[slot] >= 0)]
        return found
