"""Joins against small lookup tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped to every executor.  A list of
# subscribed symbols or configs is far below it; anything larger falls back to
# a shuffle join that AQE may still convert at run time from measured sizes.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``large`` with a lookup table, broadcasting it only when its row count is within ``max_rows``.

    The count is one cheap action on the lookup side; the large side is never
    collected.  Above the bound the join is planned as a shuffle join.
    """
    if small.isStreaming:
        return large.join(small, on, how)
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return large.join(side, on, how)
