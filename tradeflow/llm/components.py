"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node can reach: node, root; roots themselves and lone nodes are left out.

    ``edges`` has integer columns a and b.  Every round links all neighbours of
    a node to the smallest one, first the larger and then the smaller
    neighbours; the number of rounds grows with the logarithm of the longest
    path.  Each round is stored in ``folder``, a new one that all executors
    share, so a lost executor never costs more than one round.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.where("node <> root").distinct().write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())

    links, state = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), "round-0")
    turn = 0
    while True:
        turn += 1
        both = links.unionAll(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        links, new_state = stored(small, f"round-{turn}")
        if new_state == state:
            return links
        state = new_state
