"""Exact top-k inner-product search: tiled matrix products and merged top lists.

Queries and candidates are cut into blocks of bounded size.  One task
multiplies one query block with one candidate block and keeps the k best
candidates of each query in that tile; the lists of the tiles are then merged
in a tree until one list per query is left.  Every query meets every
candidate, no block or list grows with the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.tables import read_table

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
MERGE_FAN_IN = 32
_LISTS = "query_row long, query_id long, vec_id long, score long, tile int"


def _matrix(table: pa.Table, dims: int) -> np.ndarray:
    """The vectors of a block as rows of float64 integers, shorter ones padded with zeros."""
    column = table.column("vector").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _tile_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of the tile for each of its queries."""
    schema = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64()), ("tile", pa.int32())])
    if not queries.num_rows or not candidates.num_rows:
        return schema.empty_table()
    candidates = candidates.sort_by("vec_id")
    dims = max(max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) for t in (queries, candidates))
    left, right = _matrix(queries, dims), _matrix(candidates, dims)
    ids, query_ids = candidates.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
    own = np.searchsorted(ids, query_ids, side="left"), np.searchsorted(ids, query_ids, side="right")
    if dims and np.abs(left).max() * np.abs(right).max() * dims >= 2.0**53:
        left, right = left.astype(np.int64), right.astype(np.int64)  # exact beyond what doubles hold
    places = np.arange(len(ids))
    rows, picks, scores = [], [], []
    step = max(1, (4 << 20) // len(ids))
    for start in range(0, len(left), step):
        product = (left[start : start + step] @ right.T).astype(np.int64)
        for i, row in enumerate(product, start):
            allowed = np.concatenate((places[: own[0][i]], places[own[1][i] :])) if own[1][i] > own[0][i] else places
            values = row[allowed]
            if len(values) > k:
                least = np.partition(values, len(values) - k)[len(values) - k]
                above, ties = np.flatnonzero(values > least), np.flatnonzero(values == least)
                best = np.concatenate((above, ties[: k - len(above)]))  # ids ascend, so the first ties are the smallest
            else:
                best = np.arange(len(values))
            rows.append(np.full(len(best), i))
            picks.append(allowed[best])
            scores.append(values[best])
    rows, picks, scores = (np.concatenate(x) for x in (rows, picks, scores))
    tile = candidates.column("candidate_block")[0].as_py()
    return pa.table([queries.column("query_row").to_numpy()[rows], query_ids[rows], ids[picks], scores, np.full(len(rows), tile, dtype=np.int32)], schema=schema)


def top_k_neighbours(
    vectors: DataFrame,
    is_query,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 64.0,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """The k candidates with the highest integer inner product for every query row.

    Components become ``floor(scale * x)``.  Candidates are all rows but those
    with the query's own id.  Ties go to the smaller id.  Rows whose id or
    vector is null, or whose vector holds null or non-finite components, take
    no part.  Where an id repeats, each of its rows is a candidate of its own
    and each query row gets its own list.  Vectors of different length are
    compared over their common prefix.  Scores must fit 64 bits.

    Returns query_row, query_id, rank (from 1), vec_id, score; ``query_row``
    tells apart query rows that share an id.
    """
    whole = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .withColumn("row", F.monotonically_increasing_id())
        .where(F.col("id").isNotNull() & F.col("v").isNotNull() & whole)
        .select("row", "id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    )
    asked = F.coalesce(is_query(F.col("id")), F.lit(False))
    sizes = rows.agg(F.count("*").alias("all"), F.count_if(asked).alias("asked")).first()
    tiles_down, tiles_across = (max(1, math.ceil(n / size)) for n, size in ((sizes["asked"], query_block), (sizes["all"], candidate_block)))
    # The row number deals rows out evenly whatever the ids are; each side is sent to every block of the other.
    blocks = lambda n: F.pmod(F.col("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where(asked).select(
        blocks(tiles_down).alias("query_block"), every(tiles_across).alias("candidate_block"), F.col("row").alias("query_row"), F.col("id").alias("query_id"), F.col("vector").alias("vector")
    )
    candidates = rows.select(every(tiles_down).alias("query_block"), blocks(tiles_across).alias("candidate_block"), F.col("id").alias("vec_id"), F.col("vector").alias("vector"))
    tile = ("query_block", "candidate_block")
    lists = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(lambda q, c: _tile_top_k(q, c, k), _LISTS)
    best = [F.col("score").desc(), F.col("vec_id")]
    while tiles_across > MERGE_FAN_IN:
        tiles_across = math.ceil(tiles_across / MERGE_FAN_IN)
        lists = lists.withColumn("tile", F.floor(F.col("tile") / MERGE_FAN_IN).cast("int"))
        place = F.row_number().over(Window.partitionBy("query_row", "query_id", "tile").orderBy(*best))
        lists = lists.withColumn("place", place).where(F.col("place") <= k).drop("place")
    rank = F.row_number().over(Window.partitionBy("query_row", "query_id").orderBy(*best))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_row", "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by integer inner product over all embeddings."""
    found = top_k_neighbours(read_table(spark, data_dir, "embeddings"), lambda i: i % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")
