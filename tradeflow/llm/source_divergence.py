"""How far the sources of a language differ in the words that they use.

The counts of sources and terms form a matrix that is mostly zero.  It is dealt
out in tiles, and each tile is held as a quadtree: a square of the matrix is
cut into four again and again, unless all of it is zero.  Two sources are
compared by walking down the tree for both at once.  Squares that are zero for
both aren't entered; their terms all add the same amount, which is worked out
from their number alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.tables import read_table, slices, stored
from tradeflow.session import work_dir

LEAST_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]"  # characters that end a term
_BETWEEN = re.compile(BETWEEN)
PIECE_CHARS = 1 << 20  # text that is cut into terms at once
HELD_TERMS = 300_000  # counts that a task holds before it sums them up or passes them on

TILE_SOURCES, TILE_TERMS = 64, 4096
STEP = 1 << 17  # nodes that are walked at once


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that end between terms."""
    start = 0
    while start < len(text):
        end = _BETWEEN.search(text, min(len(text), start + PIECE_CHARS))
        end = end.end() if end else len(text)
        yield text[start:end]
        start = end


def _document_terms(texts: pa.Array) -> pa.Table:
    """Occurrences of each term in each text; doc is the text's position."""
    found = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=f"{BETWEEN}+")
    terms = pa.table({"doc": pc.list_parent_indices(found), "term": found.flatten()})
    terms = terms.filter(pc.not_equal(terms.column("term"), ""))
    return terms.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["doc", "term", "n"])


def _summed(counts: list[pa.Table], by: list[str], values: list[str]) -> pa.Table:
    return pa.concat_tables(counts).group_by(by, use_threads=False).aggregate([(v, "sum") for v in values]).rename_columns([*by, *values])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that hold it, by language and source, in parts that still have to be summed."""
    keys, values = ["lang", "source", "term"], ["n", "docs"]
    types = pa.schema([*[(k, pa.string()) for k in keys], *[(v, pa.int64()) for v in values]])
    held = [types.empty_table()]
    for batch in batches:
        order = pc.sort_indices(batch, [("lang", "ascending"), ("source", "ascending")])  # texts of a source share more terms
        for start, stop in slices(pc.binary_length(batch.column("text")).take(order).to_numpy(), PIECE_CHARS):
            docs = batch.take(order[start:stop])
            if len(docs) > 1:
                own = _document_terms(docs.column("text"))
            else:  # may be longer than a piece
                pieces = _pieces(docs.column("text")[0].as_py())
                own = _summed([_document_terms(pa.array([piece])) for piece in pieces] or [_document_terms(docs.column("text"))], ["doc", "term"], ["n"])
            lang, source = (docs.column(c).take(own.column("doc")) for c in ("lang", "source"))
            held.append(pa.table([lang, source, own.column("term"), own.column("n"), pa.repeat(1, len(own))], names=types.names).cast(types))
            if sum(map(len, held)) > HELD_TERMS:
                held = [_summed(held, keys, values)]
                if len(held[0]) > HELD_TERMS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _summed(held, keys, values).to_batches()


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _levels(filled: np.ndarray) -> list[np.ndarray]:
    """The quadtree of a matrix: for each size of square, which ones hold anything, from single cells to the whole."""
    side = 1 << max(0, max(filled.shape) - 1).bit_length()
    levels = [filled]
    while side > 1:
        rows, columns = levels[-1].shape
        padded = np.zeros((rows + rows % 2, columns + columns % 2), bool)
        padded[:rows, :columns] = levels[-1]
        levels.append(padded.reshape(len(padded) // 2, 2, -1, 2).any(axis=(1, 3)))
        side //= 2
    return levels


def _compare(table: pa.Table) -> pa.Table:
    """For each two sources of a tile, the summed distance over terms that either uses, and the number of these terms.

    A tile holds the sources of one or two groups, each with a row without a
    term, and their cells.  With two groups, only sources of different groups
    are compared.
    """
    sources, cells = table.filter(pc.is_null(table.column("term"))), table.filter(pc.is_valid(table.column("term")))
    names, m = sources.column("source").combine_chunks(), len(sources)
    absent, group = sources.column("absent").to_numpy(), sources.column("group").to_numpy()
    two_groups = table.column("low")[0].as_py() != table.column("high")[0].as_py()
    terms = pc.unique(cells.column("term"))
    row, column = pc.index_in(cells.column("source"), names).to_numpy(), pc.index_in(cells.column("term"), terms).to_numpy()
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    filled = np.zeros(shares.shape, bool)
    shares[row, column], filled[row, column] = cells.column("share").to_numpy(), True
    levels = _levels(filled)

    sums, seen = np.zeros(m * m, np.int64), np.zeros(m * m, np.int64)
    corners = np.array([[a, b, c] for a in (0, 1) for b in (0, 1) for c in (0, 1)])
    waiting = [(len(levels) - 1, np.zeros((1, 3), np.int64))]  # rows of: square row of the first source, of the second, square column
    while waiting:
        level, nodes = waiting.pop()
        if len(nodes) > STEP:
            waiting += [(level, nodes[:STEP]), (level, nodes[STEP:])]
            continue
        first, second, at = nodes.T
        tree = levels[level]
        nodes = nodes[tree[first, at] | tree[second, at]]
        if not len(nodes):
            continue
        if level:
            nodes = (2 * nodes[:, None, :] + corners).reshape(-1, 3)
            rows, columns = levels[level - 1].shape
            inside = (nodes[:, 0] <= nodes[:, 1]) & (nodes[:, 1] < rows) & (nodes[:, 2] < columns)
            waiting.append((level - 1, nodes[inside]))
            continue
        first, second, at = nodes[(nodes[:, 0] < nodes[:, 1]) & ((group[nodes[:, 0]] != group[nodes[:, 1]]) | (not two_groups))].T
        pair = first * m + second
        np.add.at(sums, pair, _distance(shares[first, at], shares[second, at]))
        seen += np.bincount(pair, minlength=m * m)
    pair = np.flatnonzero(seen)
    lang = pa.array([table.column("lang")[0].as_py()] * len(pair), pa.string())
    return pa.table({"lang": lang, "a": names.take(pa.array(pair // m)), "b": names.take(pa.array(pair % m)), "part_sum": sums[pair], "seen": seen[pair]})


def _share(count: str, total: str, terms: str) -> F.Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exactly."""
    return F.expr(f"1 + (CAST({count} + 2 AS DECIMAL(20, 0)) * {SCALE}) DIV CAST({total} + 2 * {terms} AS DECIMAL(20, 0))")


def source_divergence(docs: DataFrame, folder: str, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Distance between the sources of each language, and the terms that each source uses most beyond its language.

    Terms are runs of letters and of anything beyond ASCII, with A-Z in lower
    case; a language keeps those in at least ``least_docs`` of its documents.
    With V kept terms, of which a source holds N in all, a term that occurs n
    times there has the share 1 + floor(10^9 (n + 2) / (N + 2 V)), and two shares
    differ by floor((p - q)^2 / (p + q)).  Nulls count as empty text.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source of the language as item, and the differences summed over all
    kept terms as value (0 if there are none).  Part ``term`` has the ``top``
    kept terms with the largest difference between source and language, of
    those that occur in the source with a larger share.  Ranks go by falling
    value, then by item.  ``folder`` is a new one that all executors share.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), f"{folder}/counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("all_docs")).where(F.col("all_docs") >= least_docs).drop("all_docs"), f"{folder}/kept")
    cells = stored(counts.drop("docs").join(kept, ["lang", "term"]), f"{folder}/cells")

    languages = kept.groupBy("lang").agg(F.sum("all_n").alias("all_total"), F.count("*").alias("terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = sources.select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "all_total", "terms")])
    sources = sources.withColumn("absent", F.when(F.col("terms") > 0, _share("0", "total", "terms")))
    groups = sources.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).alias("groups"))
    sources = stored(sources.join(groups, "lang").withColumn("group", F.pmod(F.xxhash64("source"), "groups")), f"{folder}/sources")

    shares = cells.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    strips, numbers = F.ceil(F.col("terms") / TILE_TERMS), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    dealt = shares.select("lang", "source", "term", "share", "absent", "group", "groups", F.pmod(F.xxhash64("term"), strips).alias("strip"))
    dealt = dealt.unionByName(sources.where("terms > 0").withColumn("strip", numbers(strips)).drop("total", "all_total", "terms"), allowMissingColumns=True)
    tiles = dealt.withColumn("other", numbers(F.col("groups"))).withColumn("low", F.least("group", "other")).withColumn("high", F.greatest("group", "other"))
    parts = tiles.drop("other", "groups").groupBy("lang", "strip", "low", "high").applyInArrow(_compare, "lang string, a string, b string, part_sum long, seen long")
    sums = parts.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("part_sum").alias("part_sum"), F.sum("seen").alias("seen"))

    side = lambda name: sources.select("lang", F.col("source").alias(name), F.col("absent").alias(f"absent_{name}"), *(["terms"] if name == "a" else []))
    pairs = side("a").join(side("b"), "lang").where("a < b").join(sums, ["lang", "a", "b"], "left")
    both_absent = F.expr("(terms - coalesce(seen, 0)) * (((absent_a - absent_b) * (absent_a - absent_b)) DIV (absent_a + absent_b))")
    pairs = pairs.withColumn("value", F.when(F.col("terms") > 0, F.coalesce("part_sum", F.lit(0)) + both_absent).otherwise(0))
    pairs = pairs.select("lang", "value", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("way"))
    pairs = pairs.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    found = shares.withColumn("usual", _share("all_n", "all_total", "terms")).where("share > usual")
    terms = found.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((share - usual) * (share - usual)) DIV (share + usual)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, by language."""
    return source_divergence(read_table(spark, data_dir, "documents"), work_dir(spark, "sources"))
