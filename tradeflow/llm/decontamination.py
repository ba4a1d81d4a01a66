"""Benchmark decontamination with a positional inverted index.

The index stores where every benchmark term stands in the training documents.
A benchmark phrase is looked up from its rarest terms: their position lists,
shifted by the terms' places in the phrase, are intersected, and only places
where they agree are compared in full.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.tables import read_table, small_side, stored
from tradeflow.session import work_dir

WINDOW = 10
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all of ASCII but digits and lower-case letters
_END = "\n"  # stands after the last word of each document in the index; no word holds it


def _words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; the first and last element may be empty."""
    return F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase), _GAP)


def phrases_of(items: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every run of ``window`` words of an item, or all of its words if it has fewer.

    Columns: item, words, and phrase, a 64-bit key of the words.
    """
    words = items.select(F.col(id_col).cast("string").alias("item"), F.filter(_words(F.col(text_col)), lambda w: w != "").alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    runs = words.where(F.size("all") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    return runs.distinct().withColumn("phrase", F.xxhash64("words"))


def build_index(docs: DataFrame, terms: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positions of ``terms`` (column term) in all documents, and one row for each document's end.

    Columns: doc (row number, which also tells apart rows with the same id), id, n_words, place, term.
    """
    words = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    empty = (F.col("words")[0] == "").cast("long") + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("long")
    placed = words.select("doc", "id", (F.size("words") - empty).alias("n_words"), F.posexplode(F.concat("words", F.array(F.lit(_END)))).alias("place", "term"))
    kept = terms.unionByName(terms.sparkSession.range(1).select(F.lit(_END).alias("term"))).distinct()
    return stored(placed.join(small_side(kept), "term"), path)


def find_phrases(index: DataFrame, phrases: DataFrame, folder: str, slop: int = 5) -> DataFrame:
    """Places in the index where a phrase stands, or where its two rarest terms are close to each other.

    Returns doc, phrase, start and exact.  Exact matches hold the whole phrase
    from ``start`` on.  The others are proximity matches: both of the phrase's
    rarest terms are there, moved against each other by up to ``slop`` words
    (some that are moved by up to twice as many are found too); their start is
    null.  Steps are stored in ``folder``.
    """
    seen = index.where(F.col("term") != _END)
    counts = seen.groupBy("term").agg(F.count("*").alias("n"))
    each = phrases.select("phrase", "words").distinct().select("phrase", F.posexplode("words").alias("offset", "term"))
    terms = each.groupBy("phrase", "term").agg(F.min("offset").alias("offset")).join(counts, "term", "left")
    rarity = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "offset")
    rare = terms.withColumn("nth", F.row_number().over(rarity)).where("nth <= 2").withColumn("needed", F.count("*").over(Window.partitionBy("phrase")))
    rare = stored(rare.select("phrase", "term", "offset", "nth", "needed"), f"{folder}/rare-terms")

    # A document's positions stand together in the index, so each list is complete before it is shuffled.
    start = F.col("place") - F.col("offset")
    lists = seen.join(small_side(rare), "term").groupBy("doc", "phrase").agg(F.first("needed").alias("needed"), *[F.collect_list(F.when(F.col("nth") == i, start)).alias(f"starts_{i}") for i in (1, 2)])
    aligned = F.when(F.col("needed") == 1, F.col("starts_1")).otherwise(F.array_intersect("starts_1", "starts_2"))
    reach = lambda starts, *around: F.flatten(F.transform(starts, lambda x: F.array(*[F.floor(x / (slop + 1)) + i for i in around])))
    close = (F.col("needed") > 1) & F.arrays_overlap(reach("starts_1", 0), reach("starts_2", -1, 0, 1))
    lists = stored(lists.select("doc", "phrase", aligned.alias("starts"), close.alias("close")).where("close or size(starts) > 0"), f"{folder}/aligned-lists")

    starts = lists.select("doc", "phrase", F.explode("starts").alias("start"))
    places = starts.join(small_side(each), "phrase").select("doc", "phrase", "start", (F.col("start") + F.col("offset")).alias("place"), "term")
    there = seen.select("doc", "place", "term").join(small_side(starts.select("doc").distinct()), "doc", "left_semi")
    lengths = each.groupBy("phrase").agg(F.count("*").alias("length"))
    exact = places.join(there, ["doc", "place", "term"]).groupBy("doc", "phrase", "start").agg(F.count("*").alias("found"))
    exact = exact.join(small_side(lengths), "phrase").where("found = length").select("doc", "phrase", "start")
    near = lists.where("close").select("doc", "phrase").join(exact, ["doc", "phrase"], "left_anti")
    return exact.withColumn("exact", F.lit(True)).unionByName(near.select("doc", "phrase", F.lit(None).cast("int").alias("start"), F.lit(False).alias("exact")))


def contamination(docs: DataFrame, items: DataFrame, folder: str, window: int = WINDOW) -> DataFrame:
    """How much of every document repeats benchmark items.

    Returns doc_id, n_words, n_hit (words inside a phrase of an item), n_items,
    items (their ids as sorted strings), n_near (phrases that only have a
    proximity match) and contaminated (n_hit > 0).  A null or empty text has no
    words, items without words never match, and items with a null id count
    towards n_hit only.  The index and the matches are written to ``folder``, a
    new one that all executors share, and read by the result.
    """
    phrases = stored(phrases_of(items, window), f"{folder}/phrases")
    index = build_index(docs, phrases.select(F.explode("words").alias("term")).distinct(), f"{folder}/index")
    found = stored(find_phrases(index, phrases, folder), f"{folder}/matches")
    exact = found.where("exact").join(small_side(phrases.select("phrase", F.size("words").alias("length")).distinct()), "phrase")
    hit = exact.select("doc", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("place")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    named = exact.select("doc", "phrase").distinct().join(small_side(phrases.select("phrase", "item")), "phrase").select("doc", "item").distinct()
    named = named.groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    near = found.where("not exact").groupBy("doc").agg(F.count("*").alias("n_near"))
    ends = index.where(F.col("term") == _END).select("doc", F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"))
    out = ends.join(hit, "doc", "left").join(named, "doc", "left").join(near, "doc", "left")
    n_hit, listed = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"), listed.alias("items"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (n_hit > 0).alias("contaminated"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark's phrases of ten words."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), work_dir(spark, "phrase-index"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated", "n_near")
