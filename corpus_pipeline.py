"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the
last return the columns of ``docs``, so stages can be left out or reordered.
Rows that share an id are judged together, rows without an id by their text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import byte_bpe, decontamination, language_id, ngram_join, secret_scan
from tradeflow.llm.tables import read_table, small_side, stored
from tradeflow.session import work_dir

LEAST_LANGUAGE_SCORE = 0.5
LEAST_PHRASE = 5  # words of a benchmark item; shorter ones, such as "yes", stand in many clean texts
MOST_SURPRISE = 3.0  # log-likelihood per character, as a multiple of what is usual in the language


def _identified(docs: DataFrame) -> DataFrame:
    """Id, text and language of each document, and its whole ``row``, so that no other column can clash with a step's own.

    Documents without an id get a large number made from their text; their row stays as it is.
    """
    made = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    return docs.select(F.coalesce("doc_id", made).alias("doc_id"), "text", "lang", F.struct("*").alias("row"))


def _without(docs: DataFrame, rejected: DataFrame, folder: str) -> DataFrame:
    """The documents whose id isn't in ``rejected`` (doc_id)."""
    return docs.join(small_side(stored(rejected.distinct(), f"{folder}/rejected")), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, null texts, texts between two languages, and texts that fit none of the learned languages."""
    known = _identified(docs)
    found = language_id.identify(known, os.path.join(os.environ["TOKENIZER_DIR"], language_id.PIECES_FILE))
    rejected = found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE) | (F.col("surprise") > MOST_SURPRISE))
    return _without(known, rejected.select("doc_id"), work_dir(spark, "languages")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one copy of a repeated row."""
    folder, known = work_dir(spark, "near-duplicates"), _identified(docs)
    groups = ngram_join.near_duplicate_components(known, f"{folder}/groups")
    kept = _without(known, groups.where("component_id <> doc_id").select("doc_id"), folder)
    repeated = small_side(stored(known.groupBy("doc_id").count().where("count > 1").select("doc_id"), f"{folder}/repeated"))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a phrase of the benchmark; items of fewer than ``LEAST_PHRASE`` words aren't looked for."""
    folder, known = work_dir(spark, "benchmark-leaks"), _identified(docs)
    items = read_table(spark, data_dir, "benchmark").where(F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= LEAST_PHRASE)
    found = decontamination.contamination(known, items, f"{folder}/index")
    return _without(known, found.where("contaminated").select("doc_id"), folder).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    folder, known = work_dir(spark, "secrets"), _identified(docs)
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = secret_scan.find_secrets(known.select(key.alias("key"), "text"), f"{folder}/matches", id_col="key").where(F.size("spans") > 0)
    found = stored(found.select("key.*", "spans").dropDuplicates(["doc_id", "text_hash"]), f"{folder}/spans")
    marked = known.withColumn("text_hash", F.xxhash64("text")).join(small_side(found), ["doc_id", "text_hash"], "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col("spans")))
    size = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.char_length(text))
    changed = {"text": text, "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return marked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_redaction", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages, each written and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
