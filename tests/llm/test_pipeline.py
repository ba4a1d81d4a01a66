"""The corpus pipeline and its stages."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tradeflow.llm import byte_bpe

# Long texts in languages that the documents don't hold, and gibberish made up for the test.
FOREIGN = [
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. " * 5,
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 5,
    "xkq zvprt wqmn bdfgh jklzx qwrtp vbnmx " * 10,
]


def test_texts_in_no_learned_language_are_dropped(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    foreign = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(FOREIGN)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(foreign, allowMissingColumns=True), sf_small)
    assert kept.where(F.col("doc_id") >= 10**9).count() == 0
    assert kept.count() >= docs.where(F.col("text").rlike(r"\p{L}{2}")).count() * 0.995


def test_documents_without_an_id_are_judged_by_their_own_text(spark, sf_small):
    # Texts and credentials made up for the test.
    leak = spark.read.parquet(f"{sf_small}/benchmark.parquet").orderBy(F.length("text").desc()).first()["text"]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(300)
    added = [(None, "1234 5678"), (None, leak), (None, "the hand password=abcdefgh12 and"), (None, "the thing and others")]
    docs = docs.unionByName(spark.createDataFrame(added, "doc_id long, text string"), allowMissingColumns=True)
    left = lambda stage: {r["text"] for r in stage(spark, docs, sf_small).where("doc_id IS NULL").collect()}
    texts = {t for _, t in added}
    assert left(corpus_pipeline.keep_known_languages) == texts - {"1234 5678"}
    assert left(corpus_pipeline.drop_benchmark_leaks) == texts - {leak}
    assert left(corpus_pipeline.redact_secrets) == texts - {added[2][1]} | {"the hand [secret] and"}
    twice = docs.unionByName(docs.where("doc_id IS NULL"))
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, twice, sf_small).where("doc_id IS NULL").count() == len(added)


def test_extra_columns_pass_through_all_filters(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").limit(100)
    names = ["row", "spans", "no_id", "text_hash", "label", "doc", "words"]
    docs = docs.select("*", *[F.col("doc_id").alias(c) for c in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_tiny)
        assert kept.schema.names == docs.schema.names
        assert 0 < kept.count() <= 100
        assert kept.where(" OR ".join(f"{c} <> doc_id" for c in names)).count() == 0


def test_short_benchmark_items_condemn_no_document(spark, scratch):
    # Texts made up for the test.
    spark.createDataFrame([("a", "Yes"), ("b", "the quick brown fox jumps")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes it is"), (2, "see The Quick brown fox jumps")], "doc_id long, text string").withColumn("lang", F.lit("en"))
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()] == [1]


def test_whole_pipeline(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    out = corpus_pipeline.run(spark, sf_small)
    texts = {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode_documents(out, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)).collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert out.count() == len(texts) > 0.7 * len(before)
    changed = [i for i, text in texts.items() if text != before[i]]
    assert 0 < len(changed) < 0.2 * len(texts)
    assert all("[secret]" in texts[i] for i in changed)
