"""Co-training on small made-up corpora."""

import numpy as np
from pyspark.sql import functions as F

from tradeflow.llm import quality

DOCS = "doc_id long, text string, source string, lang string, n_chars int, label string"
GOOD, BAD = (["garden", "river", "bridge", "window"], ["bonus", "casino", "cheap", "winner"])


def corpus(n):
    """Documents of equal shape whose words and source both tell their quality; odd ones at the end."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        good = i % 3 > 0
        rows.append((i, " ".join(rng.choice(GOOD if good else BAD, 12)), "press" if good else "ads", "en", 80, "extra"))
    return rows + [(n, None, None, None, None, None), (n + 1, "", "press", None, 0, None), (n + 2, "x" * 100_000, None, "en", -5, None), (None, "garden river", "press", "en", 12, None)]


def test_words_and_metadata_agree(spark):
    docs = spark.createDataFrame(corpus(600), DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 4)] + [(1, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs.repartition(5), labels).collect()
    assert len(rows) == 604 and all(0 <= r["score"] <= 1 for r in rows)
    told = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 600]
    for column in ("score", "text_score", "page_score"):
        assert all((r[column] >= 0.5) == (r["doc_id"] % 3 > 0) for r in told), column


def test_every_unlabelled_document_gives_its_pseudo_label(spark, scratch):
    rows = corpus(600)
    docs = spark.createDataFrame(rows, DOCS).withColumn("label", F.when(F.col("doc_id") < 100, (F.col("doc_id") % 3 > 0).cast("int")))
    views = quality._store_views(docs.repartition(7), scratch + "/views")
    text, page = (np.array([f(*(r[c] for c in columns)) for r in rows], np.float32).astype(float) for f, columns in ((quality.text_features, (1,)), (quality.metadata_features, (2, 3, 4))))
    labels = np.array([float(i % 3 > 0) for i in range(100)])
    models = [quality.Logistic(v[:100], labels) for v in (text, page)]
    sums = quality.pseudo_label_sums(views, models, [m.weights for m in models])
    said = [m.logit(v[100:]) for m, v in zip(models, (text, page))]
    for i, (model, view, logit) in enumerate(zip(models, (text, page), said[::-1])):
        sure = np.abs(logit) >= np.log(quality.SURE / (1 - quality.SURE))
        assert sure.sum() >= 500
        np.testing.assert_allclose(sums[i], model.sums(view[100:][sure], (logit[sure] > 0).astype(float)), rtol=1e-6, atol=1e-6)


def test_tables_without_rows_or_labels(spark):
    docs = spark.createDataFrame(corpus(3), DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), none).collect() == []
