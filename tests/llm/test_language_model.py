"""The hidden Markov language model against a plain recursion and direct counts, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import language_model


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [[f"{stem}{i}{end}" for i in range(40)] for stem, end in (("the", "ing"), ("der", "ung"), ("le", "eux"))]
    rows = [(i, " ".join(rng.choices(vocabulary[i % 3], weights=range(1, 41), k=rng.choice([1, 5, 40, 300])))) for i in range(400)]
    return rows + [(400, None), (401, ""), (402, " \n"), (403, "Only NEW words"), (404, "THE1ing the1ing"), (404, "the1ing")]


def plain_forward(model, classes, known):
    state, total = model.first, 0.0
    for c, k in zip(classes, known):
        state = (state @ model.moves) * (model.favours[c] if k else 1.0)
        total += math.log(state.sum())
        state = state / state.sum()
    return total


def test_forward_and_counts_match_plain_recursion():
    rng = np.random.default_rng(1)
    moves = rng.dirichlet([1, 1, 1], 3)
    model = language_model.Model(rng.dirichlet([1, 1, 1]), moves, rng.random((7, 3)) + 0.1)
    sizes = [1, 2, 64, 65, 200, 3]
    first = np.concatenate(([0], np.cumsum(sizes)))
    classes, known = rng.integers(0, 7, first[-1]), rng.random(first[-1]) < 0.9
    found = model.log_ratio(classes, known, first)
    assert found == pytest.approx([plain_forward(model, classes[a:b], known[a:b]) for a, b in zip(first, first[1:])])

    uses, moved, firsts = model.expected(classes, first)
    sums = np.zeros((7, 3)), np.zeros((3, 3)), np.zeros(3)
    for a, b in zip(first, first[1:]):
        alpha, beta = [model.first], [np.ones(3)]
        for c in classes[a:b]:
            alpha.append((alpha[-1] @ moves) * model.favours[c])
            alpha[-1] = alpha[-1] / alpha[-1].sum()
        for c in classes[a:b][::-1]:
            beta.append(moves @ (model.favours[c] * beta[-1]))
            beta[-1] = beta[-1] / beta[-1].sum()
        beta = beta[::-1]
        sums[2][:] += alpha[0] * beta[0] / (alpha[0] @ beta[0])
        for t, c in enumerate(classes[a:b]):
            pair = alpha[t][:, None] * moves * (model.favours[c] * beta[t + 1])
            sums[1][:] += pair / pair.sum()
            sums[0][c] += pair.sum(axis=0) / pair.sum()
    for a, b in zip((uses, moved, firsts), sums):
        assert np.allclose(a, b)


def test_scores(spark, texts, scratch):
    df = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "1 AS word", "'x' AS block")
    found = language_model.score_texts(df, F.col("doc_id") % 5 != 0, scratch + "/work").collect()
    assert len(found) == len(texts)
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for i, t in texts if i % 5 for w in words(t))
    total, least = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = sorted((i, len(w), sum(x in counts for x in w), total, round(sum(math.log10((counts[x] + 0.1) / least) for x in w), 6)) for i, t in texts for w in [words(t)])
    assert sorted((r[0], r[1], r[2], r[3], round(r[4], 6)) for r in found) == expected
    held = [r for r in found if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.3 * sum(r["n_tokens"] for r in held)


def test_probabilities_add_up_to_one(spark, texts, scratch):
    """All texts of one word: known ones, an unknown one, and none."""
    learnt = spark.createDataFrame([r for r in texts if r[1]], "doc_id int, text string")
    vocabulary = sorted({w.lower() for _, t in texts for w in (t or "").split()})
    asked = spark.createDataFrame([(-1 - i, w) for i, w in enumerate([*vocabulary, "unknown-word"])], "doc_id int, text string")
    scores = language_model.score_texts(learnt.unionByName(asked), F.col("doc_id") >= 0, scratch + "/work", states=1).where("doc_id < 0").collect()
    counts = Counter(w for _, t in texts if t for w in [*t.lower().split(), None])
    end = math.log10((counts[None] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1)))
    assert sum(10 ** (r["score"] - end) for r in scores) + 10**end == pytest.approx(1, abs=1e-3)


def test_no_texts(spark, scratch):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert language_model.score_texts(none, F.lit(True), scratch + "/none").count() == 0
    unlearnt = language_model.score_texts(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string"), F.lit(False), scratch + "/unlearnt")
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in unlearnt.orderBy("doc_id").collect()] == [(3, 0, 0), (1, 0, 0)]
