"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Terms are words and word beginnings that are markedly more frequent in toxic
examples.  The examples lie in an inverted index cut into blocks; the largest
weight of each term in a block bounds the cosine of all its examples, so a
query skips every block that can't reach its nearest neighbours so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.labels import labelled_sample
from tradeflow.llm.language_id import held_out, words_of
from tradeflow.llm.tables import read_table

EXAMPLES = 20_000
TERMS = 4096
LEAST_EVIDENCE = 20.0  # log-likelihood ratio statistic of a term against the label
STEMS = (4, 5)
NEIGHBOURS = 15
BLOCK = 2048
PRIOR_WEIGHT = 0.25


def terms_of(text: str | None) -> set[str]:
    """Distinct words of a text and their first letters, the latter marked with a star."""
    words = set(words_of(text or ""))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def _count(docs: DataFrame, chosen: set[str] | None) -> DataFrame:
    """Number of documents (text, label) with each term: term, toxic, clean."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                terms = terms_of(text.as_py())
                found[label == 1].update(terms if chosen is None else terms & chosen)
            terms = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in found[::-1])], names=["term", "toxic", "clean"])

    return docs.select("text", "label").mapInArrow(run, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_terms(examples: DataFrame) -> list[str]:
    """Up to ``TERMS`` terms that speak for toxicity most clearly."""
    totals = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    part = lambda seen, total: F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (share * total))).otherwise(0)
    evidence = 2 * (part("toxic", toxic) + part("clean", clean))
    scored = _count(examples, None).withColumn("evidence", evidence).where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("toxic") / toxic > F.col("clean") / clean))
    return [r["term"] for r in scored.orderBy(F.col("evidence").desc(), "term").limit(TERMS).select("term").collect()]


class ExampleIndex:
    """Labelled examples by term, in blocks with the largest weight of each term."""

    def __init__(self, weights: dict[str, float], examples: list[tuple[int, int, list[str]]]):
        self.weights, self.place = weights, {t: i for i, t in enumerate(weights)}
        silent = [label for _, label, terms in examples if not terms]
        self.base = (sum(silent) + 0.5) / (len(silent) + 1)  # toxic share of examples without any term
        examples = sorted((x for x in examples if x[2]), key=lambda x: sorted(x[2]))  # alike examples share blocks
        self.ids, self.labels = [x[0] for x in examples], np.array([x[1] for x in examples], float)
        self.prior = (self.labels.sum() + 0.5) / (len(self.labels) + 1)
        blocks = max(1, -(-len(examples) // BLOCK))
        self.largest = np.zeros((len(weights), blocks))
        lists: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for i, (_, _, terms) in enumerate(examples):
            for term, weight in self.vector(terms).items():
                rows, values = lists.setdefault((term, i // BLOCK), ([], []))
                rows.append(i % BLOCK)
                values.append(weight)
                self.largest[term, i // BLOCK] = max(self.largest[term, i // BLOCK], weight)
        self.postings = {key: (np.array(rows), np.array(values)) for key, (rows, values) in lists.items()}

    def vector(self, terms) -> dict[int, float]:
        """Unit vector of a text's terms."""
        norm = sum(self.weights[t] ** 2 for t in terms) ** 0.5
        return {self.place[t]: self.weights[t] / norm for t in sorted(terms)}

    def nearest(self, terms) -> list[tuple[float, int]]:
        """Cosine and index of the nearest examples, best first; equal ones in order of the index."""
        query = self.vector(terms)
        bounds = np.array(list(query.values())) @ self.largest[list(query)]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] < -best[-1][0] - 1e-12:
                break
            cosine = np.zeros(BLOCK)
            for term, weight in query.items():
                if posting := self.postings.get((term, block)):
                    cosine[posting[0]] += weight * posting[1]
            least = max(np.partition(cosine, BLOCK - NEIGHBOURS)[BLOCK - NEIGHBOURS], 1e-12)  # all that can be among the nearest
            best = sorted(best + [(-cosine[i], block * BLOCK + i) for i in np.flatnonzero(cosine >= least).tolist()])[:NEIGHBOURS]
        return [(-x, i) for x, i in best]

    def score(self, terms) -> tuple[float, list[int]]:
        """Toxic share among the nearest examples, weighted by cosine, and the ids of the three nearest."""
        if not terms or not self.ids:
            return self.base, []
        near = self.nearest(terms)
        votes = sum(x * self.labels[i] for x, i in near) + PRIOR_WEIGHT * self.prior
        return float(votes / (sum(x for x, _ in near) + PRIOR_WEIGHT)), [self.ids[i] for _, i in near[:3]]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1), predicted, and evidence (ids of the nearest examples).

    Learns from at most about ``EXAMPLES`` labelled rows that aren't held out;
    document frequencies count all documents.  Null and empty texts get the
    score of examples without any telling term; without labels all scores are 0.5.
    """
    examples = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", EXAMPLES)
    terms = choose_terms(examples)
    chosen = set(terms)
    total = docs.count()
    seen = {r["term"]: r["toxic"] + r["clean"] for r in _count(docs.select("text", F.lit(0).alias("label")), chosen).collect()} if terms else {}
    weights = {t: float(np.log((total + 1) / (seen.get(t, 0) + 1)) + 1) for t in terms}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(terms_of(x.as_py()) & chosen) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(pa.string()))], names=["doc_id", "label", "terms"])

    rows = examples.select("doc_id", "text", "label").mapInArrow(vectors, "doc_id long, label int, terms array<string>").collect()  # bounded by EXAMPLES
    index = ExampleIndex(weights, [tuple(r) for r in sorted(rows, key=lambda r: r["doc_id"])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.score(terms_of(x.as_py()) & chosen) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.float64()), pa.array([x for _, x in found], pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
