"""Quality scores by co-training a text classifier and a metadata classifier.

The two classifiers see different views of a document: its words and statistics
of its text, and its source, language and size.  In each round, each labels the
unlabelled documents that it is sure of for the other one.  At the end both are
calibrated on labelled rows that neither was fitted on, and combined.

Every document of the corpus can give a pseudo-label.  Both views are stored
once, and a fitting step sums what it needs over all of them on Spark, so only
sums of a fixed size reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.labels import sampled_labels
from tradeflow.llm.language_id import held_out
from tradeflow.llm.tables import read_table, stored
from tradeflow.session import work_dir

LABELLED = 12_000
ROUNDS = 3
STEPS = 2  # fitting steps in each round, from the weights of the round before
SURE = 0.95
CALIBRATION_PENALTY = 0.05  # of its two slopes, which few rows settle
CATEGORIES = 32
WORD_GROUPS = 64
WORD_PENALTY = 30.0  # of the weights of word groups; that of others is 1
STATISTICS = 11
_KINDS = np.full(256, 5)  # of bytes: lower-case letters, upper-case letters, digits, white space, other ASCII, the rest
_KINDS[:128] = 4
_KINDS[[*range(9, 14), 32]] = 3
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123] = 2, 1, 0


def text_features(text: str | None) -> list[float]:
    """Statistics of a text, then the shares of its distinct words in each of ``WORD_GROUPS`` hashed groups.

    The statistics are shares of kinds of bytes, word length, and how much
    words, neighbouring words and lines repeat.
    """
    data, words = (text or "").encode(), (text or "").split()
    if not words:
        return [0.0] * (STATISTICS - 1) + [1.0] + [0.0] * WORD_GROUPS
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=6) / len(data)
    lines, distinct = text.split("\n"), set(words)
    same = sum(map(str.__eq__, words, words[1:]))
    groups = np.bincount([zlib.crc32(w.encode()) % WORD_GROUPS for w in distinct], minlength=WORD_GROUPS) / len(distinct)
    return [*kinds.tolist(), len(data) / len(words) / 10, len(distinct) / len(words) ** 0.8, same / len(words), len(set(lines)) / len(lines), 0.0, *groups.tolist()]


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    """Hashed source and language, and the size; nulls are categories of their own."""
    out = [0.0] * (2 * CATEGORIES) + [np.log1p(max(n_chars or 0, 0)) / 10, float(n_chars is None)]
    for i, value in enumerate((source, lang)):
        out[i * CATEGORIES + zlib.crc32(repr(value).encode()) % CATEGORIES] = 1.0
    return out


class Logistic:
    """Logistic regression with a quadratic penalty, fitted by Newton steps on standardised features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, squares: int = 0, penalty: np.ndarray | float = 1.0):
        self.squares = squares  # the first so many features count squared as well
        features = self._expand(features)
        spread = features.std(axis=0)
        self.mean, self.scale = features.mean(axis=0), np.where(spread > 1e-6, spread, 1.0)
        self.weights = np.zeros(features.shape[1] + 1)
        self.penalty = np.ones(len(self.weights)) * penalty
        self.known = self._design(features), labels
        for _ in range(12):
            self.step()

    def _expand(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack((features, features[:, : self.squares] ** 2))

    def _design(self, expanded: np.ndarray) -> np.ndarray:
        return np.column_stack(((expanded - self.mean) / self.scale, np.ones(len(expanded))))

    def _sums(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
        return np.concatenate(([len(x)], x.T @ (p - labels), ((x * (p * (1 - p))[:, None]).T @ x).ravel()))

    def sums(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Number of rows, slope and curvature of the loss for each label; those of parts of the data add up."""
        x = self._design(self._expand(features))
        return np.stack([self._sums(x[labels == label], labels[labels == label]) for label in (0, 1)])

    def step(self, more: np.ndarray | None = None) -> None:
        """One Newton step on the labelled rows and on ``more``, the sums of other rows.

        The others together weigh as much as the labelled rows at most, and
        their labels have the same proportions: if one label is missing among
        them they don't count.
        """
        x, labels = self.known
        total = self._sums(x, labels)
        if more is not None and more[:, 0].all():
            shares = np.bincount(labels.astype(int), minlength=2) / more[:, 0]
            total = total + min(1.0, 1 / shares.max()) * shares @ more
        n = len(self.weights)
        self.weights = self.weights - np.linalg.solve(total[n + 1 :].reshape(n, n) + np.diag(self.penalty), total[1 : n + 1] + self.penalty * self.weights)

    def logit(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self._design(self._expand(features)) @ self.weights, -30, 30)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": None}  # tasks don't need the labelled rows


def _store_views(docs: DataFrame, path: str) -> DataFrame:
    """Both views of each document, with its label if it has one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [text_features(x.as_py()) for x in batch.column(2)]
            page = [metadata_features(*x) for x in zip(*(batch.column(i).to_pylist() for i in (3, 4, 5)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(v, pa.list_(pa.float32())) for v in (text, page))], names=["doc_id", "label", "text_view", "page_view"])

    return stored(docs.select("doc_id", "label", "text", "source", "lang", "n_chars").mapInArrow(run, "doc_id long, label int, text_view array<float>, page_view array<float>"), path)


def _matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The last two columns of a batch as matrices."""
    return [batch.column(i).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1) for i in (-2, -1)]


def pseudo_label_sums(views: DataFrame, models: list[Logistic], teachers: list[np.ndarray]) -> list[np.ndarray]:
    """For each model, the sums over all unlabelled documents that the other one's ``teachers`` weights are sure of."""
    bound = np.log(SURE / (1 - SURE))
    shapes = [(2, 1 + len(m.weights) + len(m.weights) ** 2) for m in models]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(shape) for shape in shapes]
        for batch in batches:
            if batch.num_rows:
                known = _matrices(batch)
                said = [m._design(m._expand(v)) @ w for m, v, w in zip(models, known, teachers)]
                for i, logit in ((0, said[1]), (1, said[0])):
                    chosen = np.abs(logit) >= bound
                    totals[i] += models[i].sums(known[i][chosen], (logit[chosen] > 0).astype(float))
        for i, total in enumerate(map(np.ravel, totals)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), i, np.int32)), pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["model", "place", "value"])

    unlabelled = views.where("label IS NULL").select("text_view", "page_view")
    sums = [np.zeros(shape) for shape in shapes]
    for r in unlabelled.mapInArrow(run, "model int, place int, value double").groupBy("model", "place").agg(F.sum("value").alias("value")).collect():  # as many rows as the models have sums
        sums[r["model"]].flat[r["place"]] = r["value"]
    return sums


def co_train(views: DataFrame) -> tuple[list[Logistic], Logistic] | None:
    """The two classifiers after all rounds, and the calibrated combination of their logits; None without rows of both labels."""
    rows = views.where("label IS NOT NULL").orderBy("doc_id").collect()  # bounded by LABELLED
    labels = np.array([r["label"] for r in rows], float)
    if len(rows) < 8 or not 0 < labels.sum() < len(labels):
        return None
    apart = np.arange(len(labels)) % 4 == 0
    known = [np.array([r[c] for r in rows], float) for c in ("text_view", "page_view")]
    penalty = np.concatenate((np.ones(STATISTICS), np.full(WORD_GROUPS, WORD_PENALTY), np.ones(STATISTICS + 1)))
    models = [Logistic(known[0][~apart], labels[~apart], STATISTICS, penalty), Logistic(known[1][~apart], labels[~apart])]
    for _ in range(ROUNDS):
        teachers = [m.weights for m in models]
        for _ in range(STEPS):
            for model, sums in zip(models, pseudo_label_sums(views, models, teachers)):
                model.step(sums)
    return models, Logistic(np.column_stack([m.logit(v[apart]) for m, v in zip(models, known)]), labels[apart], penalty=CALIBRATION_PENALTY)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1, higher is better), predicted, text_score and page_score.

    Learns from at most about ``LABELLED`` labelled rows that aren't held out,
    and from all other documents by pseudo-labels.  Null texts and metadata are
    features of their own.  Without rows of both labels all scores are 0.5.
    Other columns of ``docs`` don't matter.
    """
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars")
    sample = sampled_labels(labels, "quality", LABELLED)
    views = _store_views(docs.join(F.broadcast(sample), "doc_id", "left"), work_dir(docs.sparkSession, "quality") + "/views")  # the sample is bounded by LABELLED
    models = co_train(views)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits, score = np.zeros((batch.num_rows, 2)), np.full(batch.num_rows, 0.5)
            if models and batch.num_rows:
                logits = np.column_stack([m.logit(v) for m, v in zip(models[0], _matrices(batch))])
                score = 1 / (1 + np.exp(-models[1].logit(logits)))
            parts = 1 / (1 + np.exp(-logits))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (score, parts[:, 0].copy(), parts[:, 1].copy()))], names=["doc_id", "score", "text_score", "page_score"])

    scored = views.select("doc_id", "text_view", "page_view").mapInArrow(run, "doc_id long, score double, text_score double, page_score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_score", "page_score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
