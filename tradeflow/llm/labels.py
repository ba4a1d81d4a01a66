"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.language_id import held_out


def sampled_labels(labels: DataFrame, column: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``labels`` at most: doc_id, and ``column`` as an integer ``label``.

    Held-out rows and null labels are left out; of repeated labels the largest counts.
    """
    known = labels.where(~held_out() & F.col(column).isNotNull()).groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    share = min(1.0, limit / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, limit: int) -> DataFrame:
    """The rows of ``docs`` that :func:`sampled_labels` has labels for, with their ``label``."""
    return docs.join(F.broadcast(sampled_labels(labels, column, limit)), "doc_id")  # bounded by the limit
