"""Removal of word passages that occur more than once in a corpus.

Anchors sit at the positions of a difference cover: for any two word positions
there is a shift, smaller than the period, that brings both onto cover
positions.  So two equal windows always share an aligned anchor, and hashing
short windows at a quarter of the positions finds every long match.  Around
repeated anchors the full windows are then compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.key_exchange import SENT, answer, count_blocks, covered, cut_keys, fingerprints, held_elsewhere, read_answer, scatter, send, spaced_bytes
from tradeflow.llm.tables import read_table, slices

PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # their differences modulo the period are all numbers from 0 to 20
WINDOW = 35
SLICE_BYTES = 1 << 19


class Words:
    """The words of a block of texts: runs of bytes other than space and 0x09 to 0x0D."""

    def __init__(self, texts: pa.ChunkedArray, lower: bool = False):
        self.data, text_starts = spaced_bytes(texts)
        if lower:
            self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + np.uint8(32), self.data)
        self.starts, self.ends, self.hashes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if found := [self._cut(text_starts[a], text_starts[b]) for a, b in slices(np.diff(text_starts), SLICE_BYTES)]:
            self.starts, self.ends, self.hashes = (np.concatenate(x) for x in zip(*found))
        self.first = np.searchsorted(self.starts, text_starts)  # word that each text begins with; the number of words last

    def _cut(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and fingerprint of each word between two positions."""
        data = self.data[begin:end]
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        change = np.diff(inside.astype(np.int8), prepend=np.int8(0))
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        if not len(starts):
            return starts, ends, np.zeros(0, np.uint64)
        offset = np.arange(len(data)) - starts[np.cumsum(change == 1) - 1]
        marks = scatter(scatter((offset.astype(np.uint64) << np.uint64(8)) + data + np.uint64(1)))  # once leaves sums alike for numbers of equal digit sums
        marks[~inside] = 0
        return starts + begin, ends + begin, scatter(np.add.reduceat(marks, starts))

    def windows(self, width: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen words that begin a window of ``width`` words within their text, and its fingerprint."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        at = np.flatnonzero(chosen & (left >= width))
        return at, scatter(fingerprints(self.hashes, width)[at]) if len(at) else np.zeros(0, np.uint64)

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows of ``width`` words that begin at cover positions of their text."""
        place = np.arange(len(self.starts)) - np.repeat(self.first[:-1], np.diff(self.first))
        return self.windows(width, np.isin(place % PERIOD, COVER))

    def without(self, removed: np.ndarray) -> list[bytes]:
        """Each text's words that aren't removed, joined by one space."""
        kept = np.flatnonzero(~removed)
        change = np.zeros(len(self.data) + 1, np.int8)
        change[self.starts[kept]] += 1
        change[self.ends[kept] + 1] -= 1  # with the separator after the word
        data = self.data.copy()
        data[self.ends] = 0x20
        joined = data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)].tobytes()
        ends = np.concatenate(([0], np.cumsum(self.ends[kept] + 1 - self.starts[kept])))[np.searchsorted(kept, self.first)].tolist()
        return [joined[a : max(a, b - 1)] for a, b in zip(ends, ends[1:])]


def _repeated(hashes: np.ndarray, answers: pa.Table, turn: int, buckets: int) -> np.ndarray:
    """Which fingerprints occur again, in the block or by the answers in another one."""
    sent, index, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return ((counts > 1) | read_answer(answers, turn, sent[:, None], buckets)[:, 0])[index]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    Windows lie within one document and are judged on the input, so all copies
    of a passage go.  Returns the id column, n_words, n_removed and kept_text,
    the words left over joined by one space.  A null text has no words; repeated
    rows count as copies of each other.  Words are compared by 64-bit
    fingerprints of their sequences.
    """
    if window <= PERIOD:
        raise ValueError(f"a window must have more than {PERIOD} words")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    n = count_blocks(docs)
    blocks = docs.select(F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int").alias("block"), "id", "text")

    def anchors(table: pa.Table) -> np.ndarray:
        return np.unique(Words(table.column("text")).anchors(window - PERIOD + 1)[1])[:, None]

    def around_anchors(words: Words, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = words.anchors(window - PERIOD + 1)
        at = at[_repeated(hashes, answers, 1, n)]
        return words.windows(window, covered(np.maximum(at - PERIOD + 1, 0), PERIOD, len(words.starts)))

    def windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes = around_anchors(Words(table.column("text")), answers)[1]
        return cut_keys(table.column("block")[0].as_py(), np.unique(hashes)[:, None], n)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = Words(table.column("text"))
        at, hashes = around_anchors(words, answers)
        removed = covered(at[_repeated(hashes, answers, 2, n)], window, len(words.starts))
        gone = np.concatenate(([0], np.cumsum(removed)))[words.first]
        texts = pa.array(words.without(removed), pa.binary()).view(pa.string())  # bytes stay as they are, even if they aren't UTF-8
        return pa.table([table.column("id"), np.diff(words.first), np.diff(gone), texts], names=[id_col, "n_words", "n_removed", "kept_text"])

    first = answer(send(blocks, anchors, n), 1, 1, held_elsewhere)
    asked = blocks.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(windows, SENT)
    answers = first.unionAll(answer(asked, 2, 1, held_elsewhere))
    id_type = docs.schema["id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, f"`{id_col}` {id_type}, n_words long, n_removed long, kept_text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document, and a digest of what is left after removing repeated passages of 35 words."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
