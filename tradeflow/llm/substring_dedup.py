"""Removal of byte strings that have occurred before in a corpus, by prefix doubling.

Suffixes are ranked by ever longer prefixes: the rank of a prefix follows from
the pair of ranks of its two halves.  Ranks are fingerprints, so a task finds
them on its own, and Spark sorts them only to see which still occur more than
once.  After 32 bytes one suffix stands for all windows that share their
smallest rank; its rank over everything those windows span decides most of
them at once.  Suffixes that are unique drop out, and the rest are ranked again
at the full length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.key_exchange import SENT, answer, combine, count_blocks, covered, cut_keys, fingerprints, held_earlier, read_answer, scatter, send, text_bytes
from tradeflow.llm.tables import read_table, slices

WINDOW = 100
PREFIX = 32
BLOCK_BYTES = 4 << 20
SLICE_BYTES = 1 << 19
_BYTES = scatter(np.arange(1, 257, dtype=np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``width`` values from each position on."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


class Suffixes:
    """Ranks of the suffixes of a block of texts, which are in the order in which first copies stay.

    ``names`` ranks every window of ``window`` bytes.  Neighbouring windows
    with the same smallest 32-byte rank form a run from ``low`` to ``high``;
    ``keys`` holds that rank and the rank of all that the run spans.
    """

    def __init__(self, texts: pa.ChunkedArray, window: int):
        self.window = window
        self.data, self.starts = text_bytes(texts)
        self.names = np.zeros(len(self.data), np.uint64)
        parts = [self._rank(a, b) for a, b in slices(np.diff(self.starts), SLICE_BYTES)]
        parts = [x for x in parts if x] or [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.uint64), np.zeros(0, bool))]
        self.low, self.high, self.keys, self.periodic = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((self.keys[:, 1], self.keys[:, 0]))  # stable, so the first of equal keys is the first in the block
        new = np.ones(len(order), bool)
        new[1:] = (self.keys[order[1:]] != self.keys[order[:-1]]).any(axis=1)
        self.sent, self.is_first = self.keys[order[new]], np.zeros(len(order), bool)
        self.is_first[order[new]] = True
        self.place = np.zeros(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1

    def _rank(self, first: int, last: int):
        begin, end = self.starts[first], self.starts[last]
        if end - begin < self.window:
            return None
        short = fingerprints(_BYTES[self.data[begin:end]], PREFIX)
        size, level, names = PREFIX, 8, short
        while size < self.window:
            step = min(size, self.window - size)
            names = combine(names[:-step], names[step:], level)
            size, level = size + step, level + 1
        names = self.names[begin : begin + len(names)] = scatter(names)
        short, span = scatter(short), self.window - PREFIX + 1
        least = _sliding_min(short, span)
        text_end = np.repeat(self.starts[first + 1 : last + 1], np.diff(self.starts[first : last + 1]))[: len(names)] - begin
        whole = np.arange(len(names)) + self.window <= text_end
        begins, ends = whole.copy(), whole.copy()
        begins[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
        ends[:-1] &= ~whole[1:] | (least[1:] != least[:-1])
        low, high = np.flatnonzero(begins), np.flatnonzero(ends)
        if not len(low):
            return None
        # A run in which the smallest rank stands at several places may hold equal windows itself.
        near = np.lib.stride_tricks.sliding_window_view(short, span)
        periodic = low + near[low].argmin(axis=1) != high + span - 1 - near[high][:, ::-1].argmin(axis=1)
        spanned = scatter(combine(names[low], names[high], 20) + (high - low).astype(np.uint64)) ^ periodic.astype(np.uint64)
        return low + begin, high + begin, np.stack((scatter(least[low]), spanned), axis=1), periodic

    def repeated(self, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows that the first answers show to be copies, and those still to be ranked at full length."""
        verdict = read_answer(answers, 1, self.sent, buckets, bits=2)[self.place]
        copies = ~self.periodic & (verdict[:, 0] | ~self.is_first)
        open_ = self.periodic | (~copies & verdict[:, 1])
        return self._windows(copies), self._windows(open_)

    def _windows(self, runs: np.ndarray) -> np.ndarray:
        low, sizes = self.low[runs], self.high[runs] - self.low[runs] + 1
        return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _judge_runs(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    """For each run: has an earlier block the same run, and do runs with its smallest rank differ?"""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    short, spanned = keys[order].T
    same = short[1:] == short[:-1]
    out = np.zeros((len(keys), 2), bool)
    out[order[1:], 0] = same & (spanned[1:] == spanned[:-1])
    group = np.concatenate(([0], np.cumsum(~same)))
    ends = np.append(np.flatnonzero(~same), len(keys) - 1)
    begins = np.concatenate(([0], ends[:-1] + 1))
    out[order, 1] = (spanned[begins] != spanned[ends])[group]
    return out


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller integer id, or further ahead in
    the same one; rows that share an id follow each other by text.  Matches
    never cross documents and are judged on the input.  Returns the id column,
    n_bytes, n_removed, n_spans (removed runs) and kept (the bytes left over).
    A null text is empty; a null id comes first.  Strings are compared by
    64-bit fingerprints.
    """
    if not 2 * PREFIX <= window <= 4 * PREFIX:
        raise ValueError(f"a window must have {2 * PREFIX} to {4 * PREFIX} bytes")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    n = count_blocks(docs, block_bytes=block_bytes)
    # Blocks are ranges of ids, so that "in an earlier block" means "in an earlier document".
    bounds = docs.select(F.col("id").cast("double")).approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    ranged = docs.withColumn("at", F.coalesce(F.col("id").cast("double"), F.lit(float("-inf"))))
    blocks = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(ranged).select(F.col("range").cast("int").alias("block"), "id", "text") if len(splits) > 2 else docs.select(F.lit(0).alias("block"), "id", "text")

    def read(table: pa.Table) -> tuple[pa.Table, Suffixes]:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")]) if table.num_rows > 1 else table
        return table, Suffixes(table.column("text"), window)

    def rank_again(table: pa.Table, answers: pa.Table) -> pa.Table:
        suffixes = read(table)[1]
        names = np.unique(suffixes.names[suffixes.repeated(answers, n)[1]])
        return cut_keys(table.column("block")[0].as_py(), names[:, None], n)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, suffixes = read(table)
        copies, open_ = suffixes.repeated(answers, n)
        names, first, index = np.unique(suffixes.names[open_], return_index=True, return_inverse=True)
        again = read_answer(answers, 2, names[:, None], n)[:, 0][index]
        again |= first[index] != np.arange(len(open_))
        removed = covered(np.concatenate((copies, open_[again])), window, len(suffixes.data))
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = suffixes.starts[suffixes.starts < len(removed)]
        begins[inner] = removed[inner]  # a run never goes on in the next text
        gone, spans = (np.concatenate(([0], np.cumsum(x)))[suffixes.starts] for x in (removed, begins))
        left, ends = suffixes.data[~removed].tobytes(), (suffixes.starts - gone).tolist()
        kept = pa.array([left[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
        return pa.table([table.column("id"), np.diff(suffixes.starts), np.diff(gone), np.diff(spans), kept], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    first = answer(send(blocks, lambda t: read(t)[1].sent, n), 1, 2, _judge_runs)
    asked = blocks.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(rank_again, SENT)
    answers = first.unionAll(answer(asked, 2, 1, held_earlier))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts of every document, and a digest of what is left after removing strings of 100 bytes seen before."""
    found = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
