"""Ask for many 64-bit keys at once whether other parts of a corpus hold them too.

Documents are grouped into blocks of some megabytes.  Each block sends its
sorted distinct keys, cut by their leading bits into buckets; one task compares
all keys of a bucket and answers every block with one bit for each key it sent,
in the same order.  A key that fills a third of the corpus still arrives only
once from each block, and no answer is larger than what was asked.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
SENT = "bucket int, part int, keys binary"
ANSWERS = "block int, turn int, bucket int, bits binary"


def count_blocks(docs: DataFrame, text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks that hold about ``block_bytes`` of text each."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, math.ceil(size / block_bytes))


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts, with the end last; null is empty."""
    texts = pa.concat_arrays(pc.fill_null(column, "").chunks) if column.num_chunks else pa.array([], pa.string())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    starts = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, dtype=np.uint8)
    return data, starts - starts[0]


def spaced_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``text_bytes``, with one space added after every text."""
    data, starts = text_bytes(column)
    return np.insert(data, starts[1:], np.uint8(0x20)), starts + np.arange(len(starts))


def bucket_bits(buckets: int) -> int:
    """Number of leading key bits that choose a bucket."""
    return (buckets - 1).bit_length()


def cut_keys(block: int, keys: np.ndarray, buckets: int, narrow: bool = False) -> pa.Table:
    """Rows that send a block's keys.

    ``keys`` are rows of one or more unsigned 64-bit columns, sorted by the
    first, whose leading bits choose the bucket.  If ``narrow``, only the 32
    bits after those are sent.
    """
    bits = bucket_bits(buckets)
    bucket = (keys[:, 0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), dtype=np.int64)
    found, starts = np.unique(bucket, return_index=True)
    ends = [*starts[1:].tolist(), len(keys)]
    if narrow:
        keys = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    parts = [keys[a:b].tobytes() for a, b in zip(starts.tolist(), ends)]
    return pa.table({"bucket": pa.array(found, pa.int32()), "part": pa.array([block] * len(found), pa.int32()), "keys": pa.array(parts, pa.binary())})


def send(blocks: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], buckets: int) -> DataFrame:
    """Keys of every block, where ``keys_of`` gets a block's rows."""
    return blocks.groupBy("block").applyInArrow(lambda t: cut_keys(t.column("block")[0].as_py(), keys_of(t), buckets), SENT)


def answer(sent: DataFrame, turn: int, width: int, judge: Callable[[np.ndarray, np.ndarray], np.ndarray], narrow: bool = False) -> DataFrame:
    """Answer every block with the bits that ``judge`` gives to its keys.

    ``judge`` gets all keys of a bucket (rows of ``width`` columns) in order of
    their blocks, and the block of each; it returns one row of booleans for
    each key.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        parts = [np.frombuffer(x.as_py(), dtype=np.uint32 if narrow else np.uint64).reshape(-1, width) for x in table.column("keys")]
        sizes = np.array([len(x) for x in parts])
        verdict = judge(np.concatenate(parts), np.repeat(table.column("part").to_numpy(), sizes))
        ends = np.cumsum(sizes)
        bits = [np.packbits(verdict[end - size : end]).tobytes() for size, end in zip(sizes, ends)]
        n = len(parts)
        return pa.table({"block": table.column("part"), "turn": pa.array([turn] * n, pa.int32()), "bucket": table.column("bucket"), "bits": pa.array(bits, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(run, ANSWERS)


def read_answer(answers: pa.Table, turn: int, keys: np.ndarray, buckets: int, bits: int = 1) -> np.ndarray:
    """The answers to the keys that the block has sent, a row of ``bits`` booleans for each."""
    if not len(keys):
        return np.zeros((0, bits), dtype=bool)
    own = answers.filter(pc.equal(answers.column("turn"), turn)).sort_by("bucket").column("bits").to_pylist()
    sizes = [len(np.frombuffer(x.as_py(), dtype=np.uint64)) // keys.shape[1] for x in cut_keys(0, keys, buckets).column("keys")]
    return np.concatenate([np.unpackbits(np.frombuffer(x, dtype=np.uint8), count=n * bits).reshape(-1, bits) for x, n in zip(own, sizes, strict=True)]).astype(bool)


def held_elsewhere(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    """For single-column keys: does another block hold the key too?"""
    order = np.argsort(keys[:, 0], kind="stable")
    same = keys[order[1:], 0] == keys[order[:-1], 0]  # a block sends a key once, so neighbours are of two blocks
    out = np.zeros((len(keys), 1), dtype=bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def held_earlier(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    """For single-column keys: does a block with a smaller number hold the key too?"""
    order = np.argsort(keys[:, 0], kind="stable")
    out = np.zeros((len(keys), 1), dtype=bool)
    out[order[1:][keys[order[1:], 0] == keys[order[:-1], 0]]] = True
    return out


def combine(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """Fingerprint of two neighbouring pieces from the fingerprints of each.

    The factors of the levels are unrelated; otherwise changes at a few places of a long piece could cancel out.
    """
    return left * np.uint64(int.from_bytes(sha256(b"%d" % level).digest()[:8], "little") | 1) + right


def scatter(values: np.ndarray) -> np.ndarray:
    """Spread fingerprints evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def fingerprints(units: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of the ``width`` units from each position on, by doubling the length.

    The last ``width - 1`` positions, which have too few units, are left out.
    """
    size, level = 1, 0
    while size < width:
        step = min(size, width - size)  # the last step may overlap
        units = combine(units[: len(units) - step], units[step:], level)
        size, level = size + step, level + 1
    return units


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    begun = np.cumsum(np.bincount(starts, minlength=size + width))
    begun[width:] -= begun[:-width].copy()
    return begun[:size] > 0
