"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

Texts are split by the vocabulary's pattern and each distinct piece is encoded
once per task.  New pieces are gathered by length into padded matrices of
token ids, where every row merges its leftmost lowest-ranked pair in each
round; ranks come from a hashed table of all mergeable pairs.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.tables import HashedLookup, read_table, slices

# The split pattern the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
SLICE_CHARS = 1 << 20
KEPT_PIECES = 100_000
LONGEST_ROW = 1024
_NONE = np.int32(2**31 - 1)


class Vocabulary:
    """The tokens of a rank file, and the pairs of tokens that merge into another."""

    def __init__(self, content: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = self.pair_rank
        left, right = np.array(list(pairs), dtype=np.uint64).reshape(-1, 2).T
        self.pairs = HashedLookup((left << np.uint64(32)) | right, np.fromiter(pairs.values(), dtype=np.int32))
        del self.pair_rank  # made again if a very long piece needs it

    @cached_property
    def pair_rank(self) -> dict[tuple[int, int], int]:
        """Rank of the merged token by pair of tokens."""
        ranks = self.ranks
        return {(ranks[t[:i]], ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merged token; the largest int where the pair doesn't merge or holds padding."""
        ranks = self.pairs.get((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))
        return np.where((ranks < 0) | (right < 0), _NONE, ranks)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as packed little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self._encode_long(piece)
            else:
                buckets.setdefault(len(piece) if len(piece) < 16 else 1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in buckets.items():
            step = max(1, (1 << 20) // width)
            for start in range(0, len(members), step):
                self._merge_rows([pieces[i] for i in members[start : start + step]], width, members[start : start + step], out)
        return out

    def _merge_rows(self, pieces: list[bytes], width: int, members: list[int], out: list[bytes]) -> None:
        """Encode pieces of up to ``width`` bytes: one merge for every row in each round."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        filled = np.arange(width) < sizes[:, None]
        ids = np.full((len(pieces), width), -1, dtype=np.int32)
        ids[filled] = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        rows = np.array(members)
        ranks = self.merge_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)  # the first of equal ranks
            every = np.arange(len(rows))
            least = ranks[every, at]
            if (done := least == _NONE).any():
                whole = ids[done]
                packed = whole[whole >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((whole >= 0).sum(axis=1))).tolist()
                for row, a, b in zip(rows[done].tolist(), [0, *ends], ends):
                    out[row] = packed[a:b]
                rows, ids, ranks, at, least = rows[~done], ids[~done], ranks[~done], at[~done], least[~done]
                every = np.arange(len(rows))
                if not len(rows):
                    return
            ids[every, at] = least
            keep = np.ones(ids.shape, dtype=bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)  # each row has lost one token
            ranks = ranks[keep[:, 1:]].reshape(len(rows), -1)
            if not ids.shape[1] > 1:
                ranks = np.full((len(rows), 1), _NONE, dtype=np.int32)
                continue
            has = at > 0
            ranks[every[has], at[has] - 1] = self.merge_ranks(ids[every[has], at[has] - 1], ids[every[has], at[has]])
            has = at < ids.shape[1] - 1
            ranks[every[has], at[has]] = self.merge_ranks(ids[every[has], at[has]], ids[every[has], at[has] + 1])

    def _encode_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, ordered by a heap instead of rounds over its whole length."""
        ids = self.bytes[np.frombuffer(piece, dtype=np.uint8)].tolist()
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(end - 1) if (r := self.pair_rank.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= end or ids[j] != right:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (r := self.pair_rank.get((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0], dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


class Encoder:
    """Encodes texts and remembers the pieces met so far, up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.split, self.known = vocabulary, regex.compile(SPLIT_PATTERN).findall, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.vocabulary.encode_pieces([x.encode() for x in new])))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def _per_task(content: bytes, columns: Callable[[Encoder, list[str]], list[list]], schema: pa.Schema):
    """A mapInArrow function that adds columns computed from the last input column, a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(content))
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, stop in slices(np.array([len(x.as_buffer()) if x.is_valid else 0 for x in texts]), SLICE_CHARS):
                added = columns(encoder, [x or "" for x in texts[start:stop].to_pylist()])
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(x, type=f.type) for x, f in zip(added, schema))], names=[*part.schema.names[:-1], *schema.names])

    return run


def read_ranks(ranks_path: str) -> bytes:
    """Content of a rank file on the submitting machine, about a megabyte, to be sent along with the tasks."""
    with open(ranks_path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text: id column, n_tokens, token_ids (packed little-endian unsigned 32-bit integers).

    A null text counts as empty and has no tokens.  Repeated ids keep a row each.
    """
    schema = pa.schema([("n_tokens", pa.int64()), ("token_ids", pa.binary())])

    def columns(encoder: Encoder, texts: list[str]) -> list[list]:
        ids = encoder.encode(texts)
        return [[len(x) // 4 for x in ids], ids]

    kept = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(_per_task(read_ranks(ranks_path), columns, schema), f"`{id_col}` {id_type}, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """The text bytes of every row of packed ``token_ids``; null ids count as none."""
    content = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(content)
        for batch in batches:
            texts = pa.array([vocabulary.decode(x.as_py() or b"") for x in batch.column(1)], type=pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=[batch.schema.names[0], "decoded"])

    kept = encoded.select(F.col(id_col), "token_ids")
    return kept.mapInArrow(run, f"`{id_col}` {kept.schema[0].dataType.simpleString()}, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids again, and return the digests of both in one pass.

    Returns the id column, n_tokens, ids_sha256 (of the packed ids) and
    decoded_sha256 (of the decoded bytes), for a check that a corpus survives
    tokenisation.  A null text counts as empty.
    """
    schema = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def columns(encoder: Encoder, texts: list[str]) -> list[list]:
        ids = encoder.encode(texts)
        return [[len(x) // 4 for x in ids], [sha256(x).hexdigest() for x in ids], [sha256(encoder.vocabulary.decode(x)).hexdigest() for x in ids]]

    kept = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(_per_task(read_ranks(ranks_path), columns, schema), f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def corpus_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, data_dir, "documents"), os.path.join(folder, RANKS_FILE))
