"""A hidden Markov language model of a whole corpus, and the likelihood of each text under it.

A word's probability in a state is its share of all words, which is counted
exactly, times how much the state favours the word's class.  Frequent words are
a class each; the others share classes by their spelling.  So the states are
trained on a table of classes with a fixed bound, while the counts of words
grow with the corpus and stay spread over the cluster.

Texts are cut into runs of words that are worked on side by side.  The
transfer matrices of a text's runs are then multiplied, which gives the exact
forward recursion over the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.key_exchange import count_blocks, scatter
from tradeflow.llm.passage_dedup import Words
from tradeflow.llm.tables import HashedLookup, read_table, slices, stored
from tradeflow.session import work_dir

STATES = 4
ROUNDS = 4
FREQUENT = 20_000  # words with more than 1 / FREQUENT of all tokens are a class each, so there are fewer than that
SPELLINGS = 4096
RUN = 64
RESCALE = 8  # steps after which likelihoods are scaled again
SLICE_BYTES = 1 << 21
ADDED = 0.1  # to every word's count
PRIOR = 50.0  # tokens of average text that each state has seen besides its own
END = np.uint64(1)  # stands for the end of a text
STAY = 0.98  # chance of staying in a state before training


class _Tokens:
    """The tokens of some texts in a row: lower-case words, and an end after each text."""

    def __init__(self, texts: pa.ChunkedArray):
        words = Words(texts, lower=True)
        n = len(words.first) - 1
        self.ends = words.first[1:] + np.arange(n)
        self.hashes = np.insert(words.hashes, words.first[1:], END)
        self.first = np.concatenate(([0], self.ends + 1))
        self.spelling = np.insert(self._spellings(words), words.first[1:], 0)

    @staticmethod
    def _spellings(words: Words) -> np.ndarray:
        """A class from the last three bytes of each word and whether it has more."""
        padded = np.concatenate((np.zeros(3, np.uint8), words.data))
        long = np.minimum(words.ends - words.starts, 4)
        code = long.astype(np.uint64)
        for back in (1, 2, 3):
            code = code * np.uint64(256) + np.where(long >= back, padded[words.ends + 3 - back], 0)
        return (scatter(code) >> np.uint64(52)).astype(np.int64)  # SPELLINGS values


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for a, b in slices(pc.binary_length(table.column("text")).to_numpy(), SLICE_BYTES):
            yield table.slice(a, b - a)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint, spelling class and number of each word of some texts."""
    for table in _text_slices(batches):
        tokens = _Tokens(table.column("text"))
        words, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "spelling": tokens.spelling[first], "n": counts})


class _Classes:
    """The class of each token, and each state's favour for it."""

    def __init__(self, frequent: np.ndarray, shares: np.ndarray):
        self.lookup = HashedLookup(frequent.view(np.uint64), np.arange(len(frequent)))
        self.n_frequent, self.shares = len(frequent), shares  # of all classes: frequent words, then spellings

    def of(self, tokens: _Tokens) -> np.ndarray:
        found = self.lookup.get(tokens.hashes).astype(np.int64)
        return np.where(found >= 0, found, self.n_frequent + tokens.spelling)


class _Runs:
    """Texts cut into runs of ``RUN`` tokens at most.

    Runs are kept from the longest to the shortest, and tokens by their place
    in a run, so that each step works on neighbouring rows.
    """

    def __init__(self, first: np.ndarray):
        counts = -(-np.diff(first) // RUN)
        self.begin = np.concatenate(([0], np.cumsum(counts)))  # first run of each text
        starts = np.repeat(first[:-1], counts) + (np.arange(self.begin[-1]) - np.repeat(self.begin[:-1], counts)) * RUN
        sizes = np.diff(np.append(starts, first[-1]))
        self.order = np.argsort(-sizes, kind="stable")
        active = np.searchsorted(-sizes[self.order], -np.arange(RUN), side="left")  # runs with more than t tokens
        self.tokens = np.concatenate([starts[self.order[:n]] + t for t, n in enumerate(active)])
        ends = np.cumsum(active)
        self.steps = [slice(end - n, end) for end, n in zip(ends.tolist(), active.tolist()) if n]


def _transfers(favours: np.ndarray, moves: np.ndarray, runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
    """Product of the steps of each run (run, state before, state after), scaled, and the logarithm of its scale."""
    k = len(moves)
    out, scale = np.repeat(np.eye(k)[None], len(runs.order), axis=0), np.zeros(len(runs.order))
    for t, step in enumerate(runs.steps):
        n = step.stop - step.start
        np.multiply((out[:n].reshape(-1, k) @ moves).reshape(-1, k, k), favours[step, None, :], out=out[:n])
        if t % RESCALE == RESCALE - 1:
            size = out[:n].max(axis=(1, 2))
            out[:n] /= size[:, None, None]
            scale[:n] += np.log(size)
    back = np.argsort(runs.order)
    return out[back], scale[back]


def _along_texts(transfers: np.ndarray, scale: np.ndarray, begin: np.ndarray, first_state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State before each run from all that precedes it, and the log-likelihood of each text."""
    runs = np.diff(begin)
    before = np.zeros((begin[-1], len(first_state)))
    state, total = np.repeat(first_state[None], len(runs), axis=0), np.zeros(len(runs))
    order = np.argsort(-runs, kind="stable")
    for t in range(runs.max(initial=0)):
        now = order[: np.searchsorted(-runs[order], -t, side="left")]
        at = begin[now] + t
        before[at] = state[now]
        step = np.einsum("ti,tij->tj", state[now], transfers[at])
        size = step.sum(axis=1)
        state[now] = step / size[:, None]
        total[now] += np.log(size) + scale[at]
    return before, total


class Model:
    """States of a trained model: first state, moves between states, and favour of each state for each class."""

    def __init__(self, first: np.ndarray, moves: np.ndarray, favours: np.ndarray):
        self.first, self.moves, self.favours = first, moves, favours

    def log_ratio(self, classes: np.ndarray, known: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-likelihood of each text above that of its words taken one by one; unknown words favour no state."""
        runs = _Runs(first)
        favours = np.where(known[runs.tokens, None], self.favours[classes[runs.tokens]], 1.0)
        return _along_texts(*_transfers(favours, self.moves, runs), runs.begin, self.first)[1]

    def expected(self, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected uses of each class by each state, moves between states, and first states."""
        runs, k = _Runs(first), len(self.first)
        classes = classes[runs.tokens]
        favours = self.favours[classes]
        transfers, scale = _transfers(favours, self.moves, runs)
        forward = _along_texts(transfers, scale, runs.begin, self.first)[0]
        backward = np.ones_like(forward)  # after each run, from all that follows
        counts = np.diff(runs.begin)
        order = np.argsort(-counts, kind="stable")
        for t in range(counts.max(initial=0) - 1, 0, -1):  # t-th run from a text's start
            at = runs.begin[order[: np.searchsorted(-counts[order], -t, side="left")]] + t
            step = np.einsum("tij,tj->ti", transfers[at], backward[at])
            backward[at - 1] = step / step.sum(axis=1)[:, None]

        state, backward = forward[runs.order], backward[runs.order]
        moved_to, used = np.empty_like(favours), np.empty_like(favours)  # before and after the token is seen
        moved, begins = np.zeros((k, k)), np.isin(runs.order, runs.begin[:-1])
        before = []
        for t, step in enumerate(runs.steps):
            before.append(state[: step.stop - step.start])
            moved_to[step] = before[-1] @ self.moves
            state = moved_to[step] * favours[step]
            if t % RESCALE == RESCALE - 1:
                state /= state.sum(axis=1)[:, None]
        for t in range(len(runs.steps) - 1, -1, -1):
            step = runs.steps[t]
            n = step.stop - step.start
            after = favours[step] * backward[:n]
            both = moved_to[step] * after
            size = both.sum(axis=1)[:, None]
            np.divide(both, size, out=used[step])
            moved += before[t].T @ (after / size)
            backward[:n] = after @ self.moves.T
            if t % RESCALE == 0:
                backward[:n] /= backward[:n].sum(axis=1)[:, None]
        firsts = forward[runs.order] * backward
        firsts = (firsts / firsts.sum(axis=1)[:, None])[begins].sum(axis=0)
        uses = np.stack([np.bincount(classes, weights=used[:, i], minlength=len(self.favours)) for i in range(k)], axis=1)
        return uses, moved * self.moves, firsts


def _first_model(classes: _Classes, states: int) -> Model:
    """States that favour classes at random but alike on every run, and that mostly last."""
    lean = np.exp(np.random.default_rng(5).normal(0, 0.7, (len(classes.shares), states)))
    favours = lean / np.maximum((lean * classes.shares[:, None]).sum(axis=0), 1e-300)
    moves = np.full((states, states), (1 - STAY) / max(1, states - 1))
    np.fill_diagonal(moves, STAY if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), moves, favours)


def _better_model(docs: DataFrame, classes: _Classes, model: Model) -> Model:
    """One round of Baum-Welch: every partition counts with the model, and Spark adds up the counts."""
    k, n = len(model.first), len(classes.shares)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((classes, model))  # fewer than FREQUENT + SPELLINGS rows of k numbers

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, model = shared.value
        sums = np.zeros((n + k + 1, k))
        for table in _text_slices(batches):
            tokens = _Tokens(table.column("text"))
            uses, moves, firsts = model.expected(classes.of(tokens), tokens.first)
            sums += np.concatenate((uses, moves, firsts[None]))
        rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch({"row": rows, **{f"s{i}": sums[rows, i] for i in range(k)}})

    names = [f"s{i}" for i in range(k)]
    summed = docs.select("text").mapInArrow(count, "row long, " + ", ".join(f"{s} double" for s in names)).groupBy("row").agg(*[F.sum(s).alias(s) for s in names])
    found = summed.toArrow()  # one row a class
    sums = np.zeros((n + k + 1, k))
    sums[found.column("row").to_numpy()] = np.stack([found.column(s).to_numpy() for s in names], axis=1)
    shared.destroy()
    uses, moves, firsts = sums[:n] + PRIOR * classes.shares[:, None], sums[n : n + k] + 1, sums[-1] + 1
    shares = uses / uses.sum(axis=0)
    return Model(firsts / firsts.sum(), moves / moves.sum(axis=1)[:, None], shares / np.maximum(classes.shares, 1e-300)[:, None])


def score_texts(docs: DataFrame, learn: F.Column, folder: str, states: int = STATES, rounds: int = ROUNDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-likelihood of every text under a model learnt from those where ``learn`` holds.

    Tokens are runs of anything but white space, with A-Z in lower case, and an
    end after each text; a null text has only the end.  With c the count of a
    token, N of all and V the number of different ones in what is learnt from,
    a token's share is (c + 0.1) / (N + 0.1 (V + 1)).  Returns the id column,
    n_tokens, n_known (tokens with c > 0), train_tokens (N), base_score (log10 of
    the product of the shares) and score (log10 of the model's probability of
    the text).  Words are told apart by 64-bit fingerprints.  ``folder`` is a
    new one that all executors share.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), learn.alias("learn"))
    known = docs.where("learn").select("text")
    counted = known.mapInArrow(_count_words, "word long, spelling long, n long")
    counts = stored(counted.groupBy("word").agg(F.sum("n").alias("n"), F.min("spelling").alias("spelling")), f"{folder}/counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * FREQUENT > total).select("word", "n").orderBy("word").toArrow()  # fewer than FREQUENT
    rare = counts.where(F.col("n") * FREQUENT <= total).groupBy("spelling").agg((F.sum("n") + ADDED * F.count("*")).alias("n")).toArrow()
    shares = np.zeros(len(frequent) + SPELLINGS)
    shares[: len(frequent)] = frequent.column("n").to_numpy() + ADDED
    shares[len(frequent) + rare.column("spelling").to_numpy()] = rare.column("n").to_numpy()
    classes = _Classes(frequent.column("word").to_numpy(), shares / max(1, shares.sum()))

    model = _first_model(classes, states if total else 1)
    for _ in range(rounds if total else 0):
        model = _better_model(known, classes, model)
    shared = docs.sparkSession.sparkContext.broadcast((classes, model))

    n = count_blocks(docs)
    blocks = docs.select(F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int").alias("block"), "id", "text")

    def words_of(table: pa.Table) -> pa.Table:
        words = np.unique(np.concatenate([_Tokens(t.column("text")).hashes for t in _text_slices(table.to_batches())]))
        return pa.table({"block": pa.array(np.full(len(words), table.column("block")[0].as_py(), np.int32)), "word": words.view(np.int64)})

    asked = blocks.groupBy("block").applyInArrow(words_of, "block int, word long")
    answers = asked.join(counts.select("word", "n"), "word")
    least = total + ADDED * (different + 1)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        classes, model = shared.value
        order = np.argsort(words := answers.column("word").to_numpy())
        words, counts = np.append(words[order], 0), np.append(answers.column("n").to_numpy()[order], 0)
        parts = []
        for part in _text_slices(table.to_batches()):
            tokens = _Tokens(part.column("text"))
            hashes = tokens.hashes.view(np.int64)
            at = np.searchsorted(words[:-1], hashes)
            count = np.where(words[at] == hashes, counts[at], 0)
            base = np.add.reduceat(np.log10((count + ADDED) / least), tokens.first[:-1])
            more = model.log_ratio(classes.of(tokens), count > 0, tokens.first) / math.log(10)
            parts.append(pa.table([part.column("id"), np.diff(tokens.first), np.add.reduceat((count > 0).astype(np.int64), tokens.first[:-1]), np.full(len(part), total), base, base + more], names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.concat_tables(parts)

    id_type = docs.schema["id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, f"`{id_col}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of all documents under a model learnt from about nine tenths of them."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, ~held, work_dir(spark, "language-model"))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
