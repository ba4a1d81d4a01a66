"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary.
The likelihood of a word is the sum over all ways to cut it into pieces,
computed by the forward algorithm; pieces never cross words, so a text's
likelihood is the product over its words and each distinct word is scored once
per task.  The piece probabilities are fitted by expectation maximisation on
labelled texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.tables import HashedLookup, read_table, slices

PIECES_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
WORD_START = "▁"
LONGEST_PIECE = 12
LONGEST_WORD = 40
UNSEEN = 1e-9
SLICE_CHARS = 1 << 20
KEPT_WORDS = 400_000
_BASE = 0x5851F42D4C957F2D
_WORDS = re.compile(r"[^\W\d_]+").findall


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters; runs longer than a model word are cut into several."""
    words = _WORDS(text.lower())
    if words and max(map(len, words)) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def word_sizes(words: list[str]) -> np.ndarray:
    """Characters of each word with its start mark."""
    return np.fromiter(map(len, words), dtype=float, count=len(words)) + 1


def has_letter(text: str | None) -> bool:
    """True if the text holds a Unicode letter."""
    return bool(text) and any(c.isalpha() for c in text)


def read_pieces(model_path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece vocabulary, short enough to be used here."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({p for i in ids if 0 < len(p := model.id_to_piece(i)) <= LONGEST_PIECE})


class Segmenter:
    """Finds the vocabulary pieces at every position of many words at once."""

    def __init__(self, pieces: list[str]):
        self.n = len(pieces)
        self.lookup = HashedLookup(self._prefixes(pieces, LONGEST_PIECE)[np.arange(self.n), [len(p) for p in pieces]], np.arange(self.n))
        self.powers = np.cumprod(np.array([1] + [_BASE] * (LONGEST_PIECE + 1), dtype=np.uint64))

    @staticmethod
    def _prefixes(words: list[str], width: int) -> np.ndarray:
        """Polynomial hashes of every prefix, one row for each word."""
        codes = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), dtype="<u4").reshape(-1, width)
        hashes = np.zeros((len(words), width + 1), dtype=np.uint64)
        for i in range(width):
            hashes[:, i + 1] = hashes[:, i] * np.uint64(_BASE) + codes[:, i] + np.uint64(1)
        return hashes

    def spans(self, words: list[str]) -> Iterator[tuple[np.ndarray, int, dict[tuple[int, int], np.ndarray]]]:
        """Groups of words of equal length: their indices, the length, and the piece of each span (``n`` where unknown)."""
        marked = [WORD_START + w for w in words]
        lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
        for length in np.unique(lengths).tolist():
            members = np.flatnonzero(lengths == length)
            for part in np.array_split(members, 1 + len(members) * length // (1 << 19)):
                hashes = self._prefixes([marked[i] for i in part], length)
                found = {}
                for start in range(length):
                    for stop in range(start + 1, min(length, start + LONGEST_PIECE) + 1):
                        piece = self.lookup.get(hashes[:, stop] - hashes[:, start] * self.powers[stop - start])
                        if stop == start + 1:
                            found[start, stop] = np.where(piece < 0, self.n, piece)  # any character can stand alone
                        elif (piece >= 0).any():
                            found[start, stop] = np.where(piece < 0, self.n + 1, piece)
                yield part, length, found

    def table(self, probabilities: np.ndarray) -> np.ndarray:
        """Piece probabilities with the two extra rows that ``spans`` refers to: unseen character, no piece."""
        return np.concatenate((probabilities, np.full((1, probabilities.shape[1]), UNSEEN), np.zeros((1, probabilities.shape[1]))))

    def log_likelihood(self, words: list[str], table: np.ndarray) -> np.ndarray:
        """Log probability of each word under each column of ``table``, summed over all segmentations."""
        out = np.zeros((len(words), table.shape[1]))
        for part, length, found in self.spans(words):
            forward = np.zeros((length + 1, len(part), table.shape[1]))
            forward[0] = 1
            for start, stop in sorted(found, key=lambda x: x[1]):
                forward[stop] += forward[start] * table[found[start, stop]]
            out[part] = np.log(np.maximum(forward[length], 1e-300))
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray, table: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, averaged over their segmentations (one language)."""
        out = np.zeros(len(table))
        for part, length, found in self.spans(words):
            forward, backward = np.zeros((2, length + 1, len(part)))
            forward[0] = backward[length] = 1
            by_stop = sorted(found, key=lambda x: x[1])
            for start, stop in by_stop:
                forward[stop] += forward[start] * table[found[start, stop], 0]
            for start, stop in sorted(found, key=lambda x: -x[0]):
                backward[start] += backward[stop] * table[found[start, stop], 0]
            weight = counts[part] / np.maximum(forward[length], 1e-300)
            for start, stop in by_stop:
                piece = found[start, stop]
                out += np.bincount(piece, weights=weight * forward[start] * backward[stop] * table[piece, 0], minlength=len(table))
        return out[: self.n]


def fit_piece_probabilities(docs: DataFrame, pieces: list[str], docs_per_language: int = 2000, rounds: int = 4) -> dict[str, tuple[np.ndarray, float]]:
    """Piece probabilities of every language in ``docs`` (text, lang), and the log-likelihood of its texts per character.

    Fitted on a sample of about ``docs_per_language`` rows of each language,
    one task for each language.  Rows with a null text or language are left
    out.  The result is bounded by languages times vocabulary size.
    """
    labelled = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    sample = labelled.sampleBy("lang", {k: min(1.0, docs_per_language / n) for k, n in sizes.items()}, seed=17)

    def fit(table: pa.Table) -> pa.Table:
        segmenter = Segmenter(pieces)
        counted = Counter()
        for text in table.column("text"):
            counted.update(words_of(text.as_py()))
        words, counts = list(counted), np.fromiter(counted.values(), dtype=float, count=len(counted))
        share = np.full((segmenter.n, 1), 1 / segmenter.n)
        for _ in range(rounds if words else 0):
            used = segmenter.expected_counts(words, counts, segmenter.table(share)) + 0.01
            share = (used / used.sum())[:, None]
        usual = float(counts @ segmenter.log_likelihood(words, segmenter.table(share))[:, 0] / (counts @ word_sizes(words))) if words else -1.0
        return pa.table({"lang": table.column("lang")[:1], "share": pa.array([share[:, 0].tolist()]), "usual": pa.array([usual])})

    fitted = sample.groupBy("lang").applyInArrow(fit, "lang string, share array<double>, usual double")
    return {r["lang"]: (np.array(r["share"]), r["usual"]) for r in fitted.collect()}


def predict_languages(docs: DataFrame, pieces: list[str], models: dict[str, tuple[np.ndarray, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most likely language of every whole text: id column, lang_pred, score (its posterior, 0 to 1) and surprise.

    The score only compares the learned languages.  ``surprise`` tells how well
    the best one fits: the text's log-likelihood per character as a multiple of
    what is usual in that language, about 1 for ordinary texts and more for others.
    ``und`` with score 0 and no surprise where the text is null or has no letter, or no
    language was learned.  Ties go to the first language in sorted order.
    """
    languages = sorted(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(pieces)
        table = segmenter.table(np.stack([models[x][0] for x in languages], axis=1)) if languages else None
        known: dict[str, int] = {}
        scores = np.zeros((0, len(languages)))
        for batch in batches:
            sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(1)])
            found = []
            for start, stop in slices(sizes, SLICE_CHARS):
                texts = batch.column(1)[start:stop].to_pylist()
                words = [words_of(x) if x else [] for x in texts]
                if len(known) > KEPT_WORDS:
                    known, scores = {}, scores[:0]
                if languages and (new := list(set().union(*words).difference(known))):
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    scores = np.concatenate((scores, segmenter.log_likelihood(new, table)))
                for text, own in zip(texts, words):
                    if not languages or not own or not has_letter(text):
                        found.append((UNKNOWN, 0.0, None))
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, own), dtype=np.int64, count=len(own))].sum(axis=0)
                    best = int(total.argmax())
                    surprise = total[best] / (sum(map(len, own)) + len(own)) / models[languages[best]][1]
                    found.append((languages[best], float(1 / np.exp(total - total[best]).sum()), float(surprise)))
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "lang_pred", "score", "surprise"])

    kept = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return kept.mapInArrow(run, f"`{id_col}` {kept.schema[0].dataType.simpleString()}, lang_pred string, score double, surprise double")


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the rows whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def identify(docs: DataFrame, model_path: str) -> DataFrame:
    """Learn from the rows of ``docs`` that aren't held out, and predict the language of all of them.

    Returns doc_id, held_out, lang_pred, score and surprise.
    """
    pieces = read_pieces(model_path)
    models = fit_piece_probabilities(docs.where(~held_out()), pieces)
    return predict_languages(docs, pieces, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "surprise")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The predicted language of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return identify(read_table(spark, data_dir, "documents"), os.path.join(folder, PIECES_FILE)).drop("surprise")
