"""Divergence of sources against a direct count, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tradeflow.llm import source_divergence


def brute(docs, least, top):
    counts, holders = {}, {}
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(set(terms))
    rows = set()
    for lang, sources in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def shares(uses):
            total = sum(uses[t] for t in kept)
            return {t: 1 + 10**9 * (uses[t] + 2) // (total + 2 * len(kept)) for t in kept}

        usual = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(far(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-far(own[s][t], usual[t]), t.encode()) for t in kept if sources[s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return rows


@pytest.mark.parametrize("tile", [(64, 4096), (3, 8)])
def test_divergence_matches_count(spark, scratch, monkeypatch, tile):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile[0])
    monkeypatch.setattr(source_divergence, "TILE_TERMS", tile[1])
    monkeypatch.setattr(source_divergence, "PIECE_CHARS", 40)
    rng = random.Random(1)
    words = ["alpha", "Beta", "gamma's", "日本", "é", "x1y", "ZZ", *[f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(60)]]
    docs = [(rng.choice(["en", "fr", None]), f"s{min(rng.randrange(12), 9)}", " ".join(rng.choices(words, k=rng.randrange(30)))) for _ in range(300)]
    docs += [("en", None, "alpha only"), ("en", "empty", None), ("de", "one", "rare words"), ("de", "two", ""), ("fr", "s1", "--- 12 ...")]
    df = spark.createDataFrame(docs, "lang string, source string, text string").selectExpr("*", "1 AS terms", "2 AS share")
    found = source_divergence.source_divergence(df, scratch + "/work", least_docs=5, top=4).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute(docs, 5, 4)


def test_no_documents(spark, scratch):
    assert source_divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string"), scratch + "/work").count() == 0


def test_quadtree_marks_every_filled_square():
    filled = np.random.default_rng(0).random((5, 19)) < 0.1
    for level, squares in enumerate(source_divergence._levels(filled)):
        side = 1 << level
        for r in range(squares.shape[0]):
            for c in range(squares.shape[1]):
                assert squares[r, c] == filled[r * side : (r + 1) * side, c * side : (c + 1) * side].any()
    assert squares.shape == (1, 1)


def term_counts(docs):
    columns = zip(*docs)
    found = source_divergence._count_terms(iter([pa.record_batch([pa.array(c, pa.string()) for c in columns], names=["lang", "source", "text"])]))
    uses, holders = Counter(), Counter()
    for row in (row for part in found for row in part.to_pylist()):
        uses[row["lang"], row["source"], row["term"]] += row["n"]
        holders[row["lang"], row["source"], row["term"]] += row["docs"]
    return uses, holders


@pytest.mark.parametrize("held", [3, 1000])
def test_short_texts_are_counted_together(monkeypatch, held):
    """Many short texts are cut into terms by one operation; only a text that fills a block is taken alone."""
    docs = [("en", "a", "One one ÉTÉ été\x00x"), ("en", "a", "one, two!"), ("en", "b", ""), ("", "", "One 7 -- one"), ("en", "a", "one, two!")]
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    monkeypatch.setattr(source_divergence, "_pieces", None)
    uses, holders = term_counts(docs)
    assert uses == {("en", "a", "one"): 4, ("en", "a", "ÉtÉ"): 1, ("en", "a", "été"): 1, ("en", "a", "x"): 1, ("en", "a", "two"): 2, ("", "", "one"): 2}
    assert holders == {**uses, ("en", "a", "one"): 3, ("", "", "one"): 1}


def test_a_text_in_many_pieces_is_one_document(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE_CHARS", 8)
    uses, holders = term_counts([("en", "a", "alpha beta " * 50), ("en", "a", "..."), ("en", "a", "beta")])
    assert uses == {("en", "a", "alpha"): 50, ("en", "a", "beta"): 51} and holders == {("en", "a", "alpha"): 1, ("en", "a", "beta"): 2}
