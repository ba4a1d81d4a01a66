"""Removal of repeats, near duplicates and leaks against brute force, on small and odd texts."""

import random
import re
from collections import Counter

import pytest

from tradeflow.llm import decontamination, ngram_join, passage_dedup, substring_dedup

WORDS = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(160)]
PASSAGE = " ".join(WORDS[:60])
DOCS = [  # texts made up for the tests, with copies, overlaps and periodic runs
    (1, PASSAGE), (2, "start " + PASSAGE + "\n\tend"), (3, " ".join(WORDS[60:120])), (4, None), (5, ""), (6, " \n "), (7, "ab " * 300), (8, "x" * 900),
    (9, " ".join(WORDS[60:119]) + " changed"), (10, " ".join(WORDS[100:]).upper()), (11, "one two"), (12, "One TWO"), (13, PASSAGE), (14, "日本語 " * 60),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in DOCS], "doc_id long, text string, block string")


def repeated(units, window, earlier):
    """Which units are covered by a window that also starts elsewhere (or earlier)."""
    windows = [(d, p, tuple(u[p : p + window])) for d, u in units for p in range(len(u) - window + 1)]
    counts, seen, gone = Counter(w for _, _, w in windows), set(), {d: [False] * len(u) for d, u in units}
    for d, p, w in windows:
        if w in seen if earlier else counts[w] > 1:
            gone[d][p : p + window] = [True] * window
        seen.add(w)
    return gone


@pytest.mark.parametrize("block_bytes", [8 << 20, 700])
def test_repeated_passages(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(passage_dedup, "count_blocks", lambda d: 1 if block_bytes > 1e6 else 7)
    units = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in DOCS]
    gone = repeated(units, 35, earlier=False)
    expected = {(d, len(u), sum(gone[d]), " ".join(w for w, g in zip(u, gone[d]) if not g)) for d, u in units}
    assert {tuple(r) for r in passage_dedup.remove_repeated_passages(docs).collect()} == expected


def test_passages_that_differ_in_one_number_are_no_copies(spark):
    # Numbers made up for the test; the sums of their digits are equal.
    pairs = [("20712444", "01271418"), ("43047181", "45362710"), ("06108269", "73231385"), ("08554767", "23932896")]
    texts = [" ".join([f"p{i}"] * 20 + [number] + ["end"] * 20) for i, pair in enumerate(pairs) for number in pair]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in passage_dedup.remove_repeated_passages(docs).collect()} == {(i, 41, 0, t) for i, t in enumerate(texts)}


def test_passages_of_texts_that_are_not_utf8(spark, scratch):
    # Bytes corrupted on purpose for the test.
    spark.createDataFrame([(1, b"ab  \xff\xfe cd")], "doc_id long, text binary").write.parquet(f"{scratch}/documents")
    docs = spark.read.schema("doc_id long, text string").parquet(f"{scratch}/documents")
    found = passage_dedup.remove_repeated_passages(docs).selectExpr("n_words", "n_removed", "CAST(kept_text AS BINARY)").first()
    assert (found[0], found[1], bytes(found[2])) == (3, 0, b"ab \xff\xfe cd")


def test_strings_that_differ_at_four_places_are_no_copies(spark):
    rng = random.Random(3)
    texts = []
    for places in [((7, 14), (11, 13)), ((14, 28), (22, 26))]:
        rest = rng.choices("abcd", k=100)
        texts += ["".join("1" if i in ones else "0" if i in places[0] + places[1] else c for i, c in enumerate(rest)) for ones in places]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r)[:3] for r in substring_dedup.remove_repeated_strings(docs).collect()} == {(i, 100, 0) for i in range(len(texts))}


@pytest.mark.parametrize("block_bytes", [4 << 20, 700])
def test_repeated_strings(docs, block_bytes):
    units = [(d, (t or "").encode()) for d, t in DOCS]
    gone = repeated(units, 100, earlier=True)
    expected = {(d, len(u), sum(gone[d]), len(re.findall("1+", "".join("01"[g] for g in gone[d]))), bytes(b for b, g in zip(u, gone[d]) if not g)) for d, u in units}
    found = substring_dedup.remove_repeated_strings(docs, block_bytes=block_bytes).collect()
    assert {(*r[:4], bytes(r[4])) for r in found} == expected


def test_components(docs, scratch):
    sets = {}
    for d, t in DOCS:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    found = ngram_join.near_duplicate_components(docs, scratch + "/groups", width=3, percent=90)
    assert {tuple(r) for r in found.collect()} == {(d, len(s), root[d]) for d, s in sets.items()}


@pytest.mark.parametrize("group_size", [4, 1024])
def test_components_of_similar_texts(spark, scratch, monkeypatch, group_size):
    """Texts around a common one, most of them not quite similar enough, and chains that drift away from it."""
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", group_size)
    monkeypatch.setattr(ngram_join, "STRIP", 7)
    rng = random.Random(group_size)
    base = [f"b{i}" for i in range(80)]
    texts = []
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(80), rng.choice([0, 1, 2, 3])):
            words[place] = f"n{i}x{place}"
        texts.append(words)
    for chain in range(3):
        words = [f"c{chain}w{i}" for i in range(60)]
        for i in range(30):
            words = list(words)
            words[(7 * i) % 60] = f"c{chain}s{i}"
            texts.append(words)
    rng.shuffle(texts)
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id int, text string")
    found = ngram_join.near_duplicate_components(df, scratch + "/groups", width=3, percent=90)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(root))
    assert 3 < len(set(root)) < len(root)


def test_contamination(spark, docs, scratch):
    items = spark.createDataFrame([(7, " ".join(WORDS[20:35])), (8, "ONE-two"), (9, None), (10, "absent words"), (None, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, items, scratch + "/index").collect()}
    assert len(found) == len(DOCS)
    assert {d: (r["n_hit"], r["items"]) for d, r in found.items() if r["contaminated"]} == {1: (15, ["7"]), 2: (15, ["7"]), 13: (15, ["7"]), 11: (2, ["8"]), 12: (2, ["8"])}
    assert (found[2]["n_words"], found[4]["n_words"], found[6]["n_words"]) == (62, 0, 0)


def test_empty_table(spark, docs, scratch):
    none = docs.limit(0)
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert substring_dedup.remove_repeated_strings(none).count() == 0
    assert ngram_join.near_duplicate_components(none, scratch + "/none").count() == 0
