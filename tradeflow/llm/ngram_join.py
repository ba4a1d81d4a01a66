"""Exact Jaccard self-join on word shingles with a token-group matrix.

Documents that agree in their smallest token are linked within one task.  Those
that could still be linked with others are then partitioned into groups of
similar documents.  Which group holds which rare tokens is kept as a matrix: two
documents that reach the threshold share one of their few rarest tokens, so
only two groups that share one are opened together.  A document is compared
with a group only if the union of the group's tokens holds enough of it.

Documents that are similar, but not similar enough, share many tokens without
being linked.  They lie in the same few groups, and the comparison of two groups
is one product of matrices, so they don't make pairs of rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.key_exchange import SENT, answer, bucket_bits, count_blocks, cut_keys, read_answer, scatter
from tradeflow.llm.passage_dedup import Words
from tradeflow.llm.tables import read_table, small_side, stored
from tradeflow.session import work_dir

BLOCK_BYTES = 4 << 20  # a task holds several numbers for each word of its block
GROUP_SIZE = 1024
GROUP_TOKENS = 1 << 19
PIVOTS = 8
STRIP = 2048  # tokens that are compared at once
_CLASS_BITS = 5


def _shingles(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row of the text, fingerprint (sorted within the row), and set sizes."""
    words = Words(table.column("text"), lower=True)
    counts = np.diff(words.first)
    rows, hashes = [], []
    for size in range(1, width + 1):  # texts with fewer words are one shingle
        texts = counts >= width if size == width else counts == size
        at, found = words.windows(size, np.repeat(texts, counts))
        rows.append(np.searchsorted(words.first, at, side="right") - 1)
        hashes.append(scatter(found + np.uint64(size)))
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new], np.bincount(rows[new], minlength=table.num_rows)


def _spread(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Logarithm of the number of blocks that hold each key, as bits."""
    _, index, counts = np.unique(keys[:, 0], return_inverse=True, return_counts=True)
    spread = np.ceil(np.log2(counts)).astype(np.uint8)[index]
    return (spread[:, None] >> np.arange(_CLASS_BITS, dtype=np.uint8)) & 1 > 0


def _profiles(docs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """Set size and key of every document, and the tokens of those that may have a link.

    Tokens are ordered from rare to frequent, alike for all documents.  Two
    sets that reach the threshold share one of the first tokens of each, the
    probes; a document none of whose probes occurs elsewhere has no links.  In
    the set that isn't the larger one, the shared token is even among the first
    ``n_keys`` probes: the smaller set must lie in the other almost whole.
    """
    n = count_blocks(docs, block_bytes=BLOCK_BYTES)
    keep = np.uint64(2**64 - (1 << (32 - bucket_bits(n))))  # 32 bits beside the bucket tell tokens apart well enough for counting
    blocks = docs.select(F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int").alias("block"), "id", "text")

    def tokens(table: pa.Table) -> pa.Table:
        keys = np.unique(_shingles(table, width)[1] & keep)
        return cut_keys(table.column("block")[0].as_py(), keys[:, None], n, narrow=True)

    def profile(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows, hashes, sizes = _shingles(table, width)
        keys, index, counts = np.unique(hashes & keep, return_inverse=True, return_counts=True)
        spread = (read_answer(answers, 1, keys[:, None], n, _CLASS_BITS) @ (1 << np.arange(_CLASS_BITS)))[index]
        order = np.lexsort((hashes, spread, rows))
        starts = np.cumsum(sizes) - sizes
        probes = sizes - (percent * sizes + 99) // 100 + 1
        is_probe = np.arange(len(rows)) - np.repeat(starts, sizes) < np.repeat(probes, sizes)
        shared = is_probe & ((spread > 0) | (counts[index] > 1))[order]
        keys_of = sizes - (2 * percent * sizes + 99 + percent) // (100 + percent) + 1
        is_key = shared & (np.arange(len(rows)) - np.repeat(starts, sizes) < np.repeat(keys_of, sizes))
        linked = np.bincount(rows[shared], minlength=len(sizes)) > 0
        signed = hashes.view(np.int64)
        first, second = (np.add.reduceat(np.append(x, x[:1]), np.minimum(starts, len(x))) if len(x) else np.zeros(len(sizes), np.uint64) for x in (hashes, scatter(hashes ^ np.uint64(0x5DEECE66D))))
        lists = lambda chosen, values: pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(np.bincount(rows[chosen], minlength=len(sizes))))).astype(np.int32), pa.array(values[chosen]))
        return pa.table({
            "id": table.column("id"), "size": sizes.astype(np.int64), "linked": linked,
            "set_1": first.view(np.int64), "set_2": second.view(np.int64),
            "tokens": lists(linked[rows], signed), "probes": lists(shared, signed[order]), "n_keys": np.bincount(rows[is_key], minlength=len(sizes)),
        })

    sent = blocks.groupBy("block").applyInArrow(tokens, SENT)
    answers = answer(sent, 1, 1, _spread, narrow=True)
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(profile, "id long, size long, linked boolean, set_1 long, set_2 long, tokens array<long>, probes array<long>, n_keys long")
    return stored(found, f"{folder}/profiles")


def _links_in_group(table: pa.Table, percent: int) -> pa.Table:
    """Each member a, and one member b that it is connected with (itself if none)."""
    ids, lists = table.column("id").to_numpy(), table.column("tokens").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    _, tokens, uses = np.unique(lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(tokens, kind="stable")]
    begins, starts = np.cumsum(uses) - uses, np.cumsum(sizes) - sizes
    typical = np.bincount(np.repeat(np.arange(len(ids)), sizes), weights=uses[tokens], minlength=len(ids)) / sizes
    part, asked = np.arange(len(ids)), np.zeros(len(ids), bool)
    while True:
        # A link between two parts has an end outside the largest part, so its other members needn't be asked.
        left = np.flatnonzero(~asked & (part != np.bincount(part).argmax()))
        if not len(left):
            break
        one = left[typical[left].argmax()]
        asked[one] = True
        own = tokens[starts[one] : starts[one] + sizes[one]]
        at = np.repeat(begins[own] - np.cumsum(uses[own]) + uses[own], uses[own]) + np.arange(uses[own].sum())
        common = np.bincount(holders[at], minlength=len(ids))
        near = np.unique(part[100 * common >= percent * (sizes[one] + sizes - common)])
        if len(near) > 1:
            part[np.isin(part, near)] = near[0]
    return pa.table({"a": ids, "b": ids[part]})


class _Group:
    """Members of a group: ids, roots of what they are linked with so far, set sizes, and tokens one after another."""

    def __init__(self, members: pa.ListScalar):
        rows = members.values
        tokens = rows.field("tokens")
        self.ids, self.roots, self.sizes = (rows.field(c).to_numpy() for c in ("id", "root", "size"))
        self.tokens = tokens.flatten().to_numpy()
        self.member = np.repeat(np.arange(len(rows)), self.sizes)

    def keep(self, held: np.ndarray, percent: int) -> np.ndarray:
        """Members of which the other group's tokens (marked in ``held``) could make up enough."""
        return 100 * np.bincount(self.member[held], minlength=len(self.ids)) >= percent * self.sizes


def _links_between(table: pa.Table, percent: int) -> pa.Table:
    """Links between members of two groups, or of one with itself, that connect what wasn't connected yet."""
    groups = [_Group(members) for members in table.column("members")]
    one, two = groups[0], groups[-1]
    union = np.intersect1d(one.tokens, two.tokens)
    places, kept = [], []
    for group in (one, two):
        at = np.minimum(np.searchsorted(union, group.tokens), max(0, len(union) - 1))
        held = union[at] == group.tokens if len(union) else np.zeros(len(group.tokens), bool)
        fits = group.keep(held, percent)
        chosen = held & fits[group.member]
        order = np.argsort(at[chosen], kind="stable")
        places.append((at[chosen][order], (np.cumsum(fits) - 1)[group.member[chosen]][order]))
        kept.append(np.flatnonzero(fits))
    common = np.zeros((len(kept[0]), len(kept[1])), np.float32)
    if common.size:
        # A token that only one side still uses adds nothing.
        both = np.intersect1d(places[0][0], places[1][0])
        for start in range(0, len(both), STRIP):
            strip = both[start : start + STRIP]
            sides = []
            for (at, member), members in zip(places, kept):
                a, b = np.searchsorted(at, strip[0]), np.searchsorted(at, strip[-1], side="right")
                column = np.minimum(np.searchsorted(strip, at[a:b]), len(strip) - 1)
                used = strip[column] == at[a:b]
                side = np.zeros((len(members), len(strip)), np.float32)
                side[member[a:b][used], column[used]] = 1
                sides.append(side)
            common += sides[0] @ sides[1].T
    sizes = one.sizes[kept[0]][:, None] + two.sizes[kept[1]]
    first, second = np.nonzero((100 + percent) * common.astype(np.int64) >= percent * sizes)
    first, second = one.roots[kept[0]][first], two.roots[kept[1]][second]
    roots, ends = np.unique(np.concatenate((first, second)), return_inverse=True)
    first, second = ends[: len(first)], ends[len(first) :]
    least, before = np.arange(len(roots)), None
    while before is None or (least != before).any():  # a forest connects as much as all links do
        before = least.copy()
        np.minimum.at(least, first, before[second])
        np.minimum.at(least, second, before[first])
        least = least[least]
    moved = np.flatnonzero(least != np.arange(len(roots)))
    return pa.table({"a": roots[moved], "b": roots[least[moved]]})


def _links_of_groups(heads: DataFrame, roots: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links (a, b) between documents that aren't connected by ``roots`` yet, as far as components need them."""
    known = heads.join(small_side(roots.toDF("id", "root")), "id", "left").withColumn("root", F.coalesce("root", "id"))
    probes = known.select("id", "root", "n_keys", F.posexplode("probes").alias("place", "token")).withColumn("is_key", F.col("place") < F.col("n_keys"))
    bridges = probes.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.bool_or("is_key").alias("has_key")).where("low <> high AND has_key")
    matrix = stored(probes.join(bridges.select("token"), "token").select("id", "token", "is_key"), f"{folder}/matrix")

    # Groups hold documents of similar size with equal or neighbouring smallest tokens.
    scale = F.floor(F.log2("size")).cast("int")
    left = known.join(matrix.select("id").distinct(), "id", "left_semi").select("id", "root", "size", "tokens", scale.alias("scale"), F.array_min("tokens").alias("least"))
    laid_out = left.repartitionByRange("scale", "least", "id").sortWithinPartitions("scale", "least", "id").withColumn("at", F.monotonically_increasing_id())
    capacity = F.greatest(F.lit(1), F.least(F.lit(GROUP_SIZE), F.floor(F.lit(GROUP_TOKENS) / F.pow(F.lit(2), "scale"))))
    placed = stored(laid_out.withColumn("group", F.floor(F.col("at") / capacity) * 64 + F.col("scale")).drop("at", "least"), f"{folder}/placed")
    groups = stored(placed.groupBy("group").agg(F.collect_list(F.struct("id", "root", "size", "tokens")).alias("members")), f"{folder}/groups")

    held = matrix.join(small_side(placed.select("id", "group", "scale")), "id").groupBy("token", "group", "scale").agg(F.bool_or("is_key").alias("is_key"))
    other = held.select("token", F.col("group").alias("other"), F.col("scale").alias("other_scale"), F.col("is_key").alias("other_key"))
    apart = math.ceil(-math.log2(percent / 100))
    pairs = held.join(other, "token").where(f"group <= other AND (is_key OR other_key) AND abs(scale - other_scale) <= {apart}").select(F.col("group").alias("one"), F.col("other").alias("two")).distinct()
    opened = pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("group")).join(groups, "group")
    return stored(opened.groupBy("one", "two").applyInArrow(lambda t: _links_between(t, percent), "a long, b long"), f"{folder}/links")


def near_duplicate_components(docs: DataFrame, folder: str, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents whose sets of word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of anything but white space, with A-Z in lower case; a text
    with fewer than ``width`` words is one shingle, one without words is linked
    with nothing.  Returns the id column (an integer), n_shingles and
    component_id, the smallest id that links reach.  Rows that share an id
    count as one document for the components.  All links are found, whatever
    the size of a group; ``folder`` is a new one that all executors share.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profiles = _profiles(docs, width, percent, folder)
    linked = profiles.where("linked")

    # Equal sets are linked to the first of them, which stands for all from here on.
    first = linked.groupBy("set_1", "set_2").agg(F.min("id").alias("root"))
    equal = stored(linked.select("id", "set_1", "set_2").join(first, ["set_1", "set_2"]).select("id", "root"), f"{folder}/equal")
    heads = linked.join(small_side(equal.where("id = root").select("id").distinct()), "id", "left_semi")

    # Similar sets mostly agree in their smallest token; large groups are split, with some members in every part.
    keyed = heads.select("id", F.array_min("tokens").alias("group"))
    counted = keyed.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    parts = keyed.join(counted, "group").select("id", "group", F.ceil(F.col("n") / GROUP_SIZE).cast("int").alias("parts"))
    place = F.row_number().over(Window.partitionBy("group").orderBy("id"))
    pivots = parts.where("parts > 1").withColumn("place", place).where(F.col("place") <= PIVOTS).select("id", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = parts.select("id", "group", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")).unionByName(pivots).distinct()
    members = heads.select("id", "tokens").join(small_side(dealt), "id")
    inner = stored(members.groupBy("group", "part").applyInArrow(lambda t: _links_in_group(t, percent), "a long, b long"), f"{folder}/inner")
    roots = connected_components(inner, f"{folder}/inner-links")
    outer = _links_of_groups(heads, roots, percent, f"{folder}/between")

    links = equal.where("id <> root").toDF("a", "b").unionAll(roots.toDF("a", "b")).unionAll(outer)
    found = connected_components(links, f"{folder}/outer").toDF("id", "component_id")
    out = profiles.select("id", F.col("size").alias("n_shingles")).join(found, "id", "left")
    return out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, Jaccard similarity of 0.9 or more."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), work_dir(spark, "ngram-join"), width=3, percent=90)
