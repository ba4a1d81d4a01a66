"""Repair of the turn structure of conversations at the least cost.

A conversation should have role initials ``(s?(ua)+)?``: perhaps a system turn,
then user and assistant in turn.  A dynamic program gives the cost of the best
repair from every place on, the arcs that keep to it are ranked by the edits
they stand for, and doubled pointers follow the least-ranked ones.

Conversations are laid out in order over the cluster and cut into blocks of
rows, so a conversation of any length is worked on by many tasks.  Between its
blocks only a matrix of costs and a string of edits are passed on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tradeflow.llm.tables import stored

BLOCK_BITS = 16  # a block has at most 2^16 rows
WHITE_SPACE = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.frombuffer(b"DIKR", np.uint8)  # in ASCII order, so the least edit comes first
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
FAR = 1 << 40
BATCH_ROWS, BATCH_CHARS = 10_000, 16 << 20

# What the repaired turns so far end in: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = np.array([USER, USER, ASSISTANT, USER])  # the turn that an insertion or a new role makes
TO_END = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])  # cost of ending a conversation after each

_COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _row_costs(role: np.ndarray, must_go: np.ndarray, truncated: np.ndarray) -> np.ndarray:
    """Cost of each edit of each row (row, state before, edit); an insertion comes before the row."""
    costs = np.full((len(role), 4, 4), FAR, np.int64)
    costs[:, :, DELETE], costs[:, :, INSERT] = DELETE_COST, INSERT_COST
    stay = np.where(must_go, FAR, TRUNCATED_COST * truncated)
    costs[:, :, REROLE] = (REROLE_COST + stay)[:, None]
    for state in range(4):
        fits = (role == NEXT[state]) | ((role == SYSTEM) & (state == NOTHING))
        costs[:, state, KEEP] = np.where(fits, stay, FAR)
    return costs


def _after(role: np.ndarray) -> np.ndarray:
    """State after each edit of each row (row, state before, edit)."""
    after = np.empty((len(role), 4, 4), np.int64)
    after[:, :, DELETE] = np.arange(4)
    after[:, :, INSERT] = after[:, :, REROLE] = NEXT
    after[:, :, KEEP] = role[:, None]
    return after


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs of two stretches in a row, from the costs of each (stretch, state before, state after)."""
    return np.minimum.reduce([first[:, :, k, None] + second[:, k, None, :] for k in range(4)])


def _to_end_of_part(costs: np.ndarray, after: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least costs from each row to the end of its part (row, state before, state after), doubling the length."""
    n = len(costs)
    step = np.full((n, 4, 4), FAR, np.int64)
    rows, states = np.arange(n)[:, None], np.arange(4)[None, :]
    for edit in (DELETE, KEEP, REROLE):
        to = after[:, :, edit]
        step[rows, states, to] = np.minimum(step[rows, states, to], costs[:, :, edit])
    inserted = np.full((1, 4, 4), FAR, np.int64)
    inserted[0, np.arange(4), np.arange(4)] = 0
    inserted[0, np.arange(4), NEXT] = INSERT_COST
    inserted = _then(inserted, inserted)
    total, size = _then(np.repeat(inserted, n, axis=0), step), 1
    while len(open_ := np.flatnonzero(np.arange(n) + size < ends)):
        total[open_] = _then(total[open_], total[open_ + size])
        size *= 2
    return total


class _Parts:
    """Rows of a block in order, cut into parts: runs of one conversation."""

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by("at").combine_chunks()
        conv = pc.dictionary_encode(table.column("conv"), null_encoding="encode").combine_chunks()
        code = (conv.chunk(0) if isinstance(conv, pa.ChunkedArray) else conv).indices.to_numpy(zero_copy_only=False)
        self.starts = np.flatnonzero(np.diff(code, prepend=-1))
        self.ends = np.append(self.starts[1:], len(code))
        self.sizes = self.ends - self.starts
        flag = lambda name: table.column(name).to_numpy()
        self.role = flag("role").astype(np.int64)
        self.blank = flag("blank")
        self.duplicate = flag("repeated") & ~self.blank
        self.truncated = flag("unfinished") & ~self.blank & ~self.duplicate
        self.costs = _row_costs(self.role, self.blank | self.duplicate, self.truncated)
        self.after = _after(self.role)
        self.total = _to_end_of_part(self.costs, self.after, np.repeat(self.ends, self.sizes))


def _borders(table: pa.Table) -> pa.Table:
    """The first and the last part of a block with its costs; other parts hold a whole conversation."""
    parts = _Parts(table)
    chosen = np.unique([0, len(parts.starts) - 1])
    rows = parts.starts[chosen]
    block = parts.table.column("block").take(rows)
    return pa.table({"conv": parts.table.column("conv").take(rows), "block": block, "costs": pa.array(parts.total[rows].reshape(-1, 16).tolist(), pa.list_(pa.int64()))})


def _onward(table: pa.Table) -> pa.Table:
    """For the parts of one conversation: is there an earlier part, and what does it cost to go on after the part?"""
    table = table.sort_by("block")
    costs, left = TO_END, []
    for matrix in reversed(table.column("costs").to_pylist()):
        left.append(costs.tolist())
        costs = (np.array(matrix).reshape(4, 4) + costs).min(axis=1)
    n = len(left)
    return pa.table({"conv": table.column("conv"), "block": table.column("block"), "earlier": pa.array(np.arange(n) > 0), "later": pa.array(np.arange(n) < n - 1), "onward": pa.array(left[::-1], pa.list_(pa.int64()))})


def _least_audits(parts: _Parts, onward: np.ndarray, later: np.ndarray, starts: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cheapest edits from the start of the given parts in the given states: number, letters in a row, state at the end.

    A node is a state before a row, or after a part's last one.  Of the arcs on
    a cheapest way, that with the least rank counts.  The arcs of a node have
    different edits, so their ranks by audits of one edit never tie and stay as
    they are for longer ones; only the pointers are doubled.
    """
    n, m = len(parts.role), len(parts.starts)
    part = np.repeat(np.arange(m), parts.sizes)
    layer, last = np.arange(n) + part, parts.ends + np.arange(m)
    left = np.empty((n + m, 4), np.int64)  # cost from each node on
    left[layer] = (parts.total + onward[part][:, None, :]).min(axis=2)
    left[last] = onward
    goal = np.repeat(np.arange(n + m)[:, None] * 4, 4, axis=1) + np.arange(4)  # a node without an edit leads to itself
    edit = np.full((n + m, 4), -1)
    cost = np.stack([parts.costs[:, :, e] + left[layer[:, None] + (e != INSERT), parts.after[:, :, e]] for e in range(4)], axis=2)
    edit[layer] = rank = cost.argmin(axis=2)
    goal[layer] = 4 * (layer[:, None] + (rank != INSERT)) + np.take_along_axis(parts.after, rank[:, :, None], axis=2)[:, :, 0]
    closing = last[~later]
    for state in (SYSTEM, USER):
        edit[closing, state], goal[closing, state] = INSERT, 4 * closing + NEXT[state]
    edit, goal = edit.ravel(), goal.ravel()

    begin = 4 * (parts.starts + np.arange(m))[starts] + states
    path, place, node = np.flatnonzero(edit[begin] >= 0), 0, begin
    node = begin[path]
    place, size = np.zeros(len(path), np.int64), 1
    while len(more := np.flatnonzero(edit[goal[node]] >= 0)):
        path, place, node = (np.concatenate(x) for x in ((path, path[more]), (place, place[more] + size), (node, goal[node[more]])))
        goal, size = goal[goal], size * 2
    order = np.lexsort((place, path))
    return np.bincount(path, minlength=len(begin)), LETTERS[edit[node[order]]], goal[begin] % 4


def _audits(table: pa.Table, borders: pa.Table) -> pa.Table:
    """Counts and cheapest edits of the parts of a block, for every state that a part can begin in."""
    parts = _Parts(table)
    m, firsts = len(parts.starts), parts.table.take(parts.starts)
    onward, earlier, later = np.repeat(TO_END[None, :], m, axis=0), np.zeros(m, bool), np.zeros(m, bool)
    borders = borders.to_pylist()
    for at in {0, m - 1}:
        row = next(b for b in borders if b["conv"] == firsts.column("conv")[at].as_py())
        onward[at], earlier[at], later[at] = row["onward"], row["earlier"], row["later"]
    entry = np.repeat(np.arange(m), np.where(earlier, 4, 1))
    state = np.concatenate([np.arange(4) if e else [NOTHING] for e in earlier]).astype(np.int64)
    sizes, letters, exits = _least_audits(parts, onward, later, entry, state)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    audit = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters.tobytes()))

    sums = lambda flags: np.add.reduceat(flags.astype(np.int64), parts.starts)
    before, inside = np.roll(parts.role, 1), np.ones(len(parts.role), bool)
    inside[parts.starts] = False
    turn = parts.table.column("turn")
    known = turn.is_valid().to_numpy()
    turn = turn.fill_null(0).to_numpy()
    new = known & ~(inside & np.roll(known, 1) & (np.roll(turn, 1) == turn))
    found = {"blank": sums(parts.blank), "duplicate": sums(parts.duplicate), "truncated": sums(parts.truncated), "illegal": sums(inside & _illegal(before, parts.role)), "turns": sums(new)}
    low = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), parts.starts)  # turns are in order, nulls first
    high = np.where(known, turn, np.iinfo(np.int64).min)[parts.ends - 1]
    found |= {"first": parts.role[parts.starts], "last": parts.role[parts.ends - 1], "low": low, "high": high}
    start_cost = (parts.total[parts.starts] + onward[:, None, :]).min(axis=2)
    out = {k: v[entry] for k, v in found.items()} | {
        "conv": firsts.column("conv").take(entry), "block": firsts.column("block").take(entry), "entry": state, "exit": exits,
        "crossing": (earlier | later)[entry], "audit": audit, "cost": start_cost[entry, state],
    }
    return pa.table({name: out[name] for name in ("conv", "block", "entry", "exit", "crossing", "audit", "cost", *_COUNTS, "first", "last", "low", "high", "turns")})


def _illegal(before: np.ndarray, role: np.ndarray) -> np.ndarray:
    """Which neighbouring roles aren't system and user, user and assistant, or assistant and user."""
    return ~(((before == SYSTEM) | (before == ASSISTANT)) & (role == USER) | (before == USER) & (role == ASSISTANT))


def _joined(table: pa.Table) -> pa.Table:
    """One row for a conversation from the rows of its parts."""
    rows = {}
    for row in table.to_pylist():
        rows.setdefault(row["block"], {})[row["entry"]] = row
    state, audit, whole = NOTHING, [], None
    for block in sorted(rows):
        part = rows[block][state]
        audit.append(part["audit"])
        state = part["exit"]
        if whole is None:
            whole = dict(part)
            continue
        whole |= {k: whole[k] + part[k] for k in (*_COUNTS, "turns")}
        whole["illegal"] += int(_illegal(np.array(whole["last"]), np.array(part["first"])))
        whole["turns"] -= part["low"] == whole["high"]
        whole |= {"last": part["last"], "low": min(whole["low"], part["low"]), "high": max(whole["high"], part["high"])}
    whole |= {"audit": "".join(audit), "exit": state, "crossing": False}
    return pa.Table.from_pylist([whole], schema=table.schema)


def _rows(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    return conversations.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))


def audit_conversations(conversations: DataFrame, folder: str, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of each conversation, and the cheapest edits that give it a right structure.

    Rows are taken by turn (nulls first), then role and text.  A null role or
    text counts as one space.  A row's first fault counts: no character but
    white space, role and text seen earlier in the conversation, or a last such
    character other than ``.``, ``!`` and ``?``.  Edits are Keep (0), Rerole to
    user or assistant (1), Delete (2, a must for blank and duplicate rows) and
    Insert an empty user or assistant turn (5); a truncated row that stays
    costs 5 more.  Among equally cheap ones the edits whose initials come first
    in ASCII order are taken.  A null id is a conversation of its own.

    Returns the id column, gaps (turn numbers missing between the smallest and
    the largest), blank, duplicate, truncated, illegal (neighbouring roles that
    the pattern doesn't allow), cost and audit, the edits' initials.  ``folder``
    is a new one that all executors share.
    """
    rows = _rows(conversations, conv_col, turn_col, role_col, text_col)
    conv_type = rows.schema["conv"].dataType.simpleString()
    # The last key spreads repeated rows, which are alike, over several partitions.
    laid_out = rows.withColumn("spread", F.rand(1)).repartitionByRange("conv", "turn", "role", "text", "spread").sortWithinPartitions("conv", "turn", "role", "text")
    initial = F.left("role", F.lit(1))
    code = F.lit(0)
    for letter, state in INITIALS.items():
        code = F.when(initial == letter, state).otherwise(code)
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    facts = laid_out.select(
        F.monotonically_increasing_id().alias("at"), "conv", "turn", code.cast("int").alias("role"), (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("unfinished"),
        F.xxhash64("conv", "role", "text").alias("key_1"), F.xxhash64(F.lit(1), "text", "role", "conv").alias("key_2"),
    )
    facts = stored(facts, f"{folder}/rows").withColumn("block", F.shiftright("at", BLOCK_BITS))
    firsts = facts.groupBy("key_1", "key_2").agg(F.min("at").alias("first_at"), F.count("*").alias("n")).where("n > 1").drop("n")
    facts = facts.join(firsts, ["key_1", "key_2"], "left").withColumn("repeated", F.coalesce(F.col("at") > F.col("first_at"), F.lit(False)))
    facts = stored(facts.select("block", "at", "conv", "turn", "role", "blank", "repeated", "unfinished"), f"{folder}/facts")

    borders = facts.groupBy("block").applyInArrow(_borders, f"conv {conv_type}, block long, costs array<long>")
    borders = stored(borders.groupBy("conv").applyInArrow(_onward, f"conv {conv_type}, block long, earlier boolean, later boolean, onward array<long>"), f"{folder}/borders")
    schema = f"conv {conv_type}, block long, entry long, exit long, crossing boolean, audit string, cost long, blank long, duplicate long, truncated long, illegal long, first long, last long, low long, high long, turns long"
    parts = stored(facts.groupBy("block").cogroup(borders.groupBy("block")).applyInArrow(_audits, schema), f"{folder}/audits")
    whole = parts.where("NOT crossing").unionByName(parts.where("crossing").groupBy("conv").applyInArrow(_joined, schema))
    gaps = F.when(F.col("turns") > 0, F.col("high") - F.col("low") + 1 - F.col("turns")).otherwise(0)
    return whole.select(F.col("conv").alias(conv_col), gaps.alias("gaps"), *_COUNTS, "cost", "audit")


def _in_order(conversations: DataFrame, audits: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every conversation in one partition: a row with its audit, then its turns in order."""
    rows = _rows(conversations, conv_col, turn_col, role_col, text_col)
    heads = audits.select(F.col(conv_col).alias("conv"), "audit")
    return heads.unionByName(rows, allowMissingColumns=True).repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "text").select("conv", "audit", "role", "text")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, object, str, str]]:
    """Follow the audits over rows in order: (True, id, "", "") at each conversation, then (False, id, role, text) for each turn that it has in the end."""
    names = {USER: "user", ASSISTANT: "assistant"}
    conv, state, edits = None, NOTHING, iter("")

    def insertions() -> Iterator[tuple[bool, object, str, str]]:
        nonlocal state, edit
        for edit in edits:
            if edit != "I":
                return
            state = int(NEXT[state])
            yield False, conv, names[state], ""

    edit = ""
    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                yield from insertions()  # those after the last row
                conv, state, edits = row["conv"], NOTHING, iter(row["audit"])
                yield True, conv, "", ""
                continue
            yield from insertions()
            if edit == "K":
                state = INITIALS[row["role"][0]]
                yield False, conv, row["role"], row["text"]
            elif edit == "R":
                state = int(NEXT[state])
                yield False, conv, names[state], row["text"]
    yield from insertions()


def repaired_turns(conversations: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The conversations after the edits in ``audits``: the id column, place (from 0), role and text."""
    rows = _in_order(conversations, audits, conv_col, turn_col, role_col, text_col)
    schema = f"`{conv_col}` {rows.schema['conv'].dataType.simpleString()}, place long, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, place = [], 0, 0
        target = pa.schema([pa.field(conv_col, conv_type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        for new, conv, role, text in _edited(batches):
            if new:
                place = 0
                continue
            out.append({conv_col: conv, "place": place, "role": role, "text": text})
            place, size = place + 1, size + len(text)
            if len(out) == BATCH_ROWS or size > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(out, schema=target)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema=target)

    conv_type = to_arrow_type(rows.schema["conv"].dataType)
    return rows.mapInArrow(run, schema)


def repaired_digests(conversations: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each conversation after the edits in ``audits``: the id column and repaired_sha256.

    The digest is that of ``role:text`` of all turns, joined by a new line.  It
    has to be taken in order, so one task reads a conversation, a batch of rows at a time.
    """
    rows = _in_order(conversations, audits, conv_col, turn_col, role_col, text_col)
    conv_type = to_arrow_type(rows.schema["conv"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = pa.schema([pa.field(conv_col, conv_type), ("repaired_sha256", pa.string())])
        out, last, digest, joint = [], None, None, ""
        for new, conv, role, text in _edited(batches):
            if new:
                if digest:
                    out.append({conv_col: last, "repaired_sha256": digest.hexdigest()})
                last, digest, joint = conv, hashlib.sha256(), ""
                if len(out) == BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema=target)
                    out = []
                continue
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        if digest:
            out.append({conv_col: last, "repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(out, schema=target)

    return rows.mapInArrow(run, f"`{conv_col}` {rows.schema['conv'].dataType.simpleString()}, repaired_sha256 string")
