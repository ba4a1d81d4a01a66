"""Repair of conversations against a search over all cheap edits, on turns made up for the tests."""

import hashlib
import random

import pytest

from tradeflow.llm import conversation_repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def brute(rows):
    """Counts, cost, audit and repaired turns of one conversation, by keeping the best repair for each state."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, seen = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), set()
    best = {"": (0, "", [])}

    def insert(best):
        for _ in range(2):
            for state, (cost, audit, out) in list(best.items()):
                role = NEXT[state]
                new = (cost + 5, audit + "I", out + [("user" if role == "u" else "assistant", "")])
                best[role] = min(best.get(role, new), new)
        return best

    for i, (_, role, text) in enumerate(rows):
        fault = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else "truncated" if text.strip(" \t\n\v\f\r")[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        counts["illegal"] += i > 0 and rows[i - 1][1][:1] + role[:1] not in ("su", "ua", "au")
        new = {}

        def offer(state, value):
            new[state] = min(new.get(state, value), value)

        for state, (cost, audit, out) in insert(best).items():
            offer(state, (cost + 2, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            if role[:1] == NEXT[state] or role[:1] == "s" and state == "":
                offer(role[0], (cost, audit + "K", out + [(role, text)]))
            offer(NEXT[state], (cost + 1, audit + "R", out + [("user" if NEXT[state] == "u" else "assistant", text)]))
        best = new
    cost, audit, out = min(v for k, v in insert(best).items() if k in ("", "a"))
    turns = {t for t, _, _ in rows if t is not None}
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **counts, "cost": cost, "audit": audit}, out


@pytest.mark.parametrize("block_bits", [2, 16])
def test_repair_matches_search(spark, scratch, monkeypatch, block_bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    texts = ["Hello.", "Why?", "cut off", "", " \n", None, "Yes! ", "日本。", "A", "b."]
    rows = []
    for conv in [*range(60), None]:
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            rows.append((conv, rng.choice([turn, turn, turn, turn + 3, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(texts) if rng.random() < 0.5 else f"{turn} {conv}."))
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "'clash' AS audit", "1 AS block")
    audits = conversation_repair.audit_conversations(df, scratch + "/work").persist()
    found = {r["conv_id"]: r.asDict() for r in audits.collect()}
    turns = {}
    for r in conversation_repair.repaired_turns(df, audits).orderBy("place").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_repair.repaired_digests(df, audits).collect()}
    assert len(found) == len(digests) == audits.count() == 61
    for conv in found:
        expected, out = brute([r[1:] for r in rows if r[0] == conv])
        assert found[conv] == {"conv_id": conv} | expected
        assert turns.get(conv, []) == out
        assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_no_conversations(spark, scratch):
    none = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    audits = conversation_repair.audit_conversations(none, scratch + "/work")
    assert audits.count() == conversation_repair.repaired_turns(none, audits).count() == conversation_repair.repaired_digests(none, audits).count() == 0
