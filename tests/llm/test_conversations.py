"""Conversation repair against a plain recursion over all edits, on made-up turns."""

import hashlib
import random
from functools import cache

from ledgerflow.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, audit string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain_repair(rows):
    """Every figure of one conversation, by trying all edits of every turn."""
    rows = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for t, r, x in rows)
    faults, seen = [], set()
    for _, role, text in rows:
        kept = text.rstrip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, state, inserted):
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        due = "a" if state == "u" else "u"

        def then(price, edit, line, *nxt):
            cost, audit, lines = best(*nxt)
            options.append((price + cost, edit + audit, line + lines))
        if inserted < 2:
            then(2, "I", (("assistant:" if due == "a" else "user:"),), i, due, inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            then(3, "D", (), i + 1, state, 0)
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] == "truncated")
                if (state, role[:1]) in NEXT:
                    then(extra, "K", (f"{role}:{text}",), i + 1, NEXT[state, role[:1]], 0)
                then(2 + extra, "R", (("assistant:" if due == "a" else "user:") + text,), i + 1, due, 0)
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = {t for (known, t), _, _ in rows if known}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, turns):
    r = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "And then", "\n ", "", None, "Où? \t", "¿"] + [f"Answer {i}." for i in range(turns)]
    return [(r.choice([None, *range(2 * turns)]), r.choice(roles), r.choice(texts)) for _ in range(turns)]


def test_repairs_match_trying_all_edits(spark):
    talks = {i: made_up(i, i % 9 + 1) for i in range(150)} | {1000 + i: made_up(i, 90) for i in range(6)}
    talks |= {2000: [(i, "tool", f"Line {i}.") for i in range(80)], 2001: [(i, "user", "same.") for i in range(80)], None: [(0, "user", "long " * 50_000)]}
    rows = [(i, *t, "") for i, talk in talks.items() for t in talk]
    rows = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(5000,), (1,), (1,), (None,)], "conv_id long")
    for window in (4, 32):
        got = {r[0]: tuple(r[1:]) for r in conversations.repair_conversations(rows, window=window).collect()}
        assert got == {i: plain_repair(talk) for i, talk in talks.items()}
    named = {r[0]: tuple(r[1:]) for r in conversations.repair_conversations(rows, ids).collect()}
    assert named == {5000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()), 1: got[1], None: got[None]}
    assert conversations.repair_conversations(rows.limit(0)).count() == 0


def test_repaired_turns_have_the_reported_digest(spark):
    rows = spark.createDataFrame([(i, *t, "") for i in range(40) for t in made_up(i, i % 12 + 1)], TURNS)
    repairs = conversations.repair_conversations(rows).cache()
    lines = {}
    for r in sorted(conversations.repaired_turns(rows, repairs).collect()):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in repairs.collect():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines.get(r.conv_id, [])).encode()).hexdigest()
