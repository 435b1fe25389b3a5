"""Repair conversations so that an optional system turn is followed by user and assistant in turn.

Every turn may be kept, given the role that is due, or deleted, and empty turns
may be inserted. The cheapest edits are found by depth-first branch and bound:
an explicit stack holds partial repairs; a partial repair is given up when its
cost and a lower bound for the turns still to come exceed the best complete
repair, or when another one reached the same turn and role before at a lower
cost, or at the same cost with an earlier audit string.

A conversation is read in order, ``window`` turns at a time. Between windows at
most one partial repair for each role last kept is carried on, with its running
digest, so memory doesn't grow with the conversation; only its audit does,
which is part of the result. The digest runs over the whole repaired text in
order, so one task reads all turns of one conversation, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = b" \t\n\r\x0b\x0c"
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in ASCII order
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

#: What was kept last: nothing yet, the system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
#: Where a kept turn leads, by what was kept before and the role's first letter.
FITS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: No partial repair costs more to complete than any other by more than this: insert an answer, delete a system turn.
CATCH_UP = INSERT_COST + DELETE_COST

REPAIRS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


class Turn(NamedTuple):
    role: str
    text: str
    fault: str  # "", "blank", "duplicate" or "truncated"

    @property
    def least(self) -> int:
        """What this turn costs at least, wherever it stands."""
        if self.fault in ("blank", "duplicate"):
            return DELETE_COST
        return (self.fault == "truncated") * TRUNCATED_COST + (self.role[:1] not in ("s", "u", "a")) * REROLE_COST


class Partial(NamedTuple):
    """The cheapest repair so far that ends in one role, the part of its audit not yet settled, and its digest."""

    cost: int
    audit: str
    digest: hashlib._hashlib.HASH
    empty: bool


def due(kept: int) -> int:
    return ASSISTANT if kept == USER else USER


def edits(turn: Turn, kept: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn after ``kept``, with their cost and what is then kept last."""
    yield DELETE, DELETE_COST, kept
    if turn.fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        if (kept, turn.role[:1]) in FITS:
            yield KEEP, extra, FITS[kept, turn.role[:1]]
        yield REROLE, REROLE_COST + extra, due(kept)


def plain_cost(turns: list[Turn], kept: int) -> int:
    """Cost of a simple complete repair, as a first bound: keep what fits, give others the role that is due."""
    cost = 0
    for turn in turns:
        options = [(price, then) for edit, price, then in edits(turn, kept) if edit != DELETE]
        price, kept = min(options) if options else (DELETE_COST, kept)
        cost += price
    return cost + INSERT_COST * {SYSTEM: 2, USER: 1}.get(kept, 0)


def search(turns: list[Turn], entries: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str, int]]:
    """The cheapest repair of ``turns`` for each role kept last: its cost, audit and the entry it began from.

    ``entries`` holds cost and audit by the role kept before ``turns``. With
    ``last`` only complete repairs count and just the best is returned.
    """
    bounds = [0]
    for turn in reversed(turns):
        bounds.append(bounds[-1] + turn.least)
    bounds.reverse()
    slack = 0 if last else CATCH_UP
    limit = min(cost + plain_cost(turns, kept) for kept, (cost, _) in entries.items()) + slack
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    found: dict[int, tuple[int, str, int]] = {}
    stack = [(0, kept, cost, audit, kept) for kept, (cost, audit) in entries.items()]
    while stack:
        at, kept, cost, audit, entry = stack.pop()
        if cost + bounds[at] > limit or (cost, audit) >= reached.get((at, kept), (limit + 1, "")):
            continue
        reached[at, kept] = cost, audit
        if at == len(turns) and (not last or kept in COMPLETE):
            found[kept] = cost, audit, entry
            limit = min(limit, cost + slack)
        options = [(e, price, then, at + 1) for e, price, then in edits(turns[at], kept)] if at < len(turns) else []
        if at < len(turns) or last:
            options.append((INSERT, INSERT_COST, due(kept), at))
        stack += [(to, then, cost + price, audit + e, entry) for e, price, then, to in sorted(options, reverse=True)]
    if last:
        best = min(found, key=lambda kept: found[kept][:2])
        return {best: found[best]}
    return {kept: f for kept, f in found.items() if f[0] <= limit}


def repaired(turns: list[Turn], audit: str, kept: int) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that stays or is inserted by the edits in ``audit``."""
    rest = iter(turns)
    for edit in audit:
        turn = Turn("", "", "") if edit == INSERT else next(rest)
        if edit == KEEP:
            kept = FITS[kept, turn.role[:1]]
            yield turn.role, turn.text
        elif edit != DELETE:
            kept = due(kept)
            yield "assistant" if kept == ASSISTANT else "user", turn.text


class Repair:
    """Faults and cheapest repair of one conversation whose turns arrive in order."""

    def __init__(self, conv_id: int | None, window: int) -> None:
        self.conv_id, self.window = conv_id, window
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.number = self.before = None
        self.numbers = 0
        self.waiting: list[Turn] = []
        self.partials = {NOTHING: Partial(0, "", hashlib.sha256(), True)}
        self.settled: list[str] = []

    def add(self, number: int | None, role: str, text: str, seen: bool) -> None:
        if len(self.waiting) == self.window:
            self._advance(last=False)
        if number is not None and number != self.number:
            self.first, self.number, self.numbers = number if self.first is None else self.first, number, self.numbers + 1
        words = text.encode().rstrip(SPACE)
        fault = "blank" if not words else "duplicate" if seen else "" if words[-1:] in (b".", b"!", b"?") else "truncated"
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = role[:1]
        self.waiting.append(Turn(role, text, fault))

    def _advance(self, last: bool) -> None:
        after = {}
        for kept, (cost, audit, entry) in search(self.waiting, {k: (p.cost, p.audit) for k, p in self.partials.items()}, last).items():
            start = self.partials[entry]
            digest, empty = start.digest.copy(), start.empty
            for role, text in repaired(self.waiting, audit[len(start.audit):], entry):
                digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
            after[kept] = Partial(cost, audit, digest, empty)
        shared = commonprefix([p.audit for p in after.values()])
        self.settled.append(shared)
        self.partials = {kept: p._replace(audit=p.audit[len(shared):]) for kept, p in after.items()}
        self.waiting = []

    def result(self) -> dict[str, object]:
        self._advance(last=True)
        (best,) = self.partials.values()
        gaps = self.number - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": best.cost, "audit": "".join(self.settled),
                "repaired_sha256": best.digest.hexdigest()}


def _readable(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text``, a null role or text as one space."""
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, window: int = 32) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A turn is blank, a duplicate (role and text seen earlier) or truncated (no
    final ``.``, ``!`` or ``?``), whichever comes first. ``gaps`` counts missing
    turn numbers, ``illegal`` neighbours out of order. ``audit`` has one letter
    per edit: Delete, Insert, Keep or Rerole; of repairs with equal cost the one
    with the least audit is taken. ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines.

    Turns with equal numbers are taken in order of role and text, those without
    a number come first; turns without ``conv_id`` form one conversation.
    ``conversations`` may list ids (``conv_id``) to report even without turns:
    with zeros, an empty audit and the digest of nothing.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    ordered = _readable(turns).repartition("conv_id").withColumn("seen", seen).sortWithinPartitions("conv_id", "turn", "role", "text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or conv_id != current.conv_id:
                    done += [current.result()] if current else []
                    current = Repair(conv_id, window)
                current.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.result()], schema)

    repairs = ordered.mapInArrow(of_batches, REPAIRS)
    if conversations is None:
        return repairs
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    nothing = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(repairs, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, nothing.get(c, F.lit(0).cast("long"))).alias(c) for c in repairs.columns[1:]])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations as repaired: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    ``repairs`` is what ``repair_conversations`` found for ``turns``.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = _readable(turns).withColumn("source", F.row_number().over(in_order))
    steps = repairs.where("audit <> ''").select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    upto = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("source", F.count_if(F.col("edit") != INSERT).over(upto)).where(F.col("edit") != DELETE).withColumn(
        "position", F.row_number().over(Window.partitionBy("conv_id").orderBy("step")) - 1)
    s, t = steps.alias("s"), numbered.alias("t")
    same = F.col("s.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("s.source") == F.col("t.source")) & (F.col("s.edit") != INSERT)
    rows = s.join(t, same, "left").select("s.conv_id", "position", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))
    system = F.max((F.col("position") == 0) & (F.col("edit") == KEEP) & F.col("role").startswith("s")).over(Window.partitionBy("conv_id"))
    user = (F.col("position") - F.coalesce(system, F.lit(False)).cast("int")) % 2 == 0
    role = F.when(F.col("edit") == KEEP, F.col("role")).when(user, "user").otherwise("assistant")
    return rows.select("conv_id", "position", role.alias("role"), "text")
