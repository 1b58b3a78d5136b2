"""Repair of conversation structure: the cheapest edits that make the roles alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. The turns are parsed with the LR automaton of that grammar. Where
a turn can be kept, deleted or given another role, or a missing turn inserted, the stack
forks; forks share what lies below, and those with equal tops merge into the one with
the least (cost, audit). The audit names the edits in order by their initials: Keep,
Rerole, Delete, Insert.

How the stacks go on depends only on their tops, their relative costs and the next
turn's kind. There are few such cases, so each is worked out once and then looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.batches import as_batches, rows_of

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Two insertions bring any stack to where another stands, and a deletion replaces the one turn that only
#: an empty stack can keep. A stack that costs more than that above the cheapest can't win any more.
SLACK = 2 * INSERT + DELETE
ROLES = {"u": "user", "a": "assistant"}

#: The LR automaton of  chat -> [s] pairs | nothing,  pairs -> pair | pairs pair,  pair -> u a.
#: Shifts by state and role initial; a state "pair" is reduced at once.
SHIFT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("pairs", "u"): "user",
         ("user", "a"): "pair"}
ACCEPT = {"start", "pairs"}

EDITS = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
    ("fault", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
    ("new_role", pa.string())])
EDITS_SQL = ("conv_id long, place long, edit string, cost long, fault string, turn long, role string, text string, "
             "new_role string")


class Stack(NamedTuple):
    """A state on top of the stack below it."""

    state: str
    below: Stack | None = None


def _shifted(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn of that role, reduced; None when the grammar has none here."""
    state = SHIFT.get((stack.state, initial))
    if state != "pair":
        return state and Stack(state, stack)
    below = stack.below
    return below if below.state == "pairs" else Stack("pairs", below)


def _with_inserts(tops: tuple[tuple[Stack, int], ...]) -> dict[Stack, tuple[int, int, str]]:
    """All stacks reached by inserting turns: cost, the earlier top it came from, and the edits since."""
    best = {stack: (cost, rank, "") for rank, (stack, cost) in enumerate(tops)}
    fresh = list(best)
    while fresh:
        stack = fresh.pop()
        cost, rank, edits = best[stack]
        for initial in ROLES:
            after = _shifted(stack, initial)
            found = (cost + INSERT, rank, edits + initial)
            # More than a whole inserted pair never pays.
            if after and len(found[2]) <= 2 and (after not in best or found[:2] < best[after][:2]):
                best[after] = found
                fresh.append(after)
    return best


@cache
def _step(tops: tuple[tuple[Stack, int], ...], kind: str) -> tuple[tuple, int, tuple]:
    """Read one turn of a kind: new tops in the order of their audits, cost so far, and moves.

    ``tops`` are the live stacks in the order of their audits, with costs above the
    cheapest. No audit of theirs begins another: all name the same number of turns and
    none ends in an insertion. So their order decides that of all longer audits.
    A kind is D (must be deleted), or the role's initial (``x`` if it has none of the
    three), as a capital when the text is truncated.
    """
    found: dict[Stack, tuple] = {}

    def offer(stack, cost, rank, inserted, edit, role):
        # Initials of the edits decide ties; the roles follow from them.
        new = (cost, rank, "I" * len(inserted) + edit, inserted, role)
        if stack and (stack not in found or new < found[stack]):
            found[stack] = new

    for stack, (cost, rank, inserted) in _with_inserts(tops).items():
        offer(stack, cost + DELETE, rank, inserted, "D", "")
        if kind == "D":
            continue
        own, extra = kind.lower(), TRUNCATED * kind.isupper()
        offer(_shifted(stack, own), cost + extra, rank, inserted, "K", own)
        for role in ROLES:
            offer(_shifted(stack, role), cost + extra + REROLE, rank, inserted, "R", role)
    least = min(new[0] for new in found.values())
    order = sorted((s for s in found if found[s][0] <= least + SLACK), key=lambda stack: found[stack][1:3])
    return (tuple((stack, found[stack][0] - least) for stack in order), least,
            tuple((found[stack][1], found[stack][3], found[stack][2][-1], found[stack][4]) for stack in order))


def cheapest_edits(kinds: Iterable[str]) -> list[tuple[str, str, str]]:
    """For each turn the roles inserted before it, its edit and its new role; last, those inserted at the end."""
    tops, trail = ((Stack("start"), 0),), []
    for kind in kinds:
        tops, _, moves = _step(tops, kind)
        trail.append(moves)
    _, rank, _, inserted = min((cost, rank, len(inserted), inserted) for stack, (cost, rank, inserted)
                               in _with_inserts(tops).items() if stack.state in ACCEPT)
    edits = [(inserted, "", "")]
    for moves in reversed(trail):
        rank, *edit = moves[rank]
        edits.append(tuple(edit))
    return edits[::-1]


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits of each conversation, whose rows come twice: first their kinds, then their texts."""
    def rows():
        current, kinds, edits, place = object(), [], None, 0

        def inserted(roles):
            return [(current, place + k, "I", INSERT, None, None, None, None, ROLES[r]) for k, r in enumerate(roles)]

        for conv, again, turn, role, text, fault, kind in rows_of(batches):
            if conv != current:
                if edits:
                    yield from inserted(edits[-1][0])
                current, kinds, edits, place = conv, [], None, 0
            if not again:
                kinds.append(kind)
                continue
            if edits is None:
                edits, at = cheapest_edits(kinds), 0
            before, edit, initial = edits[at]
            at += 1
            yield from inserted(before)
            place += len(before)
            cost = DELETE if edit == "D" else REROLE * (edit == "R") + TRUNCATED * (fault == "truncated")
            new = None if edit == "D" else role if edit == "K" else ROLES[initial]
            yield conv, place, edit, cost, fault, turn, role, text, new
            place += 1
        if edits:
            yield from inserted(edits[-1][0])

    return as_batches(rows(), EDITS, lambda row: len(row[7] or ""))


def _fault(text: Column, copy: Column) -> Column:
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(copy > 1, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def repaired(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation of ``turns`` (conv_id, turn, role, text).

    One row per edit, in order of ``place``: edit (K, R, D or I), its cost, the turn as it
    was (turn, role, text and fault; null when inserted), and new_role (null when deleted).
    The repaired text of an inserted turn is empty. Rows of a conversation stand together
    and in order.

    A turn's first fault counts: blank (white space only), duplicate (role and text came
    before) or truncated (the last character that is no white space is none of ``.!?``).
    Blank and duplicate turns are deleted; keeping a truncated one costs 3. A role stands
    for user, assistant or system by its first letter. Null roles and texts count as
    empty, and rows without a conv_id as one conversation. Turns are taken by number,
    null first, then by role and text. Memory grows by a few bytes for each turn of the
    longest conversation, whatever its texts. Further columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    order = ["turn", "role", "text"]
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    initial = F.coalesce(F.nullif(F.regexp_extract("role", "^[sua]", 0), F.lit("")), F.lit("x"))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "D").when(F.col("fault") == "truncated", F.upper(initial)) \
        .otherwise(initial)
    marked = rows.withColumn("fault", _fault(F.col("text"), copy)).withColumns({"_place": place, "_kind": kind})
    again = F.col("_again")
    twice = marked.withColumn("_again", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv_id", "_place", "_again", *[F.when(again, F.col(c)).alias(c) for c in ("turn", "role", "text", "fault")],
        F.when(~again, F.col("_kind")).alias("_kind"))
    return twice.sortWithinPartitions("conv_id", "_again", "_place").drop("_place").mapInArrow(_edited, EDITS_SQL)


REPORTS = pa.schema([(name, pa.int64()) for name in (
    "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports():
        current, seen = object(), None
        for conv, _, edit, cost, fault, turn, role, text, new_role in rows_of(batches):
            if conv != current:
                if seen:
                    yield current, *seen.row()
                current, seen = conv, _Report()
            seen.add(edit, cost, fault, turn, role, text, new_role)
        if seen:
            yield current, *seen.row()

    return as_batches(reports(), REPORTS, lambda row: 100 + len(row[7]))


class _Report:
    """Running totals over the edits of one conversation."""

    def __init__(self):
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit, self.digest, self.some = [], hashlib.sha256(), False

    def add(self, edit, cost, fault, turn, role, text, new_role):
        self.cost += cost
        self.audit.append(edit)
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            self.illegal += self.before is not None and self.before[:1] + role[:1] not in ("su", "ua", "au")
            self.before = role
        if new_role is not None:
            self.digest.update(f"{chr(10) * self.some}{new_role}:{text or ''}".encode())
            self.some = True

    def row(self):
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which must stand in order as ``repaired`` returns them.

    gaps counts turn numbers missing between the first and the last, blank, duplicate and
    truncated the faults, illegal the neighbouring turns whose roles may not follow each
    other. cost and audit sum up the edits, and repaired_sha256 is the digest of the
    repaired turns as lines ``role:text``.
    """
    return edits.mapInArrow(_reported, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                       "illegal long, cost long, audit string, repaired_sha256 string")
