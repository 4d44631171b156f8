"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty or alternates between user and assistant, starts with the user after at most one
system turn, and ends with the assistant.  Turns can be kept, given another role or deleted, and empty ones can be
inserted; :func:`cheapest_edits` finds the edits of least cost.

Its dynamic programme keeps the best edits so far for every role that the last turn can have.  They are linked
nodes that share their beginnings, so a step adds one node instead of copying a list.  Of equally cheap edits the
first in alphabetical order is wanted; where two of them part is found by jumping back over ancestors whose rolling
hashes differ, and equal hashes are confirmed letter by letter.

The search needs one letter for each turn's role and fault, never its text.  Turns are sorted over the whole table,
so that a conversation of any length is spread over tasks, and only these letters are gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.stored import stored

SPACE = " \t\n\x0b\x0c\r"
#: What an edit costs; a turn that breaks off in mid-sentence costs more unless it is deleted.
RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The role that may follow: what a turn leads to, given what the one before it led to ("" at the start).
_NEXT = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}
_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class _Edits:
    """A sequence of edits: its last letter, linked to what comes before it."""

    __slots__ = ("before", "cost", "depth", "hash", "jump", "letter")

    def __init__(self, before: _Edits | None, letter: str, cost: int):
        self.before, self.letter = before or self, letter
        if before is None:
            self.jump, self.depth, self.hash, self.cost = self, 0, 0, cost
            return
        self.depth, self.cost = before.depth + 1, before.cost + cost
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
        # jumps double in length, so any ancestor is a logarithmic number of steps away
        far = before.jump
        self.jump = far.jump if before.depth - far.depth == far.depth - far.jump.depth else before


def _same(a: _Edits, b: _Edits) -> bool:
    if a is b:
        return True
    if a.hash != b.hash or a.depth != b.depth:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.before, b.before
    return True


def _ancestor(edits: _Edits, depth: int) -> _Edits:
    while edits.depth > depth:
        edits = edits.jump if edits.jump.depth >= depth else edits.before
    return edits


def comes_first(a: _Edits, b: _Edits) -> bool:
    """Whether ``a`` is cheaper than ``b``, or as cheap and earlier in alphabetical order."""
    if a.cost != b.cost:
        return a.cost < b.cost
    depth = min(a.depth, b.depth)
    shorter = a.depth < b.depth
    a, b = _ancestor(a, depth), _ancestor(b, depth)
    if _same(a, b):
        return shorter
    while not _same(a.before, b.before):
        a, b = (a.before, b.before) if _same(a.jump, b.jump) else (a.jump, b.jump)
    return a.letter < b.letter


def _offer(best: dict[str, _Edits], role: str | None, edits: _Edits) -> None:
    if role is not None and (role not in best or comes_first(edits, best[role])):
        best[role] = edits


def _insert(best: dict[str, _Edits]) -> None:
    for role in "ua":  # the user first, whom an inserted answer can follow
        for last, edits in list(best.items()):
            _offer(best, _NEXT[role].get(last), _Edits(edits, "I", INSERT))


@lru_cache(1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost of the cheapest edits and their letters: Keep, Relabel, Delete, Insert.

    ``turns`` has one letter per turn: s, u or a for its role and x for any other, in upper case if the turn breaks
    off, or ``-`` if it must go.
    """
    best = {"": _Edits(None, "", 0)}
    _insert(best)
    for turn in turns:
        found: dict[str, _Edits] = {}
        for last, edits in best.items():
            _offer(found, last, _Edits(edits, "D", DELETE))
            if turn != "-":
                more = CUT_SHORT if turn.isupper() else 0
                _offer(found, _NEXT.get(turn.lower(), {}).get(last), _Edits(edits, "K", more))
                _offer(found, "a" if last == "u" else "u", _Edits(edits, "R", RELABEL + more))
        best = found
        _insert(best)
    end = best[""]  # all turns can be deleted
    if "a" in best and comes_first(best["a"], end):
        end = best["a"]
    cost, letters = end.cost, []
    while end.depth:
        letters.append(end.letter)
        end = end.before
    return cost, "".join(reversed(letters))


def apply_edits(audit: str, roles: str) -> Iterator[tuple[int | None, str | None, str]]:
    """Yield (number of the turn, new role, edit) for every turn of the repaired conversation.

    An inserted turn has no number, a kept one no new role.  ``roles`` has each turn's initial.
    """
    turn, last = 0, ""
    for edit in audit:
        if edit in "RI":
            last = "a" if last == "u" else "u"
            yield None if edit == "I" else turn, ROLES[last], edit
        elif edit == "K":
            last = roles[turn]
            yield turn, None, edit
        turn += edit != "I"


def _ordered(turns: DataFrame) -> DataFrame:
    """Number the turns of all conversations in one order: by conversation, turn, role and text, nulls first."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = turns.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(order.withColumn("at", F.monotonically_increasing_id()), "turns")


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's first fault: blank, duplicate, truncated or null."""
    first = turns.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    said = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = F.when(said == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated")
    return turns.join(first, "at", "left").withColumn("fault", fault).drop("first")


def _letters(turns: DataFrame) -> DataFrame:
    """Per conversation the letters of its turns in order, where they lie, and the numbers of faults and gaps."""
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin(*ROLES), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    joined = lambda parts, name: F.array_join(F.transform(parts, lambda x: x[name]), "")
    counts = {x: F.count(F.when(F.col("fault") == x, 1)) for x in ("blank", "duplicate", "truncated")}
    # first within the tasks that sorted them, then one short row per task
    parts = turns.select("conv_id", "turn", "at", "fault", role.alias("role"), code.alias("code")).groupBy("conv_id", F.shiftright("at", 33).alias("task"))
    letters = F.array_sort(F.collect_list(F.struct("at", "role", "code")))
    parts = parts.agg(letters.alias("letters"), F.min("at").alias("at"), *[n.alias(x) for x, n in counts.items()])
    parts = parts.select("conv_id", F.struct("at", joined("letters", "role").alias("roles"), joined("letters", "code").alias("codes")).alias("part"), *counts)
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), *[F.sum(x).alias(x) for x in counts])
    span = (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")
    gaps = turns.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    return whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", *counts, joined("parts", "roles").alias("roles"), joined("parts", "codes").alias("codes"), F.transform("parts", lambda p: F.struct(p["at"].alias("at"), F.length(p["roles"]).cast("long").alias("n"))).alias("places"))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits(x) for x in batch.column("codes").to_pylist()]
        illegal = [sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:], strict=False)) for roles in batch.column("roles").to_pylist()]
        kept = [batch.column(c) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "roles", "places")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(illegal, pa.int64()), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())],
            names=["conv_id", "gaps", "blank", "duplicate", "truncated", "roles", "places", "illegal", "cost", "audit"],
        )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, (audit, roles, places) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "roles", "places")), strict=True)):
            at = [p["at"] + k for p in places for k in range(p["n"])]
            # an inserted turn matches none; distinct numbers spread them over the tasks of the join
            rows = [(~at[0] if turn is None else at[turn], role, edit) for turn, role, edit in apply_edits(audit, roles)]
            columns = [pa.array([x[k] for x in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            conv_id = batch.column("conv_id").take(pa.array([i] * len(rows), pa.int32()))
            yield pa.RecordBatch.from_arrays([conv_id, pa.array(range(1, len(rows) + 1), pa.int64()), *columns], names=["conv_id", "position", "at", "new_role", "edit"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text); return the report and the repaired turns.

    Turns go by number, those without one first, and by role and text where they share one.  A null role or text
    counts as one space.  Each turn has at most one fault, the first of: blank, duplicate (role and text were there
    before) and truncated (the text doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate turns are deleted.  Rows
    without a conv_id make up one conversation.  Other columns are ignored.

    The report has a row per conversation: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit (the edits in order: Keep, Relabel, Delete,
    Insert).  The repaired turns have conv_id, position, role, text and edit.
    """
    turns = _with_faults(_ordered(turns))
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_id}, gaps long, blank long, duplicate long, truncated long, roles string, places array<struct<at: long, n: long>>, illegal long, cost long, audit string"
    found = stored(_letters(turns).mapInArrow(_search, schema), "audits")
    edits = found.select("conv_id", "audit", "roles", "places").mapInArrow(_repaired, f"conv_id {conv_id}, position long, at long, new_role string, edit string")
    repaired = edits.join(turns.select("at", "role", "text"), "at", "left")
    repaired = repaired.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return found.drop("roles", "places"), repaired


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return (conv_id, sha256) of each conversation written as lines ``role:text`` in the order of ``position``.

    Turns pass through a running digest one by one, so a conversation's length takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], names=["conv_id", "sha256"])
        for batch in batches:
            kind = batch.column(0).type
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                line = f"{role}:{text}".encode()
                if running is not None and conv_id == current:
                    running.update(b"\n" + line)
                    continue
                if running is not None:
                    yield done()
                current, running = conv_id, hashlib.sha256(line)
        if running is not None:
            yield done()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
