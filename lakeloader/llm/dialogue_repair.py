"""Repair of dialogues whose turns are missing, doubled, cut off or given to the wrong speaker.

A repaired dialogue may begin with one system turn and then alternates between
user and assistant, ending with the assistant. The cheapest edits that lead there
are found while the turns stream by. Each state of the dialogue keeps its best
edits so far as a path in a tree; a path that no state continues is freed. Once
all remaining paths agree on their first edits, those are final: they are passed
on and forgotten, so memory holds only the stretch that is still open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SPEAKERS = ("user", "assistant")

# Where a dialogue stands: nothing said yet, or the last speaker's initial.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}
# From a finished exchange every continuation of these states costs at most so much more.
HANDICAP = {START: DELETE_COST, SYSTEM: 0}


class Turn(NamedTuple):
    """A turn and its first fault."""

    turn: int | None
    role: str
    text: str
    fault: int


class Edit(NamedTuple):
    """What happens to the next turn, and the turn it leaves (none if deleted)."""

    kind: str
    role: str | None = None
    text: str | None = None


class Step:
    """An edit in the tree of surviving paths."""

    __slots__ = ("before", "edit", "depth", "after")

    def __init__(self, before: Step | None, edit: Edit | None):
        self.before, self.edit, self.after = before, edit, []
        self.depth = before.depth + 1 if before else 0
        if before:
            before.after.append(self)


def _precedes(one: Step, one_kind: str, other: Step, other_kind: str) -> bool:
    """Whether the path to ``one``, then ``one_kind``, reads before the path to ``other``, then ``other_kind``.

    The whole stretch since the paths parted is compared.
    """
    first, second = [one_kind], [other_kind]
    while one is not other:
        if one.depth >= other.depth:
            first.append(one.edit.kind)
            one = one.before
        else:
            second.append(other.edit.kind)
            other = other.before
    return first[::-1] < second[::-1]


class Repair:
    """The cheapest repair of one dialogue, fed turn by turn; ``cost`` is known after ``finish``."""

    def __init__(self):
        self.root = Step(None, None)
        self.best = {START: (0, self.root)}
        self.cost = 0
        self._insert()

    def feed(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; gives the edits that are final by now."""
        found: dict = {}
        extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
        for state, (cost, step) in self.best.items():
            self._offer(found, state, cost + DELETE_COST, step, Edit(DELETE))
            if turn.fault in (BLANK, DUPLICATE):
                continue
            if (to := NEXT.get((state, turn.role[:1]))) is not None:
                self._offer(found, to, cost + extra, step, Edit(KEEP, turn.role, turn.text))
            for speaker in SPEAKERS:
                if (to := NEXT.get((state, speaker[:1]))) is not None:
                    self._offer(found, to, cost + REROLE_COST + extra, step, Edit(REROLE, speaker, turn.text))
        old = [step for _, step in self.best.values()]
        self.best = {state: (cost, Step(before, edit)) for state, (cost, before, edit) in found.items()}
        self._insert()
        if ASSISTANT in self.best:
            for state, handicap in HANDICAP.items():
                if state in self.best and self.best[state][0] > self.best[ASSISTANT][0] + handicap:
                    old.append(self.best.pop(state)[1])
        self._free(old)
        yield from self._settled()

    def finish(self) -> Iterator[Edit]:
        """The remaining edits, once no turn is left."""
        ends = [(cost, step, state) for state, (cost, step) in self.best.items() if state in COMPLETE]
        self.cost, last, state = ends[0]
        for cost, step, other in ends[1:]:
            if cost < self.cost or (cost == self.cost and _precedes(step, "", last, "")):
                self.cost, last, state = cost, step, other
        losers = [step for other, (_, step) in self.best.items() if other != state]
        self.best = {state: (self.cost, last)}
        self._free(losers)
        yield from self._settled()

    @staticmethod
    def _offer(found: dict, state: str, cost: int, before: Step, edit: Edit) -> bool:
        held = found.get(state)
        if held is None or cost < held[0] or (cost == held[0] and _precedes(before, edit.kind, held[1], held[2].kind)):
            found[state] = (cost, before, edit)
            return True
        return False

    def _insert(self) -> None:
        """Reach states more cheaply by inserting turns, until nothing improves."""
        replaced, improved = [], True
        while improved:
            improved = False
            for state, (cost, step) in list(self.best.items()):
                for speaker in SPEAKERS:
                    to = NEXT.get((state, speaker[:1]))
                    if to is None:
                        continue
                    held = self.best.get(to)
                    held_as = {to: (held[0], held[1].before or held[1], held[1].edit or Edit(""))} if held else {}
                    if self._offer(held_as, to, cost + INSERT_COST, step, Edit(INSERT, speaker, "")):
                        if held:
                            replaced.append(held[1])
                        self.best[to] = (cost + INSERT_COST, Step(step, held_as[to][2]))
                        improved = True
        self._free(replaced)

    def _free(self, steps: Iterable[Step]) -> None:
        """Forget paths that no state ends in or continues."""
        held = {id(step) for _, step in self.best.values()}
        for step in steps:
            while step.before is not None and not step.after and id(step) not in held:
                step.before.after.remove(step)
                step.before, step = None, step.before

    def _settled(self) -> Iterator[Edit]:
        """The edits that all surviving paths share."""
        held = {id(step) for _, step in self.best.values()}
        while len(self.root.after) == 1 and id(self.root) not in held:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root.edit


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``, each conversation whole in one partition and in order."""
    given = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    words = F.btrim("text", F.lit(SPACES))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(words == "", BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.right(words, F.lit(1)).isin(*SENTENCE_ENDS), TRUNCATED)
        .otherwise(SOUND)
    )
    placed = given.repartition("conv_id").withColumn("fault", fault)
    return placed.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        yield conversation, (Turn(*row[1:]) for row in own)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def _arrow_schema(names: dict[str, pa.DataType], first: pa.Schema) -> pa.Schema:
    return pa.schema([("conv_id", first.field(0).type), *names.items()])


def repair_dialogues(turns: DataFrame) -> DataFrame:
    """The edits that repair each dialogue: ``conv_id, place, edit, role, text``.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. Turns
    are taken by number, NULL first, then by role and text. A blank turn, or one
    whose role and text were seen earlier in its dialogue, is deleted; one that
    ends inside a sentence may stay at a cost. ``edit`` is ``K`` (kept), ``R``
    (given to the speaker in ``role``), ``D`` (deleted; ``role`` and ``text`` are
    NULL) or ``I`` (an empty turn inserted). Of equally cheap repairs the one whose
    edits read first in the alphabet is taken. NULL roles and texts count as one space; rows without a
    ``conv_id`` belong to no dialogue and are left out.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for conversation, own in _conversations(batches):
                for place, edit in enumerate(_edits(Repair(), own)):
                    yield conversation, place, *edit

        for first in batches:
            schema = _arrow_schema({"place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}, first.schema)
            yield from _batches(rows(_after(first, batches)), schema)

    found = _faulty_turns(turns)
    return found.mapInArrow(edits, f"conv_id {found.schema['conv_id'].dataType.simpleString()}, place long, edit string, role string, text string")


def _after(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _edits(repair: Repair, turns: Iterable[Turn]) -> Iterator[Edit]:
    for turn in turns:
        yield from repair.feed(turn)
    yield from repair.finish()


def _report(turns: Iterator[Turn]) -> tuple:
    """Faults found, cost, edits and a digest of the repaired text of one dialogue, in one pass."""
    counts, seen, first, last, distinct, illegal = [0] * 4, None, None, None, 0, 0

    def noted() -> Iterator[Turn]:
        nonlocal seen, first, last, distinct, illegal
        for turn in turns:
            counts[turn.fault] += 1
            if seen is not None and seen + turn.role[:1] not in LEGAL_PAIRS:
                illegal += 1
            seen = turn.role[:1]
            if turn.turn is not None and turn.turn != last:
                first, last, distinct = turn.turn if first is None else first, turn.turn, distinct + 1
            yield turn

    repair, kinds, digest, joint = Repair(), [], hashlib.sha256(), b""
    for edit in _edits(repair, noted()):
        kinds.append(edit.kind)
        if edit.kind != DELETE:
            digest.update(joint + f"{edit.role}:{edit.text}".encode())
            joint = b"\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, repair.cost, "".join(kinds), digest.hexdigest()


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per dialogue: the faults it has, and what ``repair_dialogues`` does about them.

    ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate, truncated``
    (turns by first fault), ``illegal`` (neighbouring turns whose speakers may not follow one another),
    ``cost, audit`` (the edits in order) and ``repaired_sha256`` (of the repaired
    turns as ``role:text``, joined by line ends). The text is digested while it
    streams by; only the letters of the edits are held for a whole dialogue.
    """

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = _arrow_schema({**dict.fromkeys(REPORT, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}, first.schema)
            yield from _batches(((conversation, *_report(own)) for conversation, own in _conversations(_after(first, batches))), schema)

    found = _faulty_turns(turns)
    columns = ", ".join(f"{name} long" for name in REPORT)
    return found.mapInArrow(reports, f"conv_id {found.schema['conv_id'].dataType.simpleString()}, {columns}, audit string, repaired_sha256 string")
