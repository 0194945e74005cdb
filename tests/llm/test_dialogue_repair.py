"""Cheapest repairs against every possible one. The dialogues are made up."""

from __future__ import annotations

import hashlib
import random
import re

from lakeloader.llm.dialogue_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, Repair, Turn, _edits, repair_dialogues, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit string, place string"


def cheapest(turns):
    """The least cost, and the first in the alphabet of its edit strings, by trying all edits up to the cost of deleting everything."""
    best = (4 * len(turns), "D" * len(turns))

    def walk(at, cost, kinds, roles):
        nonlocal best
        if (cost, kinds) > best and cost >= best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, kinds))
        for role in "ua":
            walk(at, cost + 3, kinds + "I", roles + role)
        if at < len(turns):
            turn = turns[at]
            walk(at + 1, cost + 4, kinds + "D", roles)
            if turn.fault not in (BLANK, DUPLICATE):
                extra = 3 * (turn.fault == TRUNCATED)
                walk(at + 1, cost + extra, kinds + "K", roles + (turn.role[:1] or "-"))
                for role in "ua":
                    walk(at + 1, cost + extra + 3, kinds + "R", roles + role)

    walk(0, 0, "", "")
    return best


def test_every_repair_is_the_cheapest_and_reads_first():
    rng = random.Random(5)
    for size in (0, 1, 2, 3, 4, 5) * 40:
        turns = [Turn(i, rng.choice(["user", "assistant", "system", " ", ""]), "x", rng.choice([SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED])) for i in range(size)]
        repair = Repair()
        kinds = "".join(edit.kind for edit in _edits(repair, turns))
        assert (repair.cost, kinds) == cheapest(turns), turns


def test_memory_stays_bounded_in_a_long_dialogue():
    rng, repair, given, most = random.Random(6), Repair(), 0, 0
    for i in range(20_000):
        given += len(list(repair.feed(Turn(i, rng.choice(["user", "assistant", "system"]), "x", rng.choice([SOUND, SOUND, TRUNCATED, BLANK])))))
        most = max(most, max(step.depth for _, step in repair.best.values()) - repair.root.depth)
    assert most < 200 and given > 19_000


def test_reports_and_edits(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 1, "user", "Hi there."), (1, 4, "assistant", "Hello"), (1, None, None, " \t"),
        (2, 7, "assistant", "Only me."), (None, 1, "user", "Nobody's."), (3, None, None, None),
    ]
    rows = spark.createDataFrame([(*turn, "x", "y", "z") for turn in turns], SCHEMA)
    found = {row["conv_id"]: tuple(row)[1:] for row in report_repairs(rows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (2, 1, 1, 1, 2, 11, "DKKDK", digest("system:Be kind.\nuser:Hi there.\nassistant:Hello"))
    assert found[2] == (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:Only me."))
    assert found[3] == (0, 1, 0, 0, 0, 4, "D", digest("")) and set(found) == {1, 2, 3}
    edits = sorted(tuple(row) for row in repair_dialogues(rows).where("conv_id = 2").collect())
    assert edits == [(2, 0, "I", "user", ""), (2, 1, "K", "assistant", "Only me.")]
    assert report_repairs(rows.limit(0)).collect() == []
