"""Every participant's view learns that participant's words only. The dialogues are made up."""

from __future__ import annotations

import random

from lakeloader.llm.chat import END, rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, part string, mask string"


def views(spark, turns, **options):
    frame = spark.createDataFrame([(*turn, "x", "y") for turn in turns], SCHEMA)
    return {(r["conv_id"], r["part"], r["perspective"]): r for r in rotate_perspectives(frame, **options).collect()}


def learned(row):
    return [row["text"][span["start"] : span["end"]] for span in row["mask"]]


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 2, "bob", "Hé 🎉 there"), (1, 1, "ann", "Hi"), (1, 3, "ann", "I say <|end|> now"), (1, 3, "ann", "I say <|end|> now")]
    found = views(spark, turns)
    assert set(found) == {(1, 0, "ann"), (1, 0, "bob")}
    assert learned(found[1, 0, "ann"]) == [f"Hi{END}", f"I say < |end|> now{END}"]
    assert learned(found[1, 0, "bob"]) == [f"Hé 🎉 there{END}"]
    assert found[1, 0, "bob"]["text"] == (
        "<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nHi<|end|>\n<|assistant|>\nHé 🎉 there<|end|>\n<|user name=ann|>\nI say < |end|> now<|end|>\n"
    )


def test_odd_turns_and_long_dialogues(spark):
    turns = [(None, None, None, None), (2, 0, "system", "alone"), (3, 0, "a", ""), *[(4, i, "ab"[i % 2], str(i)) for i in range(25)]]
    found = views(spark, turns, turns_per_part=10)
    assert (2, 0, "system") not in found and learned(found[None, 0, "unknown"]) == [END] and learned(found[3, 0, "a"]) == [END]
    parts = [found[4, part, who] for part in range(3) for who in "ab"]
    assert sum(len(p["mask"]) for p in parts) == 25 and [p["n_turns"] for p in parts] == [10, 10, 10, 10, 5, 5]
    assert views(spark, []) == {}


def test_silent_participants_and_context_reach_every_part(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yes"), (1, 11, "ann", "Still here"), (1, 25, "cleo", "Late")]
    found = views(spark, turns, turns_per_part=10)
    assert set(found) == {(1, part, who) for part in range(3) for who in ("ann", "bob", "cleo")}
    assert found[1, 1, "bob"]["text"] == "<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nStill here<|end|>\n" and found[1, 1, "bob"]["mask"] == []
    assert learned(found[1, 1, "ann"]) == [f"Still here{END}"] and learned(found[1, 2, "cleo"]) == [f"Late{END}"]
    assert all(row["text"].count("Be kind.") == 1 for row in found.values())


def test_turns_without_a_conversation_stand_alone(spark):
    turns = [(None, i, "ab"[i % 2], f"turn {i}") for i in range(3000)] + [(None, 7, "b", "turn 7"), (None, 1, "system", "Be kind.")]
    frame = spark.createDataFrame([(*turn, "x", "y") for turn in turns], SCHEMA)
    rows = rotate_perspectives(frame).collect()
    assert len(rows) == 3000 and {(r["conv_id"], r["part"], r["n_turns"]) for r in rows} == {(None, 0, 1)}
    assert {learned(r)[0] for r in rows} == {f"turn {i}{END}" for i in range(3000)}


def test_views_equal_those_of_a_plain_rendering(spark):
    rng = random.Random(2)
    turns = [(conv, rng.randrange(8), rng.choice(["system", "ann", "bob", "cleo"]), rng.choice(["yes", "no é", ""])) for conv in range(40) for _ in range(rng.randrange(12))]
    want = {}
    for conv in {turn[0] for turn in turns}:
        said = sorted({turn[1:] for turn in turns if turn[0] == conv})
        for view in {speaker for _, speaker, _ in said} - {"system"}:
            text, mask = "", []
            for _, speaker, words in said:
                text += "<|system|>\n" if speaker == "system" else "<|assistant|>\n" if speaker == view else f"<|user name={speaker}|>\n"
                if speaker == view:
                    mask.append((len(text), len(text + words + END)))
                text += words + END
            want[conv, 0, view] = (text, mask, len(said))
    assert {key: (r["text"], [tuple(span) for span in r["mask"]], r["n_turns"]) for key, r in views(spark, turns).items()} == want
