"""Sentences of a passage that stands in several documents stay in the first one only."""

from __future__ import annotations

import random

import numpy as np

from lakeloader.llm.repeated_spans import PIECE_WORDS, RUN, RUN_WORDS, find_pieces, remove_repeated_spans
from tests.llm.conftest import documents

PASSAGE = " ".join(f"Passage sentence {i} has words of its own, number {i * 31}." for i in range(6))
LONG_SENTENCE = " ".join(f"word{i}" for i in range(55)) + "."


def test_a_passage_stays_in_its_first_document(spark, odd_rows):
    rows = [(50, f"Alpha begins. {PASSAGE} Alpha ends."), (51, f"Beta begins.\n{PASSAGE}\nBeta ends."), (52, f"{LONG_SENTENCE} So it ends."), (53, f"It starts. {LONG_SENTENCE}")]
    found = {r["doc_id"]: r for r in remove_repeated_spans(documents(spark, odd_rows + rows)).where("doc_id >= 50").collect()}
    assert found[50]["text"] == rows[0][1] and found[50]["n_removed"] == 0
    assert found[51]["text"] == "Beta begins.\nBeta ends." and found[51]["n_removed"] == 6
    assert found[52]["text"] == rows[2][1]
    assert len(found[53]["text"].split()) <= 2 + 2 * PIECE_WORDS and found[53]["text"].startswith("It starts. ")


def test_sentences_end_at_marks_and_lines_and_long_ones_are_cut():
    found = find_pieces(["One two. Three!  Four\nfive", "", "3.5 is one number"])
    assert list(found.first) == [0, 4, 4, 5] and list(found.ends) == [3, 4, 0, 0, 0]
    long = find_pieces([LONG_SENTENCE])
    assert np.diff([*long.starts, 55]).max() <= PIECE_WORDS


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "b", "c.", "d\n", "e", "f", "g"][: rng.choice([2, 7])]) for _ in range(rng.randrange(90))) for _ in range(60)]
    found = find_pieces(texts)
    for i, text in enumerate(texts):
        low, high = found.first[i : i + 2]
        words = text.split(" ") if text else []
        begins = [k == 0 or words[k - 1][-1] in ".\n" for k in range(len(words))]
        cuts = [int(s - found.starts[low]) for s in found.starts[low:high]] + [len(words)]
        assert {k for k, begin in enumerate(begins) if begin} <= set(cuts)
        for j, start in enumerate(cuts[:-1]):
            sentences = [k for k in range(start + 1, len(words)) if begins[k]] + [len(words)]
            ends = [cut for cut in cuts if cut - start >= RUN_WORDS][:1] + (sentences[RUN - 1 : RUN] if begins[start] else [])
            assert found.ends[low + j] == (low + cuts.index(min(ends)) if ends else 0)


def test_no_passage_of_over_50_words_is_left_twice_in_text_without_punctuation(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [words(rng.randrange(51, 75)) for _ in range(40)]
    rows = []
    for i in range(200):
        text = words(rng.randrange(150))
        if i % 4:
            at = rng.randrange(len(text) + 1)
            text[at:at] = passages[i % 40]
        rows.append((i, " ".join(text)))
    found = {r["doc_id"]: r["text"] for r in remove_repeated_spans(documents(spark, rows)).collect()}
    left = [tuple(text[k : k + 51]) for text in map(str.split, found.values()) for k in range(len(text) - 50)]
    assert len(left) == len(set(left))
    seen = set()
    for i, text in rows:
        if i % 4 == 0 or i % 40 not in seen:
            assert found[i] == text
        seen.add(i % 40)


def test_odd_rows_stay(spark, odd_rows):
    found = remove_repeated_spans(documents(spark, odd_rows))
    assert found.count() == len(odd_rows)
    assert [r["text"] for r in found.where("doc_id = 1").collect()] == [None]
    assert remove_repeated_spans(documents(spark, [])).count() == 0
