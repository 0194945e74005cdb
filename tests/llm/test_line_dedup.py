"""The segment join finds every pair of lines within the threshold; later forms of a line are removed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeloader.llm.line_dedup import near_lines, remove_repeated_lines
from tests.llm.conftest import documents


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_all_pairs_within_the_threshold_are_found(spark, edits):
    rng = random.Random(edits)
    lines = set()
    for _ in range(12):
        base = "".join(rng.choice("abcdé ") for _ in range(rng.randrange(18, 40)))
        for _ in range(10):
            line = list(base)
            for _ in range(rng.randrange(edits + 2)):
                at = rng.randrange(len(line))
                line[at : at + rng.randrange(2)] = rng.choice(["", "x", "y"])
            lines.add("".join(line))
    lines = sorted(lines)
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_key long, line string")
    found = {tuple(r) for r in near_lines(frame.union(frame), edits, least_chars=15).collect()}
    want = {(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines) if i != j and min(len(a), len(b)) >= 15 and distance(a, b) <= edits}
    assert found == want and want


def test_the_first_form_of_a_line_stays(spark, odd_rows):
    rows = [
        (20, "A line that many documents share, word for word.\nOwn words of the first."),
        (21, "Own words of the second.\n  A line that many documents share, word for word.  \n\nEnd"),
        (22, "A line that many documents share, word for word!\nShort\nShort"),
    ]
    docs = documents(spark, odd_rows + rows)
    found = {r["doc_id"]: r for r in remove_repeated_lines(docs).where("doc_id >= 20").collect()}
    assert [found[i]["text"] for i in (20, 21, 22)] == [rows[0][1], "Own words of the second.\n\nEnd", "Short"]
    assert [(found[i]["n_lines"], found[i]["n_removed"], found[i]["class_id"]) for i in (20, 21, 22)] == [(2, 0, 20), (3, 1, 20), (3, 2, 20)]
    assert [int(found[i]["n_links"]) for i in (20, 21, 22)] == [1, 1, 1]


def test_odd_rows_stay(spark, odd_rows):
    found = remove_repeated_lines(documents(spark, odd_rows))
    assert found.count() == len(odd_rows)
    texts = found.where(F.col("doc_id").isin(1, 2, 3, 7)).select("doc_id", "text").collect()
    assert sorted(map(tuple, texts), key=repr) == [(1, None), (2, ""), (3, " \n\t \n"), (7, "a")]
    assert remove_repeated_lines(documents(spark, [])).count() == 0
