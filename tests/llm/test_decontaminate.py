"""Benchmark passages are found in documents, word for word and reworded; other documents are left alone."""

from __future__ import annotations

import random

import numpy as np

from lakeloader.llm.decontaminate import common_subsequence, find_leaks
from tests.llm.conftest import documents


def test_common_subsequence_equals_the_plain_recurrence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 70))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert common_subsequence(np.array(a), np.array(b)) == row[-1]


def test_leaks_are_found_also_when_reworded(spark, odd_rows):
    rng = random.Random(7)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [words(rng.randrange(14, 60)) for _ in range(30)]
    rows, want = [], set()
    for i in range(300):
        text = words(rng.randrange(20, 200))
        if i % 3 == 0:
            item = items[i % 30].copy()
            for _ in range(len(item) // 8 * (i % 2)):
                item[rng.randrange(len(item) - len(item) // 4)] = rng.choice(vocabulary)
            at = rng.randrange(len(text))
            text[at:at] = item
            want.add((1000 + i, i % 30))
        rows.append((1000 + i, " ".join(text)))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(documents(spark, odd_rows + rows), benchmark).collect()}
    assert found == want


def test_most_items_of_a_large_benchmark_are_found_with_a_quarter_reworded_or_only_the_middle_intact(spark):
    rng = random.Random(9)
    vocabulary = [f"{a}{b}{c}{d}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst" for d in "aeiou"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [words(rng.randrange(40, 90)) for _ in range(1500)]
    rows = []
    for i, item in enumerate(items):
        text, size = words(rng.randrange(50, 200)), len(item)
        changed = rng.sample(range(size), size // 4) if i % 2 else [*range(size // 5), *range(size - size // 9, size)]
        copy = [rng.choice(vocabulary) if place in changed else word for place, word in enumerate(item)]
        at = rng.randrange(len(text))
        rows += [(i, " ".join(text[:at] + copy + text[at:])), (i + 10_000, " ".join(words(100)))]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in find_leaks(documents(spark, rows), benchmark).collect()]
    assert all(doc == item for doc, item in found)
    for kind in range(2):
        assert len({doc for doc, _ in found if doc % 2 == kind}) >= 0.9 * 750


def test_empty_tables(spark, odd_rows):
    benchmark = spark.createDataFrame([(1, "some words of an item that nobody has")], "item_id long, text string")
    assert find_leaks(documents(spark, []), benchmark).count() == 0
    assert find_leaks(documents(spark, odd_rows), benchmark.limit(0)).count() == 0
