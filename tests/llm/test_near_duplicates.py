"""Near-duplicate groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from lakeloader.llm import near_duplicates as nd
from lakeloader.llm.components import connected_components
from tests.llm.conftest import documents


def groups(rows, size):
    """For each row its set size, and its group's smallest id, by comparing all pairs."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(row[1]) for row in rows]
    name = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and name[i] != name[j]:
                name = [name[j] if n == name[i] else n for n in name]
    lowest = {n: min((rows[i][0] for i in range(len(rows)) if name[i] == n and rows[i][0] is not None), default=None) for n in name}
    return [(row[0], len(s), lowest[n]) for row, s, n in zip(rows, sets, name)]


def family(seed, copies, words=80, edits=12):
    """A made-up text and copies of it with some words exchanged."""
    rng = random.Random(seed)
    base = [f"{rng.choice('abcdefgh')}{rng.randrange(500)}" for _ in range(words)]
    texts = []
    for _ in range(copies):
        text = base.copy()
        for _ in range(rng.randrange(edits)):
            text[rng.randrange(words)] = f"new{rng.randrange(10_000)}"
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("block", [256, 5])
def test_groups_equal_those_of_all_pairs(spark, odd_rows, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    texts = [t for seed in range(6) for t in family(seed, 14 if seed else 40)]
    random.Random(1).shuffle(texts)
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    found = nd.near_duplicates(documents(spark, rows), shingle_words=4).select("doc_id", "n_shingles", "component_id", "kept").collect()
    want = [(d, n, c, d == c) for d, n, c in groups(rows, 4)]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_one_document_of_each_group_stays(spark, odd_rows):
    rows = odd_rows + [(200 + i, t) for i, t in enumerate(family(9, 10, words=400, edits=3))]
    docs = documents(spark, rows)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert [i for i in ids if i is not None and i >= 200] == [200]
    assert ids.count(5) == 1 and 6 not in ids and ids.count(7) == 1 and 8 not in ids
    assert nd.drop_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(149, 60), (7, None), (200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(1, 41)} == {1}
    assert {found[i] for i in [60, *range(100, 150)]} == {60}
    assert found[200] == 200
