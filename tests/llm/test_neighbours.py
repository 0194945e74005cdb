"""Neighbours found over the graph, against comparing everything with everything."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from lakeloader.llm import neighbours
from lakeloader.llm.neighbours import build_graph, nearest

SCHEMA = "vec_id long, embedding array<float>, node string, query string, code string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in rows], SCHEMA)


def found(graph, queries, top=20):
    lists = defaultdict(list)
    for row in sorted(nearest(graph, queries, top).collect()):
        lists[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    return lists


def test_recall_on_vectors_of_many_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(6000, 12)) * rng.uniform(0.5, 2, (6000, 1))).astype(np.float32)
    rows = table(spark, list(enumerate(vectors.tolist()))).repartition(4)
    lists = found(build_graph(rows, cell_rows=200), rows.where("vec_id % 50 = 0"))
    assert len(lists) == 120
    hits = 0
    for query, given in lists.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        best = set(np.argsort(-scores)[:20].tolist())
        assert [rank for rank, _, _ in given] == list(range(1, 21))
        assert np.allclose([score for _, _, score in given], [scores[i] for _, i, _ in given], rtol=1e-12)
        hits += len(best & {i for _, i, _ in given})
    assert hits / (20 * len(lists)) > 0.95


def test_copies_ties_and_unusable_rows(spark):
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]), (104, [None, 1.0]), (105, [1.0]), (None, [1.0, 1.0])]
    rows = table(spark, [*((i, [1.0, 0.0]) for i in range(40)), (40, [0.5, 0.0]), (40, [0.5, 0.0]), (41, [3.0, 4.0]), *odd])
    lists = found(build_graph(rows), rows)
    assert set(lists) == set(range(42))
    assert [i for _, i, _ in lists[0]] == [41, *range(1, 20)] and [i for _, i, _ in lists[30]] == [41, *range(19)]
    assert [i for _, i, _ in lists[41]] == list(range(20))
    few = table(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    assert dict(found(build_graph(few), few)) == {1: [(1, 2, 0.0)], 2: [(1, 1, 0.0)]}
    assert build_graph(table(spark, odd[:3])) is None
    outside = found(build_graph(few), table(spark, [(7, [1.0, 2.0])]))
    assert dict(outside) == {7: [(1, 2, 2.0), (2, 1, 1.0)]}


def test_tasks_get_few_rows_at_once(spark, monkeypatch):
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    usual, stored = spark.conf.get(name), neighbours.stored
    monkeypatch.setattr(neighbours, "stored", lambda frame, label: seen.append(spark.conf.get(name)) or stored(frame, label))
    rows = table(spark, [(i, [float(i % 7), 1.0 + i]) for i in range(50)])
    assert len(found(build_graph(rows), rows)) == 50
    assert set(seen) == {str(neighbours.BATCH_ROWS)} and spark.conf.get(name) == usual
