"""A key or job holding a third of all rows: results stay exact and per-key work aggregates partially."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from lakeloader.operators.merge import upsert_frames
from lakeloader.operators.versions import current_rows, duplicate_keys

SCHEMA = "k int, v int, changed timestamp_ntz"


def hot_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if i % 3 == 0 else rnd.randrange(0, 500)
        rows.append((key, rnd.randrange(0, 20), datetime(2024, 1, 1) + timedelta(minutes=rnd.randrange(0, 5000))))
    return rows


def test_upsert_with_a_hot_key_in_target_and_batch(spark):
    target_rows, batch_rows = hot_rows(1, 3000), hot_rows(2, 900)
    got = Counter(tuple(r) for r in upsert_frames(
        spark.createDataFrame(target_rows, SCHEMA), spark.createDataFrame(batch_rows, SCHEMA), "k"
    ).collect())
    batch_keys = {r[0] for r in batch_rows}
    want = Counter([r for r in target_rows if r[0] not in batch_keys] + batch_rows)
    assert got == want


def test_current_row_and_duplicates_with_a_hot_key(spark):
    rows = hot_rows(3, 3000)
    frame = spark.createDataFrame(rows, SCHEMA)
    best = {}
    for r in rows:
        if r[0] not in best or (r[2], r[1]) > (best[r[0]][2], best[r[0]][1]):
            best[r[0]] = r
    got = {r["k"]: tuple(r) for r in current_rows(frame, ["k"], order_by=("changed",)).collect()}
    assert got == best
    plan = current_rows(frame, ["k"], order_by=("changed",))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    counts = Counter(r[0] for r in rows)
    dups = {r["k"]: (r["n_rows"], r["n_distinct_rows"]) for r in duplicate_keys(frame, ["k"]).collect()}
    assert dups[7] == (counts[7], len({r for r in rows if r[0] == 7}))
    assert set(dups) == {k for k, c in counts.items() if c >= 2}
