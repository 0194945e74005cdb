"""A series of upsert runs computed in one plan equals applying the runs one by one."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from lakeloader.operators.extract import add_load_timestamp, filter_since
from lakeloader.operators.merge import upsert_frames
from lakeloader.operators.replay import daily_runs, replay_upserts
from tests.conftest import normalise

SCHEMA = "k1 int, k2 int, v string, changed timestamp_ntz"


def rows_of(frame):
    return sorted((tuple(normalise(v) for v in r) for r in frame.collect()), key=repr)


def source_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(60):
        k1 = rnd.choice([None, 1, 2, 3, 4])
        k2 = rnd.choice([None, 1, 2])
        changed = None if rnd.random() < 0.1 else datetime(2024, 1, 1) + timedelta(hours=rnd.randrange(0, 24 * 12))
        if rnd.random() < 0.05:
            changed = datetime(2030, 1, 1)
        rows.append((k1, k2, rnd.choice(["a", "b"]), changed))
    rows += rows[:5]
    return rows


def loop(spark, source, target, runs):
    current = target
    for cutoff, stamp in runs:
        batch = add_load_timestamp(filter_since(source, "changed", cutoff), stamp)
        applied = upsert_frames(current, batch, "k1,k2")
        current = spark.createDataFrame(applied.collect(), applied.schema)
    return current


def test_daily_runs_from_empty(spark):
    source = spark.createDataFrame(source_rows(1), SCHEMA)
    runs = daily_runs("2024-01-02", "2024-01-12", 1)
    empty = spark.createDataFrame([], SCHEMA + ", _LOAD_TIMESTAMP timestamp_ntz")
    assert rows_of(replay_upserts(source, "changed", "k1,k2", runs)) == rows_of(loop(spark, source, empty, runs))


def test_runs_over_an_existing_target(spark):
    source = spark.createDataFrame(source_rows(2), SCHEMA)
    target = add_load_timestamp(spark.createDataFrame(source_rows(3)[:30], SCHEMA), "2024-01-01 00:00:00")
    runs = [(datetime(2024, 1, 3) + timedelta(days=d), datetime(2024, 1, 4, 2) + timedelta(days=d)) for d in range(5)]
    got = replay_upserts(source, "changed", "k1,k2", runs, target=target)
    assert rows_of(got) == rows_of(loop(spark, source, target, runs))


def test_date_change_column(spark):
    rows = [(1, 1, "a", date(2024, 1, 3)), (1, 1, "b", date(2024, 1, 5)), (None, 1, "n", date(2024, 1, 4)), (2, 1, "c", None)]
    source = spark.createDataFrame(rows, "k1 int, k2 int, v string, changed date")
    runs = daily_runs("2024-01-02", "2024-01-08", 1)
    got = rows_of(replay_upserts(source, "changed", "k1,k2", runs))
    empty = spark.createDataFrame([], "k1 int, k2 int, v string, changed date, _LOAD_TIMESTAMP timestamp_ntz")
    assert got == rows_of(loop(spark, source, empty, runs))
