"""Streaming loads of landed files: restarts from the checkpoint apply each file once."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeloader.operators.merge import upsert_frames
from lakeloader.sinks import writes
from lakeloader.sinks.lake import read_target
from lakeloader.streaming.arrivals import arrival_status, track_arrivals
from lakeloader.streaming.loads import stream_audit, stream_load

SCHEMA = "k int, v string, changed timestamp_ntz"


class Clock:
    """Load times for successive micro-batches, one minute apart."""

    def __init__(self):
        self.now = datetime(2024, 3, 20, 2, 15)

    def __call__(self):
        self.now += timedelta(minutes=1)
        return self.now


def land(spark, rows, landing):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_keyless_stream_appends_each_file_once_across_a_restart(spark, tmp_path):
    target = str(tmp_path / "lake" / "db" / "s" / "t")
    spark.createDataFrame([(0, "old", datetime(2024, 1, 1))], SCHEMA).withColumn(
        "_LOAD_TIMESTAMP", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    ).write.parquet(target)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    clock = Clock()
    first = [(1, "a", datetime(2024, 3, 1)), (1, "a", datetime(2024, 3, 1)), (None, "n", datetime(2024, 3, 2))]
    land(spark, first, landing)
    stream_load(spark, landing, SCHEMA, target, checkpoint, load_clock=clock)
    stream_load(spark, landing, SCHEMA, target, checkpoint, load_clock=clock)
    land(spark, [(2, "b", datetime(2024, 3, 3))], landing)
    stream_load(spark, landing, SCHEMA, target, checkpoint, load_clock=clock)
    rows = read_target(spark, target)
    assert rows.count() == 1 + 3 + 1
    audit = stream_audit(spark, target).orderBy("epoch").collect()
    assert [r["rows"] for r in audit] == [3, 1]
    assert len({r["_LOAD_TIMESTAMP"] for r in audit}) == 2


def test_keyed_stream_equals_batch_upserts_in_order(spark, tmp_path):
    target = str(tmp_path / "lake" / "db" / "s" / "k")
    start = [(1, "old", datetime(2024, 1, 1)), (2, "old", datetime(2024, 1, 1)), (None, "oldn", datetime(2024, 1, 1))]
    base = spark.createDataFrame(start, SCHEMA).withColumn("_LOAD_TIMESTAMP", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    base.write.parquet(target)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    drops = [
        [(1, "new1", datetime(2024, 3, 1)), (1, "new1b", datetime(2024, 3, 1)), (None, "n1", datetime(2024, 3, 1))],
        [(1, "new2", datetime(2024, 3, 2)), (3, "new3", datetime(2024, 3, 2))],
    ]
    clock = Clock()
    for drop in drops:
        land(spark, drop, landing)
        stream_load(spark, landing, SCHEMA, target, checkpoint, primary_key="k", load_clock=clock)
    got = sorted(((r["k"], r["v"]) for r in read_target(spark, target).collect()), key=repr)
    expected = base
    for drop in drops:
        expected = upsert_frames(expected, spark.createDataFrame(drop, SCHEMA).withColumn("_LOAD_TIMESTAMP", F.lit(None).cast("timestamp_ntz")), "k")
    assert got == sorted(((r["k"], r["v"]) for r in expected.collect()), key=repr)


def test_arrivals_complete_when_every_expected_path_is_seen(spark, tmp_path):
    schema = "folder string, name string, path string, size bigint, modified timestamp_ntz"
    expectations = spark.createDataFrame(
        [("f1", "/s/a.csv"), ("f1", "/s/b.csv"), ("f1", "/s/a.csv"), ("f2", "/s/c.csv"), ("f3", None)],
        "feed string, path string",
    )
    landing, checkpoint, result = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "status")
    rows1 = [("/s", "a.csv", "/s/a.csv", 3, datetime(2024, 3, 1)), ("/s", "a.csv", "/s/a.csv", 3, datetime(2024, 3, 1))]
    spark.createDataFrame(rows1, schema).write.mode("append").parquet(landing)
    track_arrivals(spark, landing, expectations, result, checkpoint)
    status = {r["feed"]: tuple(r)[1:] for r in arrival_status(spark, expectations, result).collect()}
    assert status == {"f1": (2, 1, None), "f2": (1, 0, None)}
    rows2 = [("/s", "b.csv", "/s/b.csv", 0, datetime(2024, 3, 5)), ("/s", "B.csv", "/s/B.csv", 1, datetime(2024, 3, 6))]
    spark.createDataFrame(rows2, schema).write.mode("append").parquet(landing)
    track_arrivals(spark, landing, expectations, result, checkpoint)
    status = {r["feed"]: tuple(r)[1:] for r in arrival_status(spark, expectations, result).collect()}
    assert status == {"f1": (2, 2, datetime(2024, 3, 5)), "f2": (1, 0, None)}


@pytest.mark.parametrize("key", [None, "k"])
def test_a_replayed_micro_batch_is_applied_once_wherever_its_process_died(spark, tmp_path, monkeypatch, key):
    target, landing, checkpoint = str(tmp_path / "db" / "s" / "t"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    load = lambda: stream_load(spark, landing, SCHEMA, target, checkpoint, primary_key=key, load_clock=Clock())
    land(spark, [(0, "old", datetime(2024, 1, 1))], landing)
    load()
    land(spark, [(1, "a", datetime(2024, 3, 1)), (None, "n", datetime(2024, 3, 1))], landing)
    with monkeypatch.context() as patch:
        patch.setattr(writes, "switch_content", kill)
        with pytest.raises(Exception):
            load()
    assert [r["v"] for r in read_target(spark, target).collect()] == ["old"] and stream_audit(spark, target).count() == 1
    load()
    # The process died after the micro-batch was in the target, before the checkpoint said so.
    for name in (f"{checkpoint}/commits/1", f"{checkpoint}/commits/.1.crc"):
        os.remove(name)
    load()
    assert sorted(r["v"] for r in read_target(spark, target).collect()) == ["a", "n", "old"]
    assert sorted(r["rows"] for r in stream_audit(spark, target).collect()) == [1, 2]


def kill(*_):
    raise RuntimeError("the process died")


def test_arrivals_restart_when_the_last_checkpoint_commit_is_missing(spark, tmp_path):
    schema = "folder string, name string, path string, size bigint, modified timestamp_ntz"
    expectations = spark.createDataFrame([("f1", "/s/a.csv")], "feed string, path string")
    landing, checkpoint, result = str(tmp_path / "landing"), str(tmp_path / "ckpt"), str(tmp_path / "status")
    spark.createDataFrame([("/s", "a.csv", "/s/a.csv", 3, datetime(2024, 3, 1))], schema).write.parquet(landing)
    track_arrivals(spark, landing, expectations, result, checkpoint)
    for name in os.listdir(f"{checkpoint}/commits"):
        os.remove(f"{checkpoint}/commits/{name}")
    track_arrivals(spark, landing, expectations, result, checkpoint)
    assert [tuple(r) for r in arrival_status(spark, expectations, result).collect()] == [("f1", 1, 1, datetime(2024, 3, 1))]
