"""Delete-then-insert upserts: duplicate keys, NULL keys, partial matches and replays."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloader.operators.merge import delete_by_key, insert_all, normalise_keys, upsert_frames
from lakeloader.sinks.lake import read_target
from lakeloader.sinks.writes import upsert_load
from tests.conftest import normalise

SCHEMA = "k1 int, k2 int, v string"

TARGET = [(1, 1, "old-a"), (1, 2, "old-b"), (2, 1, "old-c"), (2, 1, "old-d"), (None, 1, "old-n"), (3, 1, "old-e")]
BATCH = [(1, 1, "new-a"), (1, 1, "new-a2"), (2, 1, "new-c"), (None, 1, "new-n"), (4, 1, "new-f")]


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_upsert_keeps_batch_duplicates_and_never_matches_null(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    batch = spark.createDataFrame(BATCH, SCHEMA)
    result = upsert_frames(target, batch, "k1,k2")
    assert rows(result) == sorted(
        [
            (1, 1, "new-a"),
            (1, 1, "new-a2"),
            (1, 2, "old-b"),
            (2, 1, "new-c"),
            (None, 1, "old-n"),
            (None, 1, "new-n"),
            (3, 1, "old-e"),
            (4, 1, "new-f"),
        ],
        key=repr,
    )


def test_replaying_a_batch_adds_only_another_null_key_row(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    batch = spark.createDataFrame(BATCH, SCHEMA)
    once = upsert_frames(target, batch, "k1,k2")
    twice = upsert_frames(once, batch, "k1,k2")
    assert twice.count() == 9
    assert twice.where("v = 'new-n'").count() == 2


def test_file_upsert_matches_frame_upsert_and_replays(spark, tmp_path):
    path = str(tmp_path / "db" / "schema" / "t")
    spark.createDataFrame(TARGET, SCHEMA).write.parquet(path)
    batch = spark.createDataFrame(BATCH, SCHEMA)
    result = upsert_load(batch, path, ["k1", "k2"])
    assert result.row_count == len(BATCH)
    assert read_target(spark, path).count() == 8
    upsert_load(batch, path, "k1, k2")
    assert read_target(spark, path).count() == 9
    assert not (tmp_path / "db" / "schema" / "_staging").exists() or not any((tmp_path / "db" / "schema" / "_staging").iterdir())


def test_delete_by_key_keeps_target_columns_in_order(spark):
    target = spark.createDataFrame([("x", 1, 1)], "v string, k1 int, k2 int")
    batch = spark.createDataFrame([(9, 9)], "k1 int, k2 int")
    assert delete_by_key(target, batch, "k1,k2").columns == ["v", "k1", "k2"]


def test_insert_all_aligns_columns_by_name(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    batch = spark.createDataFrame([("b", 2)], "V string, K int")
    out = insert_all(target, batch)
    assert out.schema.simpleString() == "struct<k:bigint,v:string>"
    assert rows(out) == [(1, "a"), (2, "b")]


def test_keys_are_trimmed_and_deduplicated():
    assert normalise_keys(" a, b ,a,, c") == ["a", "b", "c"]


def test_an_empty_key_is_refused():
    with pytest.raises(ValueError):
        normalise_keys(" , ")


def _oracle(target, batch):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t ({SCHEMA.replace('string', 'varchar')})")
    con.execute(f"CREATE TABLE b ({SCHEMA.replace('string', 'varchar')})")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if batch:
        con.executemany("INSERT INTO b VALUES (?, ?, ?)", batch)
    con.execute("DELETE FROM t USING b WHERE t.k1 = b.k1 AND t.k2 = b.k2")
    con.execute("INSERT INTO t SELECT * FROM b")
    return sorted((tuple(normalise(v) for v in r) for r in con.execute("SELECT * FROM t").fetchall()), key=repr)


small = st.one_of(st.none(), st.integers(min_value=0, max_value=2))
row = st.tuples(small, small, st.sampled_from(["a", "b", "c", None]))


@settings(max_examples=25, deadline=None)
@given(target=st.lists(row, max_size=8), batch=st.lists(row, max_size=6))
def test_upsert_equals_delete_using_then_insert(spark, target, batch):
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    got = sorted((tuple(normalise(v) for v in r) for r in upsert_frames(t, b, "k1,k2").collect()), key=repr)
    assert got == _oracle(target, batch)


keyed_row = st.tuples(st.integers(min_value=0, max_value=3), st.integers(min_value=0, max_value=2), st.sampled_from(["a", "b"]))


@settings(max_examples=15, deadline=None)
@given(target=st.lists(row, max_size=8), batch=st.lists(keyed_row, max_size=6))
def test_replaying_a_non_null_batch_changes_only_the_stamp(spark, target, batch):
    def stamp(frame, when):
        return frame.withColumn("ts", F.lit(when).cast("timestamp_ntz"))

    def strip(frame):
        return sorted((tuple(normalise(v) for v in r) for r in frame.drop("ts").collect()), key=repr)

    t = stamp(spark.createDataFrame(target, SCHEMA), "2024-01-01 00:00:00")
    b = spark.createDataFrame(batch, SCHEMA)
    once = upsert_frames(t, stamp(b, "2024-01-02 00:00:00"), "k1,k2")
    twice = upsert_frames(once, stamp(b, "2024-01-03 00:00:00"), "k1,k2")
    assert strip(once) == strip(twice)
    assert twice.where("ts = TIMESTAMP_NTZ'2024-01-02 00:00:00'").count() == 0
