"""File targets: replacing content, keeping types, refusing mismatched batches, failures and partitions."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeloader.operators.merge import SchemaMismatch, align_batch_schema, upsert_frames
from lakeloader.sinks import writes
from lakeloader.sinks.lake import current_content, new_run_id, read_target
from lakeloader.sinks.writes import append_load, compact_target, create_target, partitioned_upsert, truncate_load, upsert_load

SCHEMA = "k int, store string, v string, n int"


def content(spark, path):
    return sorted((tuple(r) for r in read_target(spark, path).collect()), key=repr)


@pytest.fixture
def target(spark, tmp_path):
    path = str(tmp_path / "db" / "s" / "t")
    spark.createDataFrame([(1, "A", "old", 1), (2, "B", "old", 2)], SCHEMA).write.parquet(path)
    return path


def test_truncate_replaces_content_and_keeps_target_types(spark, target):
    frame = spark.createDataFrame([(7, "C", "new", 3)], "k long, store string, v string, n long")
    result = truncate_load(frame, target)
    assert result.row_count == 1
    assert content(spark, target) == [(7, "C", "new", 3)]
    assert read_target(spark, target).schema.simpleString() == "struct<k:int,store:string,v:string,n:int>"


def test_truncate_with_an_empty_frame_empties_the_target(spark, target):
    truncate_load(spark.createDataFrame([], SCHEMA), target)
    assert read_target(spark, target).count() == 0


def test_failed_write_leaves_the_old_content(spark, target):
    bad = spark.createDataFrame([(1, "A", "x", 1)], SCHEMA).withColumn("n", F.raise_error(F.lit("source broke")).cast("int"))
    with pytest.raises(Exception):
        truncate_load(bad, target)
    with pytest.raises(Exception):
        upsert_load(bad, target, "k")
    assert content(spark, target) == [(1, "A", "old", 1), (2, "B", "old", 2)]


def test_value_that_does_not_fit_fails_the_load(spark, target):
    frame = spark.createDataFrame([(1, "A", "x", 2**40)], "k int, store string, v string, n long")
    with pytest.raises(Exception):
        append_load(frame, target)
    assert len(content(spark, target)) == 2


def test_mismatched_batch_is_refused_before_writing(spark, target):
    extra = spark.createDataFrame([(1, "A", "x", 1, "?")], SCHEMA + ", extra string")
    missing = spark.createDataFrame([(1, "A", "x")], "k int, store string, v string")
    for batch in (extra, missing):
        with pytest.raises(SchemaMismatch):
            append_load(batch, target)
    assert len(content(spark, target)) == 2


def test_alignment_matches_names_ignoring_case(spark):
    batch = spark.createDataFrame([(5, "x", "S", 9)], "N long, V string, STORE string, K long")
    aligned = align_batch_schema(batch, spark.createDataFrame([], SCHEMA).schema)
    assert aligned.schema.simpleString() == "struct<k:int,store:string,v:string,n:int>"
    assert [tuple(r) for r in aligned.collect()] == [(9, "S", "x", 5)]


def test_append_twice_doubles_the_batch(spark, target):
    batch = spark.createDataFrame([(3, "C", "new", 1)], SCHEMA)
    append_load(batch, target)
    append_load(batch, target)
    assert len(content(spark, target)) == 4


def test_partitioned_upsert_rewrites_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "db" / "s" / "p")
    rows = [(1, "A", "a1", 1), (2, "B", "b1", 1), (3, "C", "c1", 1), (None, "D", "d1", 1)]
    old = spark.createDataFrame(rows, SCHEMA)
    create_target(old, path, "first", ["store"])
    # Key 2 moves from partition B to partition C, so B loses its only row.
    batch = spark.createDataFrame([(2, "C", "b2", 2), (None, "A", "n2", 2)], SCHEMA)
    reading = read_target(spark, path)
    partitioned_upsert(batch, path, "k", "store", "second")
    assert rows_of(read_target(spark, path)) == rows_of(upsert_frames(old, batch, "k"))
    loads = current_content(spark, path).loads
    assert loads == {"store=A": ["first", "second"], "store=C": ["first", "second"], "store=D": ["first"]}
    assert rows_of(reading) == rows_of(old)  # a reader that began before the load is not disturbed


def test_a_series_of_upserts_stores_each_batch_once(spark, tmp_path, monkeypatch):
    path, rng = str(tmp_path / "db" / "s" / "series"), random.Random(5)
    monkeypatch.setattr(writes, "MOST_UNMERGED", 4)
    want = spark.createDataFrame([(i, "A", "old" * 9, i) for i in range(3000)] + [(None, "A", "old", 0)], SCHEMA)
    create_target(want, path, "0")
    for load in range(1, 8):
        batch = spark.createDataFrame([(rng.choice([None, *range(2990, 3010)]), rng.choice([None, "A"]), "new", load) for _ in range(12)], SCHEMA).coalesce(1)
        key = "k" if load % 3 else "k,store"
        assert upsert_load(batch, path, key, str(load)).row_count == 12
        want = spark.createDataFrame(upsert_frames(want, batch, key).collect(), SCHEMA)
        assert rows_of(read_target(spark, path)) == rows_of(want)
        if load == 4:
            append_load(batch, path, "appended")
            want = want.union(batch)
            assert current_content(spark, path).loads == {"": ["0", "1", "2", "3", "4", "appended"]}
            assert spark.read.parquet(f"{path}/_load_id=4").count() == 12
    assert current_content(spark, path).loads == {"": ["5", "6", "7"]}
    assert compact_target(spark, path) == 1 and compact_target(spark, path) == 0
    assert rows_of(read_target(spark, path)) == rows_of(want) and not current_content(spark, path).replacing
    with pytest.raises(ValueError, match="lacks"):
        upsert_load(batch, path, "other")


def test_upsert_creates_an_absent_target(spark, tmp_path):
    path = str(tmp_path / "db" / "s" / "new")
    batch = spark.createDataFrame([(1, "A", "x", 1), (1, "A", "y", 1)], SCHEMA).withColumn(
        "_LOAD_TIMESTAMP", F.lit(datetime(2024, 3, 20, 2, 15)).cast("timestamp_ntz")
    )
    result = upsert_load(batch, path, "k")
    assert result.created and result.row_count == 2
    assert read_target(spark, path).schema.simpleString() == batch.schema.simpleString()


def test_writers_keep_the_layout_of_a_target_made_elsewhere(spark, tmp_path):
    path = str(tmp_path / "db" / "s" / "parts")
    spark.createDataFrame([(1, "A", "a", 1), (2, "B", "b", 1)], SCHEMA).write.partitionBy("store").parquet(path)
    append_load(spark.createDataFrame([(3, "C", "c", 1)], SCHEMA), path)
    before = current_content(spark, path)
    assert before.partition_by == ("store",) and sorted(before.loads) == ["store=A", "store=B", "store=C"]
    upsert_load(spark.createDataFrame([(1, "A", "a2", 2)], SCHEMA), path, "k")
    after = current_content(spark, path).loads
    assert [p for p in after if after[p] != before.loads[p]] == ["store=A"]
    assert sorted((r["k"], r["v"]) for r in read_target(spark, path).collect()) == [(1, "a2"), (2, "b"), (3, "c")]
    truncate_load(spark.createDataFrame([(9, "Z", "z", 1)], SCHEMA), path)
    assert list(current_content(spark, path).loads) == ["store=Z"]


def test_compaction_changes_files_but_no_rows(spark, tmp_path):
    path = str(tmp_path / "db" / "s" / "small")
    assert compact_target(spark, path) == 0
    create_target(spark.createDataFrame([(1, "A", " a ", 1), (2, "B", "", 1)], SCHEMA).coalesce(1), path, "first", ["store"])
    for i in range(3):
        append_load(spark.createDataFrame([(i, "A", None, i)] * 2, SCHEMA), path)
    before = rows_of(read_target(spark, path))
    assert compact_target(spark, path) == 1 and compact_target(spark, path) == 0
    loads = current_content(spark, path).loads
    assert rows_of(read_target(spark, path)) == before and len(loads["store=A"]) == 1 and loads["store=B"] == ["first"]


class Killed(BaseException):
    """Stands for the death of the process: no clean-up code for errors runs."""


def die(*_, **__):
    raise Killed


@pytest.mark.parametrize("moment", ["write_counted", "_partition_folders", "switch_content"])
@pytest.mark.parametrize("partition_by", [(), ("store",), ("store", "n")])
def test_a_load_that_died_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch, moment, partition_by):
    rows = [(i, "A" if i % 2 else "B", "old", 1) for i in range(20)]
    batch = spark.createDataFrame([(1, "A", "new", 1), (2, "A", "moved", 1), (50, "C", "added", 2)], SCHEMA)
    for load in (lambda p: upsert_load(batch, p, "k"), lambda p: truncate_load(batch, p)):
        path = str(tmp_path / new_run_id() / "s" / "t")
        old = spark.createDataFrame(rows, SCHEMA)
        create_target(old, path, partition_by=partition_by)
        with monkeypatch.context() as patch:
            patch.setattr(writes, moment, die)
            with pytest.raises(Killed):
                load(path)
        assert rows_of(read_target(spark, path)) == rows_of(old)
        result = load(path)
        want = upsert_frames(old, batch, "k") if result.mode == "upsert" else batch
        assert rows_of(read_target(spark, path)) == rows_of(want)


def test_a_first_load_that_died_leaves_no_target(spark, tmp_path, monkeypatch):
    path, batch = str(tmp_path / "db" / "s" / "t"), spark.createDataFrame([(1, "A", "new", 1)], SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(writes, "switch_content", die)
        with pytest.raises(Killed):
            upsert_load(batch, path, "k")
    assert upsert_load(batch, path, "k").created and rows_of(read_target(spark, path)) == rows_of(batch)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_partition_values_keep_their_text(spark, tmp_path):
    path = str(tmp_path / "db" / "s" / "codes")
    old = spark.createDataFrame([(1, "0042", "a", 1), (2, None, "b", 1)], SCHEMA)
    old.write.partitionBy("store").parquet(path)
    append_load(spark.createDataFrame([(3, "0042", "c", 1), (4, "a b/%", "d", 1)], SCHEMA), path)
    upsert_load(spark.createDataFrame([(1, "0042", "a2", 2), (4, "x=y", "d2", 2)], SCHEMA), path, "k")
    want = [(1, "0042", "a2", 2), (2, None, "b", 1), (3, "0042", "c", 1), (4, "x=y", "d2", 2)]
    assert rows_of(read_target(spark, path).select(*old.columns)) == want
    truncate_load(spark.createDataFrame([], SCHEMA), path)
    assert rows_of(read_target(spark, path)) == []
    append_load(spark.createDataFrame([(5, "007", "e", 1)], SCHEMA), path)
    assert rows_of(read_target(spark, path).select(*old.columns)) == [(5, "007", "e", 1)]
    assert list(current_content(spark, path).loads) == ["store=007"]


def test_an_empty_partition_value_is_refused(spark, tmp_path):
    path = str(tmp_path / "db" / "s" / "codes")
    create_target(spark.createDataFrame([(1, "A", "a", 1)], SCHEMA), path, partition_by=["store"])
    batch = spark.createDataFrame([(1, "", "b", 1)], SCHEMA)
    for load in (lambda: append_load(batch, path), lambda: upsert_load(batch, path, "k"), lambda: truncate_load(batch, path)):
        with pytest.raises(Exception, match="empty text"):
            load()
    assert rows_of(read_target(spark, path)) == [(1, "A", "a", 1)]


@pytest.mark.parametrize("value, given, wanted", [
    ("1.7", "double", "int"), ("1.239", "decimal(10,3)", "decimal(10,2)"), ("2024-03-01 10:00:00", "timestamp_ntz", "date"), ("1.5", "decimal(4,1)", "bigint"),
])
def test_a_value_is_never_cut_to_fit(spark, value, given, wanted):
    batch = spark.createDataFrame([(value,)], "v string").select(F.col("v").cast(given))
    with pytest.raises(Exception, match="does not fit"):
        align_batch_schema(batch, spark.createDataFrame([], f"v {wanted}").schema).collect()


def test_values_that_fit_are_cast(spark):
    batch = spark.sql("SELECT 2.0D AS a, cast(1.20 AS decimal(10,2)) AS b, timestamp_ntz'2024-03-01 00:00:00' AS c, 0.1D AS d")
    aligned = align_batch_schema(batch, spark.createDataFrame([], "a int, b decimal(5,1), c date, d float").schema)
    assert [str(v) for v in aligned.first()][:3] == ["2", "1.2", "2024-03-01"]
