"""Physical plans: cutoffs reach the scan, full loads do not shuffle, upserts shuffle distinct keys only."""

from __future__ import annotations

from datetime import date, datetime

from lakeloader.operators.extract import add_load_timestamp, filter_lookback
from lakeloader.operators.merge import delete_by_key, upsert_frames
from lakeloader.operators.versions import duplicate_keys
from lakeloader.reports.runs import duration_profile


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_full_load_plan_has_no_exchange(spark, tmp_path):
    path = str(tmp_path / "src")
    spark.createDataFrame([(i, f"v{i}") for i in range(100)], "id int, v string").write.parquet(path)
    plan = plan_text(add_load_timestamp(spark.read.parquet(path), "2024-03-20 02:15:00"))
    assert "Exchange" not in plan
    assert "FileScan parquet" in plan


def test_date_cutoff_is_pushed_down(spark, tmp_path):
    path = str(tmp_path / "dates")
    spark.createDataFrame([(1, date(2024, 3, 13)), (2, None)], "id int, d date").write.parquet(path)
    plan = plan_text(filter_lookback(spark.read.parquet(path), "d", 7, "2024-03-20"))
    assert "PushedFilters: [IsNotNull(d), GreaterThanOrEqual(d,2024-03-13)]" in plan


def test_upsert_reduces_batch_keys_before_the_join(spark, tmp_path):
    target_path, batch_path = str(tmp_path / "t"), str(tmp_path / "b")
    rows = [(i % 50, i, "x", datetime(2024, 3, 1)) for i in range(500)]
    spark.createDataFrame(rows, "k int, n int, v string, changed timestamp_ntz").write.parquet(target_path)
    spark.createDataFrame(rows[:100], "k int, n int, v string, changed timestamp_ntz").write.parquet(batch_path)
    plan = plan_text(upsert_frames(spark.read.parquet(target_path), spark.read.parquet(batch_path), "k"))
    assert "LeftAnti" in plan
    assert "HashAggregate(keys=[k" in plan
    assert "ReadSchema: struct<k:int>" in plan


def test_small_batch_keys_are_broadcast_and_the_target_is_not_shuffled(spark, tmp_path):
    target_path, batch_path = str(tmp_path / "t"), str(tmp_path / "b")
    spark.range(0, 5000).selectExpr("id AS k", "id % 7 AS v").write.parquet(target_path)
    spark.range(0, 50).selectExpr("id * 3 AS k", "0 AS v").write.parquet(batch_path)
    target, batch = spark.read.parquet(target_path), spark.read.parquet(batch_path)
    with_broadcast = delete_by_key(target, batch, "k", broadcast_keys=True)
    plan = plan_text(with_broadcast)
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert with_broadcast.count() == 5000 - 50


def test_counting_duplicate_keys_does_not_shuffle_whole_rows(spark, tmp_path):
    path = str(tmp_path / "wide")
    spark.range(0, 100).selectExpr("id % 40 AS k", "repeat('x', 500) AS note").write.parquet(path)
    plan = plan_text(duplicate_keys(spark.read.parquet(path), ["k"]))
    assert plan.count("Exchange hashpartitioning") <= 2
    assert not any("note" in line for line in plan.splitlines() if "HashAggregate(" in line or "Exchange" in line)


def test_run_durations_scan_the_ledger_a_few_times_only(spark, tmp_path):
    path = str(tmp_path / "ledger")
    start = datetime(2024, 3, 1)
    spark.createDataFrame([(1, "j", "SUCCEEDED", start, start)], "run_id int, job_name string, state string, started_on timestamp_ntz, completed_on timestamp_ntz").write.parquet(path)
    plan = plan_text(duration_profile(spark.read.parquet(path)))
    assert plan.count("FileScan parquet") <= 3
    assert plan.count("Exchange hashpartitioning") <= 9
