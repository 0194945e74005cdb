"""Estimates within their stated error, anomaly flags and failure prediction on held-out runs."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lakeloader.jobs import operations, quality
from lakeloader.reports.prediction import failure_risk, held_out_auc
from lakeloader.reports.runs import duration_profile, exact_quantiles, volume_anomalies
from lakeloader.sinks.writes import write_counted


def nearest_rank(values, q):
    ordered = sorted(values)
    rank = max(1, math.ceil(q * len(ordered)))
    return ordered[min(rank, len(ordered)) - 1]


def test_duration_quantiles_are_nearest_rank(spark):
    rnd = random.Random(3)
    rows, durations = [], {}
    for i in range(400):
        job = rnd.choice(["hot", "hot", "cold"])
        start = datetime(2024, 1, 1) + timedelta(hours=i)
        seconds = rnd.randrange(1, 5000) + rnd.random()
        durations.setdefault(job, []).append(round(seconds, 6))
        rows.append((i, job, "SUCCEEDED", start, start + timedelta(seconds=round(seconds, 6))))
    rows += rows[:10]
    ledger = spark.createDataFrame(rows, "run_id long, job_name string, state string, started_on timestamp_ntz, completed_on timestamp_ntz")
    got = {r["job_name"]: r for r in duration_profile(ledger).collect()}
    for job, values in durations.items():
        assert got[job]["n_runs"] == len(values)
        assert abs(got[job]["p50_s"] - nearest_rank(values, 0.5)) < 1e-6
        assert abs(got[job]["p95_s"] - nearest_rank(values, 0.95)) < 1e-6


def _rank_bounds(values, q):
    lo, hi = max(0.0, q - 0.01), min(1.0, q + 0.01)
    return nearest_rank(values, lo if lo > 0 else 1e-9), nearest_rank(values, hi)


def test_sketch_quantiles_stay_within_rank_error(spark, sf_dir):
    ledger = spark.read.parquet(f"{sf_dir}/job_runs.parquet").dropDuplicates(["run_id"])
    exact = {}
    for r in ledger.where("state = 'SUCCEEDED' AND completed_on IS NOT NULL").collect():
        exact.setdefault(r["job_name"], []).append((r["completed_on"] - r["started_on"]).total_seconds())
    for r in operations.job_duration_estimates(spark, sf_dir).collect():
        for q, value in ((0.5, r["p50_s"]), (0.95, r["p95_s"])):
            lo, hi = _rank_bounds(exact[r["job_name"]], q)
            assert lo - 1e-6 <= value <= hi + 1e-6


def test_change_lag_quantiles_stay_within_rank_error(spark, sf_dir):
    stage = spark.read.parquet(f"{sf_dir}/pos_lines_stage.parquet")
    lags = {}
    for r in stage.where("updated_at IS NOT NULL AND _LOAD_TIMESTAMP >= updated_at").collect():
        lags.setdefault(r["store_code"], []).append((r["_LOAD_TIMESTAMP"] - r["updated_at"]).total_seconds() / 3600)
    for r in quality.change_lag_per_store(spark, sf_dir).collect():
        for q, col in ((0.5, "p50_h"), (0.9, "p90_h"), (0.99, "p99_h")):
            lo, hi = _rank_bounds(lags[r["store_code"]], q)
            assert lo - 1e-6 <= r[col] <= hi + 1e-6


def test_distinct_key_estimates_within_bounds(spark, sf_dir):
    pos = spark.read.parquet(f"{sf_dir}/pos_lines.parquet")
    exact = {
        r["store_code"]: r["n"]
        for r in pos.groupBy("store_code")
        .agg(F.count_distinct(F.when(F.col("txn_id").isNotNull() & F.col("line_no").isNotNull(), F.struct("txn_id", "line_no"))).alias("n"))
        .collect()
    }
    got = {r["store_code"]: r["approx_keys"] for r in quality.distinct_keys_per_store(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for store, n in exact.items():
        if n >= 1000:
            assert abs(got[store] - n) <= 0.05 * n
        else:
            assert abs(got[store] - n) <= 50


def test_top_skus_within_bounds(spark, sf_dir):
    pos = spark.read.parquet(f"{sf_dir}/pos_lines.parquet")
    total = pos.count()
    counts = {r["sku"]: r["count"] for r in pos.groupBy("sku").count().collect()}
    twentieth = sorted(counts.values(), reverse=True)[19]
    top = quality.frequent_skus(spark, sf_dir).collect()
    assert len(top) == 20 and len({r["sku"] for r in top}) == 20
    for r in top:
        assert abs(r["approx_rows"] - counts[r["sku"]]) <= 0.001 * total
        assert counts[r["sku"]] >= twentieth - 0.002 * total


def test_volume_anomalies_flag_planted_outliers(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        count = int(rnd.gauss(1000, 30))
        if i in (50, 150):
            count = 40_000
        if i == 250:
            count = 0
        rows.append((i, 1, 1, "lake.s.t", "upsert", count, "ok", datetime(2024, 1, 1) + timedelta(hours=i)))
    rows.append((999, 1, 1, "lake.s.t", "upsert", None, "failed", datetime(2024, 2, 1)))
    loads = spark.createDataFrame(
        rows, "load_id long, run_id long, spec_id long, target string, mode string, row_count long, status string, started_at timestamp_ntz"
    )
    flagged = {r["load_id"] for r in volume_anomalies(loads).where("is_anomaly").collect()}
    assert flagged == {50, 150, 250}


def test_upcoming_runs_are_scored_from_past_runs_and_loads(spark, tmp_path):
    write_counted(spark.range(3), str(tmp_path / "load"))  # a session that scores runs has often observed loads before
    rnd = random.Random(11)
    runs, loads, bad_days = [], [], set()
    for i in range(1500):
        job = rnd.choice(["flaky-prod", "steady-prod", "steady-dev"])
        start = datetime(2024, 1, 1) + timedelta(minutes=37 * i)
        fail_rate = 0.6 if job == "flaky-prod" else 0.03
        if start.hour in (1, 2):
            fail_rate += 0.3
        state = "FAILED" if rnd.random() < fail_rate else "SUCCEEDED"
        runs.append((i, job, state, start, "N"))
        loads.append((i, "failed" if state == "FAILED" else "ok", start))
    upcoming = [(9001, "flaky-prod", "WAITING"), (9002, "steady-prod", "STARTING"), (9003, "new-job", "WAITING"), (9004, "steady-prod", "RUNNING")]
    runs += [(i, job, state, start + timedelta(hours=1), "N") for i, job, state in upcoming]
    ledger = spark.createDataFrame(runs, "run_id long, job_name string, state string, started_on timestamp_ntz, full_load_flag string")
    history = spark.createDataFrame(loads, "run_id long, status string, started_at timestamp_ntz")
    scored = {r["run_id"]: r["p_fail"] for r in failure_risk(ledger, history).collect()}
    assert set(scored) == {9001, 9002, 9003}
    assert scored[9001] > 0.4 > 0.2 > scored[9002]
    assert held_out_auc(ledger, history) > 0.8


def test_exact_quantiles_with_a_hot_group_and_ties(spark):
    rnd = random.Random(9)
    rows = [("hot", float(rnd.randrange(0, 300))) for _ in range(20000)]
    rows += [("hot", 7.0)] * 5000 + [("small", 3.0), ("small", 1.0), ("one", 5.0)]
    frame = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(frame, "g", "v", {"p50": 0.5, "p95": 0.95, "p1": 0.01}).collect()}
    for group in ("hot", "small", "one"):
        values = [v for g, v in rows if g == group]
        assert got[group]["p50"] == nearest_rank(values, 0.5)
        assert got[group]["p95"] == nearest_rank(values, 0.95)
        assert got[group]["p1"] == nearest_rank(values, 0.01)
