"""Runnable operational reports over the ledger and the load history (``<name>.parquet`` tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloader.reports.prediction import failure_risk
from lakeloader.reports.runs import (
    approx_duration_quantiles,
    load_gaps,
    daily_volume,
    duration_profile,
    failed_loads,
    run_summary,
    stale_target_report,
    volume_anomalies,
)
from lakeloader.reports.shifts import volume_shifts
from lakeloader.sources.tables import given_table

# When staleness is judged; targets older than the allowed age (2 days) are stale.
STALENESS_AS_OF = "2024-04-01 00:00:00"

# Last day counted when looking for days without a successful load.
GAPS_UNTIL = "2024-03-31"


def job_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: run counts by outcome and the latest success and failure."""
    return run_summary(given_table(spark, tables_dir, "job_runs"))


def job_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: succeeded run count, mean and nearest-rank median and 95th percentile duration."""
    return duration_profile(given_table(spark, tables_dir, "job_runs"))


def job_duration_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: sketch-based median and 95th percentile duration."""
    return approx_duration_quantiles(given_table(spark, tables_dir, "job_runs"))


def stale_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets whose last successful load is more than two days old, or that never loaded."""
    return stale_target_report(given_table(spark, tables_dir, "load_history"), STALENESS_AS_OF)


def load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target and day: loads, failed loads and rows written."""
    return daily_volume(given_table(spark, tables_dir, "load_history"))


def failed_load_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed table load with its job and the earlier ok loads of its run."""
    return failed_loads(given_table(spark, tables_dir, "load_history"), given_table(spark, tables_dir, "job_runs"))


def load_volume_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ok load scored against its target's usual row count, with an anomaly flag."""
    return volume_anomalies(given_table(spark, tables_dir, "load_history"))


def regional_volume_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the usual row count of a country's load changed for good, and the volumes before and after."""
    return volume_shifts(given_table(spark, tables_dir, "regional_runs"))


def run_failure_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probability of every run that waits or is starting, learned from the runs that have ended."""
    return failure_risk(given_table(spark, tables_dir, "job_runs"), given_table(spark, tables_dir, "load_history"))


def target_load_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: days since its first ok load, up to the end of March, on which no load succeeded."""
    return load_gaps(given_table(spark, tables_dir, "load_history"), GAPS_UNTIL)


# Reference SQL (DuckDB, tables as views under their names) stating what each exact job above returns.

JOB_SUMMARY_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs ORDER BY run_id)
SELECT job_name,
  count(*) AS n_runs,
  count(*) FILTER (WHERE state = 'SUCCEEDED') AS n_succeeded,
  count(*) FILTER (WHERE state IN ('FAILED', 'ERROR', 'TIMEOUT')) AS n_failed,
  count(*) FILTER (WHERE state = 'STOPPED') AS n_stopped,
  max(started_on) FILTER (WHERE state = 'SUCCEEDED') AS last_success,
  max(started_on) FILTER (WHERE state IN ('FAILED', 'ERROR', 'TIMEOUT')) AS last_failure
FROM runs GROUP BY job_name
"""

JOB_DURATIONS_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs ORDER BY run_id),
d AS (
  SELECT job_name, epoch_us(completed_on - started_on) / 1e6 AS s
  FROM runs WHERE state = 'SUCCEEDED' AND completed_on IS NOT NULL
),
ranked AS (
  SELECT job_name, s, row_number() OVER (PARTITION BY job_name ORDER BY s) AS rn,
    count(*) OVER (PARTITION BY job_name) AS n
  FROM d
)
SELECT job_name, max(n) AS n_runs, avg(s) AS mean_s,
  min(s) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_s,
  min(s) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_s
FROM ranked GROUP BY job_name
"""

STALE_TARGETS_SQL = """
SELECT target, max(finished_at) FILTER (WHERE status = 'ok') AS last_ok,
  coalesce(max(finished_at) FILTER (WHERE status = 'ok') < TIMESTAMP '2024-03-30 00:00:00', true) AS stale
FROM load_history GROUP BY target
"""

LOAD_VOLUME_SQL = """
SELECT target, CAST(started_at AS DATE) AS day, count(*) AS n_loads,
  count(*) FILTER (WHERE status = 'failed') AS n_failed,
  coalesce(sum(row_count) FILTER (WHERE status = 'ok'), 0) AS rows_loaded
FROM load_history WHERE mode <> 'skipped' GROUP BY 1, 2
"""

FAILED_LOAD_LIST_SQL = """
WITH runs AS (SELECT DISTINCT run_id, job_name FROM job_runs)
SELECT f.load_id, f.run_id, r.job_name, f.spec_id, f.target,
  (SELECT count(*) FROM load_history o
   WHERE o.run_id = f.run_id AND o.status = 'ok' AND o.started_at < f.started_at) AS n_ok_before
FROM load_history f LEFT JOIN runs r USING (run_id)
WHERE f.status = 'failed'
"""

TARGET_LOAD_GAPS_SQL = """
WITH ok AS (SELECT DISTINCT target, CAST(finished_at AS DATE) AS day FROM load_history WHERE status = 'ok'),
first AS (SELECT target, min(day) AS first_day FROM ok GROUP BY target),
cal AS (
  SELECT target, first_day, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM first
),
missing AS (SELECT c.* FROM cal c WHERE NOT EXISTS (SELECT 1 FROM ok o WHERE o.target = c.target AND o.day = c.day))
SELECT f.target, f.first_day, coalesce(count(m.day), 0) AS gap_days, max(m.day) AS last_gap_day
FROM first f LEFT JOIN missing m USING (target) GROUP BY f.target, f.first_day
"""
