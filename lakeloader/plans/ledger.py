"""The run ledger: one row per run of a sync job.

A run is recorded with the time it *started*, so the next run resumes from that
start. Failed runs are recorded too; only 'SUCCEEDED' runs move the watermark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.functions.names import manifest_of_job_col
from lakeloader.functions.time import to_datetime
from lakeloader.sinks.lake import read_target
from lakeloader.sinks.writes import append_load

LEDGER_SCHEMA = (
    "run_id bigint, job_name string, state string, started_on timestamp_ntz, completed_on timestamp_ntz, "
    "full_load_flag string, incremental_date string, environment string, error_message string"
)


@dataclass(frozen=True)
class RunRecord:
    run_id: int
    job_name: str
    state: str
    started_on: datetime
    completed_on: datetime | None
    full_load_flag: str
    incremental_date: str
    environment: str
    error_message: str | None = None


def run_frame(spark: SparkSession, run: RunRecord) -> DataFrame:
    """One ledger row for a run."""
    row = (
        int(run.run_id),
        run.job_name,
        run.state,
        to_datetime(run.started_on),
        None if run.completed_on is None else to_datetime(run.completed_on),
        run.full_load_flag,
        run.incremental_date,
        run.environment,
        run.error_message,
    )
    return spark.createDataFrame([row], LEDGER_SCHEMA)


def record_run(spark: SparkSession, ledger_path: str, run: RunRecord) -> None:
    """Append one run to the ledger table at ``ledger_path``, creating the table if absent."""
    append_load(run_frame(spark, run), ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return read_target(spark, ledger_path)


def manifests_of_jobs(ledger: DataFrame, specs: DataFrame) -> DataFrame:
    """Per distinct job in the ledger: its manifest and how many manifest entries that holds."""
    jobs = ledger.select("job_name").distinct().withColumn("manifest", manifest_of_job_col("job_name"))
    sizes = specs.groupBy("manifest").agg(F.count(F.lit(1)).alias("n_entries"))
    return jobs.join(sizes, "manifest", "left").select(
        "job_name", "manifest", F.coalesce(F.col("n_entries"), F.lit(0)).cast("bigint").alias("n_entries")
    )
