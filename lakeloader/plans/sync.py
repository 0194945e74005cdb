"""Sync jobs: full loads, incremental loads and whole manifests.

A full load is one ``read -> stamp -> observed write`` plan with no shuffle. An
incremental load filters the source on its change column (the cutoff reaches
the scan as a pushed filter), stamps the batch, and appends it or upserts it by
key. A sync job validates its manifest, resolves its watermark from the run
ledger, loads its entries one at a time in position order, stops at the first
failed load (earlier targets stay loaded) and records the run in the ledger
with its start time and final state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeloader.functions.time import NO_OVERRIDE, to_datetime, wall_clock_now
from lakeloader.operators.extract import add_load_timestamp, filter_since
from lakeloader.plans.ledger import RunRecord, read_ledger, record_run
from lakeloader.plans.specs import (
    LoadPlan,
    TableSpec,
    check_runnable,
    plan_load,
)
from lakeloader.plans.watermarks import begin_time_for
from lakeloader.sinks.lake import Lake, new_run_id, target_exists
from lakeloader.sinks.writes import WriteResult, append_load, truncate_load, upsert_load

AUDIT_SCHEMA = (
    "job_name string, spec_id bigint, position int, source string, target string, "
    "mode string, row_count bigint, status string, error string"
)


def full_load(source: DataFrame, target_path: str, load_time: datetime | str, run_id: str | None = None) -> WriteResult:
    """Empty the target and write every source row stamped with the load time."""
    return truncate_load(add_load_timestamp(source, load_time), target_path, run_id)


def incremental_batch(source: DataFrame, change_column: str, cutoff: datetime, load_time: datetime | str) -> DataFrame:
    """Rows changed at or after ``cutoff``, stamped with the load time."""
    return add_load_timestamp(filter_since(source, change_column, cutoff), load_time)


def incremental_load(
    source: DataFrame,
    target_path: str,
    change_column: str,
    cutoff: datetime,
    load_time: datetime | str,
    primary_key: str | Sequence[str] | None = None,
    run_id: str | None = None,
) -> WriteResult:
    """Extract changed rows and append them (no key) or replace rows by key (a key)."""
    batch = incremental_batch(source, change_column, cutoff, load_time)
    if primary_key is None:
        return append_load(batch, target_path, run_id)
    return upsert_load(batch, target_path, primary_key, run_id)


def apply_plan(
    plan: LoadPlan, source: DataFrame, target_path: str, load_time: datetime | str, run_id: str
) -> WriteResult:
    """Run the load a plan describes; returns what the write stored."""
    if plan.write == "truncate":
        return full_load(source, target_path, load_time, run_id)
    keys = plan.spec.primary_key if plan.write == "upsert" else None
    return incremental_load(source, target_path, plan.spec.cdc_column, plan.cutoff, load_time, keys, run_id)


@dataclass(frozen=True)
class SyncRun:
    """Parameters of one run of a sync job."""

    job_name: str
    environment: str
    as_of: datetime | date | str
    load_time: datetime | str
    started_on: datetime | str
    run_id: int
    force_full: str = "N"
    override: str = NO_OVERRIDE
    completed_on: datetime | str | None = None


@dataclass
class LoadOutcome:
    job_name: str
    spec_id: int
    position: int
    source: str
    target: str
    mode: str
    row_count: int | None
    status: str
    error: str | None = None


@dataclass
class SyncResult:
    run: SyncRun
    begin_time: datetime
    outcomes: list[LoadOutcome] = field(default_factory=list)

    @property
    def state(self) -> str:
        return "FAILED" if any(o.status == "failed" for o in self.outcomes) else "SUCCEEDED"

    def audit(self, spark: SparkSession) -> DataFrame:
        return audit_frame(spark, self.outcomes)


def audit_frame(spark: SparkSession, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    """One audit row per attempted entry (a handful of rows built on the driver)."""
    rows = [
        (o.job_name, o.spec_id, o.position, o.source, o.target, o.mode, o.row_count, o.status, o.error)
        for o in outcomes
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def run_sync_job(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    read_source: Callable[[TableSpec], DataFrame],
    lake: Lake,
    run: SyncRun,
    ledger: DataFrame | None = None,
    ledger_path: str | None = None,
) -> SyncResult:
    """Load every entry of a job's manifest in order and record the run.

    ``read_source`` returns a spec's source frame and raises when the source does
    not exist; such a load fails and stops the job. The watermark comes from
    ``ledger`` (or the ledger table at ``ledger_path``) as it stands before the run.
    The recorded end is the time after the last load, unless the run names one.
    """
    ordered = sorted(specs, key=lambda s: (s.position, s.spec_id))
    check_runnable(ordered, run.force_full)
    if ledger is None and ledger_path is not None:
        if target_exists(spark, ledger_path):
            ledger = read_ledger(spark, ledger_path)
    begin_time, _ = begin_time_for(ledger, run.job_name, run.override)
    result = SyncResult(run, begin_time)
    for spec in ordered:
        plan = plan_load(spec, run.environment, run.force_full, run.as_of, begin_time)
        outcome = LoadOutcome(run.job_name, spec.spec_id, spec.position, spec.source, plan.target, plan.mode, None, "")
        if plan.write == "none":
            outcome.status = "skipped"
            result.outcomes.append(outcome)
            continue
        try:
            source = read_source(spec)
            written = apply_plan(plan, source, lake.path(plan.target), run.load_time, new_run_id())
            outcome.row_count = written.row_count
            outcome.status = "loaded"
        except Exception as error:
            outcome.status = "failed"
            outcome.error = f"{type(error).__name__}: {str(error).splitlines()[0] if str(error) else ''}"
        result.outcomes.append(outcome)
        if outcome.status == "failed":
            break
    if ledger_path is not None:
        record_run(
            spark,
            ledger_path,
            RunRecord(
                run_id=run.run_id,
                job_name=run.job_name,
                state=result.state,
                started_on=to_datetime(run.started_on),
                completed_on=to_datetime(run.completed_on) if run.completed_on else wall_clock_now(),
                full_load_flag=run.force_full,
                incremental_date=run.override,
                environment=run.environment,
                error_message=next((o.error for o in result.outcomes if o.error), None),
            ),
        )
    return result



DRY_RUN_SCHEMA = (
    "position int, source string, target string, extract string, write string, cutoff timestamp_ntz, "
    "row_count bigint, status string"
)


def dry_run(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    read_source: Callable[[TableSpec], DataFrame],
    run: SyncRun,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """What a run of a job would do per manifest entry, without writing anything.

    Per entry: its extract, write, cutoff and the rows the extract would carry,
    counted at the source (the cutoff is pushed into the scan). Status is
    'ready', 'skipped', 'missing_source' when there is no such source, or the
    error that a load would meet, such as an unknown change column. Every entry is reported, since nothing stops at a failure.
    """
    ordered = sorted(specs, key=lambda s: (s.position, s.spec_id))
    begin_time, _ = begin_time_for(ledger, run.job_name, run.override)
    rows = []
    for spec in ordered:
        plan = plan_load(spec, run.environment, run.force_full, run.as_of, begin_time)
        count, status = None, "skipped"
        if plan.write != "none":
            try:
                source = read_source(spec)
                if plan.extract != "everything":
                    source = filter_since(source, spec.cdc_column, plan.cutoff)
                count, status = source.count(), "ready"
            except KeyError:
                status = "missing_source"
            except Exception as error:
                status = f"{type(error).__name__}: {str(error).splitlines()[0] if str(error) else ''}"
        rows.append((spec.position, spec.source, plan.target, plan.extract, plan.write, plan.cutoff, count, status))
    return spark.createDataFrame(rows, DRY_RUN_SCHEMA)
