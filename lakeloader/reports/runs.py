"""Reports over the run ledger and the table-load history.

Ledger rows repeated with the same run_id are copies and count once. Per-job
figures are aggregates with map-side partial aggregation, so a job holding a
large share of all runs does not gather its runs into one task.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloader.functions.time import micros_since_epoch, seconds_between, to_datetime, ts_literal
from lakeloader.plans.watermarks import SUCCEEDED

FAILED_STATES = ["FAILED", "ERROR", "TIMEOUT"]
STOPPED = "STOPPED"


def distinct_runs(ledger: DataFrame) -> DataFrame:
    return ledger.dropDuplicates(["run_id"])


def run_summary(ledger: DataFrame) -> DataFrame:
    """Per job: n_runs, n_succeeded, n_failed, n_stopped, last_success and last_failure."""
    runs = distinct_runs(ledger)
    state = F.col("state")
    failed = state.isin(FAILED_STATES)
    return runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(state == SUCCEEDED, True)).alias("n_succeeded"),
        F.count(F.when(failed, True)).alias("n_failed"),
        F.count(F.when(state == STOPPED, True)).alias("n_stopped"),
        F.max(F.when(state == SUCCEEDED, F.col("started_on"))).alias("last_success"),
        F.max(F.when(failed, F.col("started_on"))).alias("last_failure"),
    )


def succeeded_durations(ledger: DataFrame) -> DataFrame:
    """(job_name, duration_s) of each distinct succeeded run with an end time."""
    runs = distinct_runs(ledger).where((F.col("state") == SUCCEEDED) & F.col("completed_on").isNotNull())
    return runs.select("job_name", seconds_between("started_on", "completed_on").alias("duration_s"))


def exact_quantiles(frame: DataFrame, group: str, value: str, quantiles: dict[str, float], width: float = 1.0) -> DataFrame:
    """Exact nearest-rank quantiles per group: the smallest v with at least a fraction p of values <= v.

    Values are counted per bucket of ``width``, which shows the bucket of each
    quantile and its rank inside it; only that bucket's values are ranked. So no
    group's values are gathered in one place, however many it has.
    """
    bucketed = frame.where(F.col(value).isNotNull()).select(group, value, F.floor(F.col(value) / width).alias("_bucket"))
    up_to_here = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_upto", F.sum("_n").over(up_to_here))
        .withColumn("_all", F.sum("_n").over(Window.partitionBy(group)))
    )
    ranks = F.array(*[
        F.struct(F.lit(name).alias("name"), F.greatest(F.ceil(F.col("_all") * F.lit(p)), F.lit(1)).alias("rank")) for name, p in quantiles.items()
    ])
    below = F.col("_upto") - F.col("_n")
    sought = (
        buckets.withColumn("_q", F.explode(ranks))
        .where((F.col("_q.rank") > below) & (F.col("_q.rank") <= F.col("_upto")))
        .select(group, "_bucket", F.col("_q.name").alias("_name"), (F.col("_q.rank") - below).alias("_rank"))
    )
    inside = bucketed.join(sought, [group, "_bucket"]).groupBy(group, "_name", "_rank", value).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(group, "_name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    found = inside.withColumn("_upto", F.sum("_n").over(order)).where(F.col("_upto") >= F.col("_rank"))
    return found.groupBy(group).agg(*[F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in quantiles])


def duration_profile(ledger: DataFrame) -> DataFrame:
    """Per job with succeeded runs: n_runs, mean_s and nearest-rank p50_s and p95_s."""
    durations = succeeded_durations(ledger)
    counts = durations.groupBy("job_name").agg(F.count(F.lit(1)).alias("n_runs"), F.avg("duration_s").alias("mean_s"))
    quantiles = exact_quantiles(durations, "job_name", "duration_s", {"p50_s": 0.5, "p95_s": 0.95})
    return counts.join(quantiles, "job_name").select("job_name", "n_runs", "mean_s", "p50_s", "p95_s")


def approx_duration_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job: p50_s and p95_s with rank error about 1/accuracy, from mergeable sketches."""
    durations = succeeded_durations(ledger)
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return durations.groupBy("job_name").agg(q.alias("_q")).select(
        "job_name", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s")
    )


def stale_target_report(
    loads: DataFrame, as_of: datetime | date | str, allowed_age: timedelta = timedelta(days=2)
) -> DataFrame:
    """Per target: last_ok (latest finish of an ok load) and stale (no ok load, or one older than allowed)."""
    limit = to_datetime(as_of) - allowed_age
    last = loads.groupBy("target").agg(F.max(F.when(F.col("status") == "ok", F.col("finished_at"))).alias("last_ok"))
    stale = F.col("last_ok").isNull() | (F.col("last_ok") < ts_literal(limit))
    return last.select("target", "last_ok", stale.alias("stale"))


def daily_volume(loads: DataFrame) -> DataFrame:
    """Per target and day of non-skipped loads: n_loads, n_failed and rows_loaded by ok loads."""
    counted = loads.where(F.col("mode") != "skipped")
    return counted.groupBy("target", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count(F.when(F.col("status") == "failed", True)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("row_count"))), F.lit(0)).cast("bigint").alias(
            "rows_loaded"
        ),
    )


def failed_loads(loads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each failed load with its job and the ok loads of the same run that started earlier.

    A run holds one load per manifest entry, so the window per run is small.
    """
    ok_flag = F.when(F.col("status") == "ok", 1).otherwise(0)
    earlier = (
        Window.partitionBy("run_id").orderBy(micros_since_epoch("started_at")).rangeBetween(Window.unboundedPreceding, -1)
    )
    with_prior = loads.withColumn("n_ok_before", F.coalesce(F.sum(ok_flag).over(earlier), F.lit(0)).cast("bigint"))
    jobs = distinct_runs(ledger).select("run_id", "job_name")
    return (
        with_prior.where(F.col("status") == "failed")
        .join(jobs, "run_id", "left")
        .select("load_id", "run_id", "job_name", "spec_id", "target", "n_ok_before")
    )


def volume_anomalies(loads: DataFrame, threshold: float = 5.0, accuracy: int = 10_000) -> DataFrame:
    """Score each ok load's row count against its target's and mode's usual volume.

    The usual volume is the median of that target's ok loads and the spread is
    the median absolute deviation (both from mergeable quantile sketches). A
    load is an anomaly when it lies more than ``threshold`` scaled deviations
    from the median, or writes zero rows where the median is not zero. Returns
    every ok load with its baseline, score and flag.
    """
    ok = loads.where((F.col("status") == "ok") & F.col("row_count").isNotNull())
    group = ["target", "mode"]
    medians = ok.groupBy(*group).agg(
        F.percentile_approx("row_count", 0.5, accuracy).cast("double").alias("median_rows"),
        F.count(F.lit(1)).alias("n_history"),
    )
    with_median = ok.join(medians, group)
    deviation = F.abs(F.col("row_count") - F.col("median_rows"))
    spread = with_median.groupBy(*group).agg(
        F.percentile_approx(deviation, 0.5, accuracy).cast("double").alias("mad_rows")
    )
    scored = with_median.join(spread, group)
    scale = F.greatest(F.col("mad_rows") * F.lit(1.4826), F.lit(1.0))
    score = (F.col("row_count") - F.col("median_rows")) / scale
    zero_drop = (F.col("row_count") == 0) & (F.col("median_rows") > 0)
    return scored.select(
        "load_id",
        "run_id",
        "spec_id",
        "target",
        "mode",
        "started_at",
        "row_count",
        "median_rows",
        "mad_rows",
        "n_history",
        score.alias("score"),
        ((F.abs(score) > threshold) | zero_drop).alias("is_anomaly"),
    )


def load_gaps(loads: DataFrame, period_end: datetime | date | str) -> DataFrame:
    """Per target: days from its first ok load's day to ``period_end``'s day with no ok load.

    One row per (target, day) is generated, so the work grows with targets times
    days, not with loads.
    """
    ok_days = loads.where(F.col("status") == "ok").select("target", F.to_date("finished_at").alias("day")).distinct()
    first = ok_days.groupBy("target").agg(F.min("day").alias("first_day"))
    end = F.lit(to_datetime(period_end).date())
    calendar = first.select("target", "first_day", F.explode(F.sequence("first_day", end)).alias("day"))
    missing = calendar.join(ok_days, ["target", "day"], "left_anti")
    gaps = missing.groupBy("target").agg(F.count(F.lit(1)).alias("gap_days"), F.max("day").alias("last_gap_day"))
    return first.join(gaps, "target", "left").select(
        "target",
        "first_day",
        F.coalesce(F.col("gap_days"), F.lit(0)).cast("bigint").alias("gap_days"),
        "last_gap_day",
    )
