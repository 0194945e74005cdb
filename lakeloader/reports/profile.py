"""Cheap profiles of a source, run alongside loads to size and partition them.

All three are single aggregations whose per-task partial states are small
sketches or counts, so a hot store or SKU is reduced inside each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.functions.keys import all_present
from lakeloader.functions.time import seconds_between
from lakeloader.operators.extract import LOAD_TIMESTAMP


def approx_distinct_keys(frame: DataFrame, group: str, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per group: an estimate (HyperLogLog++) of the distinct keys with no NULL part.

    A group whose keys all have a NULL part gives 0.
    """
    keys = list(keys)
    key = F.when(all_present(keys), F.struct(*[F.col(k) for k in keys]))
    return frame.groupBy(group).agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys"))


def top_values(frame: DataFrame, column: str, k: int = 20, count_name: str = "approx_rows") -> DataFrame:
    """The ``k`` most frequent values of a column with their row counts.

    Counts are exact (a partial aggregate per task); the top-k is taken per
    partition and merged, so only ``k`` rows per task reach the final step.
    Ties at the boundary are broken by value.
    """
    counts = frame.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last()).limit(k)


def change_lag_quantiles(
    frame: DataFrame,
    group: str,
    change_column: str = "updated_at",
    load_column: str = LOAD_TIMESTAMP,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: quantiles of the hours from a row's change to the load that wrote it.

    Rows with no change value or written before their change time are left out.
    Columns are named p50_h, p90_h, p99_h for the default quantiles.
    """
    lag_h = seconds_between(change_column, load_column) / F.lit(3600.0)
    rows = frame.where(F.col(change_column).isNotNull() & (F.col(load_column) >= F.col(change_column)))
    q = F.percentile_approx(lag_h, list(quantiles), accuracy)
    names = [f"p{round(p * 100):d}_h" for p in quantiles]
    return rows.groupBy(group).agg(q.alias("_q")).select(
        group, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def late_changes(
    frame: DataFrame, group: str, created: str = "created_at", changed: str = "updated_at", late_after_days: int = 1
) -> DataFrame:
    """Per group: rows, rows changed more than ``late_after_days`` after creation, and the longest delay in days.

    Late rows are the ones a lookback window has to reach back for; a NULL change
    value is never late.
    """
    delay_days = seconds_between(created, changed) / F.lit(86_400.0)
    late = F.col(changed).isNotNull() & (delay_days > F.lit(float(late_after_days)))
    return frame.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, True)).alias("n_late"),
        F.max(F.when(late, delay_days)).alias("max_delay_days"),
    )
