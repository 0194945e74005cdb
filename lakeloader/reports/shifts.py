"""Days on which a job's usual load volume changed for good.

A job's days are cut into periods so that the volumes lie close to their period's
median, at a price for each period. Distances are taken between logarithms and not squared,
so a single outlier is cheaper to bear than a period of its own.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.plans.watermarks import SUCCEEDED
from lakeloader.reports.runs import distinct_runs

PERIOD_PRICE = 3.0
LEAST_DAYS = 7
SHIFTS = "job_name string, changed_on date, rows_before double, rows_after double"


def distances(values: np.ndarray) -> np.ndarray:
    """The sum of distances to their median of the first 1, 2, 3, ... values."""
    low, high, below, above = [], [], 0.0, 0.0
    found = np.empty(len(values))
    for i, value in enumerate(values.tolist()):
        if len(low) == len(high):
            moved = heappushpop(high, value)
            above += value - moved
            heappush(low, -moved)
            below += moved
        else:
            moved = -heappushpop(low, -value)
            below += value - moved
            heappush(high, moved)
            above += moved
        found[i] = above - below + (-low[0] if len(low) > len(high) else 0)
    return found


def periods(values: np.ndarray, price: float = PERIOD_PRICE, least: int = LEAST_DAYS) -> list[int]:
    """Where the cheapest division into periods of at least ``least`` values begins each of them."""
    n = len(values)
    best, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for start in range(n - least + 1):
        if np.isfinite(best[start]):
            cost = best[start] + price + distances(values[start:])[least - 1 :]
            better = cost < best[start + least :]
            best[start + least :][better] = cost[better]
            begins[start + least :][better] = start
    found, end = [], n
    while end > 0 and np.isfinite(best[n]):
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def volume_shifts(runs: DataFrame) -> DataFrame:
    """``job_name, changed_on, rows_before, rows_after`` for each lasting change of a job's daily median row count.

    Only successful runs with a row count tell the volume, repeated ledger rows count
    once, and days without such runs don't count. A job needs twice ``LEAST_DAYS`` days. Tasks hold one number a job and day.
    """
    loaded = distinct_runs(runs).where((F.col("state") == SUCCEEDED) & (F.col("row_count") >= 0))
    daily = loaded.groupBy("job_name", F.to_date("started_on").alias("day")).agg(F.median("row_count").alias("volume"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        volume = days["volume"].to_numpy()
        starts = periods(np.log(volume + 1))
        medians = [np.median(volume[a:b]) for a, b in zip(starts, [*starts[1:], len(volume)])]
        changed = pd.Series([days["day"].iloc[start] for start in starts[1:]], dtype=object)
        return pd.DataFrame({"job_name": days["job_name"].iloc[0], "changed_on": changed, "rows_before": medians[:-1], "rows_after": medians[1:]})

    return daily.groupBy("job_name").applyInPandas(cut, SHIFTS)
