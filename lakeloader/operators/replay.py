"""The end state of a series of incremental upsert runs, computed in one plan.

Replaying K runs one after another rewrites the target K times. When the runs'
cutoffs never decrease and the source stays as it is, the batches are nested:
a row with change value u is in the batches of runs 1..k(u), where k(u) is the
number of cutoffs at or before u. The series then reduces to one pass:

* a key with no NULL part keeps, from its last batch M = max k(u) over its
  rows, the rows with k(u) = M, stamped with run M's load time; its original
  target rows are gone;
* a row with a NULL key part never matches, so it appears once per batch that
  holds it, with that run's stamp, and original target copies stay;
* target rows whose key is in no batch stay unchanged.

This is a backfill that costs one shuffle instead of K rewrites.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.keys import all_present, any_missing
from lakeloader.functions.time import lookback_cutoff, to_date, to_datetime, ts_literal
from lakeloader.operators.extract import LOAD_TIMESTAMP, change_value
from lakeloader.operators.merge import normalise_keys


def daily_runs(
    first_day: date | str, last_day: date | str, lookback_days: int, time_of_day: str = "02:15:00"
) -> list[tuple[datetime, datetime]]:
    """(cutoff, load time) of one lookback run per day from ``first_day`` to ``last_day``."""
    start, end = to_date(first_day), to_date(last_day)
    runs = []
    day = start
    while day <= end:
        runs.append((lookback_cutoff(day, lookback_days), to_datetime(f"{day.isoformat()} {time_of_day}")))
        day += timedelta(days=1)
    return runs


def replay_upserts(
    source: DataFrame,
    change_column: str,
    primary_key: str | Sequence[str],
    runs: Sequence[tuple[datetime | str, datetime | str]],
    target: DataFrame | None = None,
    load_column: str = LOAD_TIMESTAMP,
) -> DataFrame:
    """The target after applying, in order, one upsert run per (cutoff, load time).

    ``target`` is the content before the first run (None: empty). Cutoffs must
    not decrease.
    """
    keys = normalise_keys(primary_key)
    cutoffs = [to_datetime(c) for c, _ in runs]
    stamps = [to_datetime(s) for _, s in runs]
    if any(b < a for a, b in zip(cutoffs, cutoffs[1:])):
        raise ValueError("run cutoffs must not decrease")
    col, dtype = change_value(source, change_column)
    when = col.cast("timestamp_ntz") if isinstance(dtype, T.DateType) else col
    cutoff_array = F.array(*[ts_literal(c) for c in cutoffs])
    stamp_array = F.array(*[ts_literal(s) for s in stamps])
    runs_holding = F.size(F.filter(cutoff_array, lambda c: c <= when))
    tagged = source.withColumn("_k", F.when(col.isNotNull(), runs_holding).otherwise(F.lit(0))).where(
        F.col("_k") > 0
    )

    keyed = tagged.where(all_present(keys))
    last = keyed.groupBy(*keys).agg(F.max("_k").alias("_last"))
    latest = (
        keyed.join(last, keys)
        .where(F.col("_k") == F.col("_last"))
        .withColumn(load_column, F.element_at(stamp_array, F.col("_k")))
        .select(*source.columns, load_column)
    )
    unkeyed = (
        tagged.where(any_missing(keys))
        .withColumn(load_column, F.explode(F.slice(stamp_array, F.lit(1), F.col("_k"))))
        .select(*source.columns, load_column)
    )
    result = latest.unionByName(unkeyed)
    if target is not None:
        kept = target.join(last.select(*keys), keys, "left_anti").select(*target.columns)
        result = kept.unionByName(result.select(*target.columns))
    return result
