"""How far back a source's extracts must look to catch its late changes.

Rows created lately may still change, so counting past delays alone would make
lookbacks too short. The share of rows that change later than a number of days is
therefore estimated as a survival curve: each day counts the rows that were still observed then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDING = 1e-12


def smallest_lookback(rows: DataFrame, group: str, created: str, changed: str, last_day: str, missed: float = 0.001) -> DataFrame:
    """Per group ``lookback_days``: the fewest days after which at most a share of ``missed`` rows still changes; NULL if there are none.

    ``last_day`` is the last day on which changes could be seen. Rows without a
    change time are left out. Rows are counted per group and day first, so a hot group costs no more than others.
    """
    delay = F.greatest(F.datediff(changed, created), F.lit(0))
    seen = F.datediff(F.lit(last_day).cast("date"), created)
    days = (
        rows.where(F.col(changed).isNotNull() & (seen >= 0))
        .groupBy(group, F.least(delay, seen).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay <= seen).alias("changed"))
    )
    by_day = Window.partitionBy(group).orderBy("day")
    at_risk = F.sum("rows").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product("stays").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = days.withColumn("stays", 1 - F.col("changed") / at_risk).withColumn("open", left)
    return curve.groupBy(group).agg(F.min(F.when(F.col("open") <= missed + ROUNDING, F.col("day"))).alias("lookback_days"))
