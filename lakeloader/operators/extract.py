"""Selecting changed rows and stamping a batch.

An incremental load keeps the rows whose change value is at or after a cutoff,
with no upper bound: future-dated rows qualify on every run and a NULL change
value never does. The cutoff is either midnight a number of days before the
as-of date (a lookback) or the job's watermark. A lookback of 0 or None is not a
lookback, and a lookback wins over any watermark.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.time import lookback_cutoff, to_datetime, ts_literal

LOAD_TIMESTAMP = "_LOAD_TIMESTAMP"


def change_value(frame: DataFrame, change_column: str | Column) -> tuple[Column, T.DataType]:
    """The change column as a Column and its type.

    ``change_column`` may be a column name, a SQL expression over the frame, or a Column.
    """
    if isinstance(change_column, Column):
        col = change_column
    else:
        names = {f.name.lower(): f.name for f in frame.schema.fields}
        text = change_column.strip()
        col = F.col(names[text.lower()]) if text.lower() in names else F.expr(text)
    dtype = frame.select(col.alias("_change")).schema["_change"].dataType
    return col, dtype


def at_or_after(frame: DataFrame, change_column: str | Column, cutoff: datetime | date | str) -> Column:
    """Predicate 'change value >= cutoff' typed to the column, so it can be pushed down.

    A DATE column compares with the first whole day at or after the cutoff; time
    columns compare with the cutoff itself.
    """
    col, dtype = change_value(frame, change_column)
    when = to_datetime(cutoff)
    if isinstance(dtype, T.DateType):
        day = when.date() if when.time() == time() else when.date() + timedelta(days=1)
        return col >= F.lit(day)
    if isinstance(dtype, T.TimestampNTZType):
        return col >= ts_literal(when)
    if isinstance(dtype, T.TimestampType):
        return col >= F.lit(when.isoformat(sep=" ")).cast("timestamp")
    raise TypeError(f"change column must be a date or timestamp, not {dtype.simpleString()}")


def filter_since(frame: DataFrame, change_column: str | Column, begin_time: datetime | str) -> DataFrame:
    """Rows changed at or after the job's watermark."""
    return frame.where(at_or_after(frame, change_column, begin_time))


def filter_lookback(
    frame: DataFrame,
    change_column: str | Column,
    lookback_days: int,
    as_of: datetime | date | str,
) -> DataFrame:
    """Rows changed on or after midnight ``lookback_days`` calendar days before ``as_of``."""
    if not lookback_days:
        raise ValueError("a lookback needs a nonzero number of days; use filter_since")
    return frame.where(at_or_after(frame, change_column, lookback_cutoff(as_of, lookback_days)))


def extract_cutoff(
    lookback_days: int | None,
    begin_time: datetime | str,
    as_of: datetime | date | str,
) -> tuple[str, datetime]:
    """Which filter an incremental load uses and its cutoff: ('lookback' | 'since', cutoff)."""
    if lookback_days:
        return "lookback", lookback_cutoff(as_of, lookback_days)
    return "since", to_datetime(begin_time)


def filter_changed(
    frame: DataFrame,
    change_column: str | Column,
    lookback_days: int | None,
    begin_time: datetime | str,
    as_of: datetime | date | str,
) -> DataFrame:
    """The extract of an incremental load: a lookback when one is set, else the watermark."""
    _, cutoff = extract_cutoff(lookback_days, begin_time, as_of)
    return frame.where(at_or_after(frame, change_column, cutoff))


def add_load_timestamp(frame: DataFrame, load_time: datetime | str, column: str = LOAD_TIMESTAMP) -> DataFrame:
    """Keep every column and add one load time, the same literal in every row and task."""
    return frame.withColumn(column, ts_literal(load_time))
