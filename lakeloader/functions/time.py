"""Cutoff and timestamp expressions used by every incremental load.

All load times, cutoffs and watermarks are wall-clock ``timestamp_ntz`` values, so
none of these helpers depends on the session time zone. Cutoffs are built on the
driver as literals: Catalyst folds them and the comparison reaches the Parquet or
JDBC scan as a pushed filter.
"""

from __future__ import annotations

import re
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Begin time of a job that has no successful run and no override.
DEFAULT_BEGIN_TIME = datetime(2024, 1, 1, 0, 0, 0)

# Text form of a watermark: whole seconds, no zone.
WATERMARK_FORMAT = "%Y-%m-%d %H:%M:%S"

# A run's override is either this marker or a time as text.
NO_OVERRIDE = "N"

# Override text accepted as a time: a date, or a date with a time of day.
OVERRIDE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_datetime(value: datetime | date | str) -> datetime:
    """Read a time given as a datetime, a date or ISO text ('YYYY-MM-DD[ HH:MM:SS[.ffffff]]')."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime.combine(value, time())
    text = str(value).strip()
    return datetime.fromisoformat(text)


def to_date(value: datetime | date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return to_datetime(value).date()


def lookback_cutoff(as_of: datetime | date | str, lookback_days: int) -> datetime:
    """Midnight of the as-of date minus ``lookback_days`` calendar days."""
    return datetime.combine(to_date(as_of) - timedelta(days=int(lookback_days)), time())


def parse_override(text: str | None) -> datetime | None:
    """The time an override names, or None for 'N' and for text that is not a time."""
    if text is None or text == NO_OVERRIDE:
        return None
    if not re.match(OVERRIDE_PATTERN, text):
        return None
    return to_datetime(text)


def format_watermark(value: datetime) -> str:
    return value.strftime(WATERMARK_FORMAT)


def ts_literal(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def micros_since_epoch(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a ``timestamp_ntz`` value, independent of any zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)


def whole_seconds(col: Column | str) -> Column:
    """Drop the fraction of a second from a ``timestamp_ntz`` value, keeping its type."""
    c = F.col(col) if isinstance(col, str) else col
    frac = F.pmod(micros_since_epoch(c), F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", -frac, c)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, with microsecond precision."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1_000_000.0)


def override_time(col: Column | str) -> Column:
    """The ``timestamp_ntz`` an override column names; NULL for 'N' or text that is not a time."""
    c = F.col(col) if isinstance(col, str) else col
    is_time = c.rlike(OVERRIDE_PATTERN)
    with_clock = F.length(c) > 10
    return (
        F.when(is_time & with_clock, F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(is_time, F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd")))
    )


def wall_clock_now() -> datetime:
    """The current UTC time, to microseconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
