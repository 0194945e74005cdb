"""Column expressions shared by loads, plans and reports."""

from lakeloader.functions.keys import all_present, any_missing, split_key, split_key_col
from lakeloader.functions.time import (
    DEFAULT_BEGIN_TIME,
    NO_OVERRIDE,
    format_watermark,
    lookback_cutoff,
    micros_since_epoch,
    override_time,
    parse_override,
    seconds_between,
    to_date,
    to_datetime,
    ts_literal,
    whole_seconds,
)

__all__ = [
    "DEFAULT_BEGIN_TIME",
    "NO_OVERRIDE",
    "all_present",
    "any_missing",
    "format_watermark",
    "lookback_cutoff",
    "micros_since_epoch",
    "override_time",
    "parse_override",
    "seconds_between",
    "split_key",
    "split_key_col",
    "to_date",
    "to_datetime",
    "ts_literal",
    "whole_seconds",
]
