"""Cutoffs: lookback across month ends and leap days, watermarks, NULL and future-dated change values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from lakeloader.functions.time import lookback_cutoff, parse_override
from lakeloader.operators.extract import (
    add_load_timestamp,
    extract_cutoff,
    filter_changed,
    filter_lookback,
    filter_since,
)

ROWS = [
    (1, datetime(2024, 2, 27, 23, 59, 59, 999999)),
    (2, datetime(2024, 2, 28, 0, 0, 0)),
    (3, datetime(2024, 2, 29, 12, 0, 0)),
    (4, datetime(2030, 1, 1, 0, 0, 0)),
    (5, None),
]


@pytest.fixture
def changes(spark):
    return spark.createDataFrame(ROWS, "id int, changed_at timestamp_ntz")


def ids(frame):
    return sorted(r["id"] for r in frame.collect())


def test_lookback_cutoff_crosses_month_end_and_leap_day():
    assert lookback_cutoff("2024-03-02", 3) == datetime(2024, 2, 28)


def test_lookback_keeps_rows_from_midnight_and_future_rows(changes):
    assert ids(filter_lookback(changes, "changed_at", 3, "2024-03-02")) == [2, 3, 4]


def test_lookback_wins_over_the_watermark(changes):
    assert ids(filter_changed(changes, "changed_at", 3, "2024-02-29 12:00:00", date(2024, 3, 2))) == [2, 3, 4]


@pytest.mark.parametrize("lookback", [0, None])
def test_zero_or_missing_lookback_uses_the_watermark(changes, lookback):
    assert extract_cutoff(lookback, "2024-02-29 12:00:00", "2024-03-02")[0] == "since"
    assert ids(filter_changed(changes, "changed_at", lookback, "2024-02-29 12:00:00", "2024-03-02")) == [3, 4]


def test_watermark_is_inclusive(changes):
    assert ids(filter_since(changes, "changed_at", "2024-02-28 00:00:00")) == [2, 3, 4]


def test_date_column_compares_as_dates(spark):
    frame = spark.createDataFrame([(1, date(2024, 3, 13)), (2, date(2024, 3, 12)), (3, None)], "id int, d date")
    assert ids(filter_lookback(frame, "d", 7, "2024-03-20")) == [1]
    assert ids(filter_since(frame, "d", "2024-03-12 06:00:00")) == [1]


def test_change_expression_is_accepted(spark, changes):
    assert ids(filter_since(changes, "date_trunc('DAY', changed_at)", "2024-02-28 00:00:00")) == [2, 3, 4]


def test_stamp_is_one_value_for_every_row(changes):
    stamped = add_load_timestamp(changes.repartition(4), "2024-03-20 02:15:00")
    values = {r["_LOAD_TIMESTAMP"] for r in stamped.collect()}
    assert values == {datetime(2024, 3, 20, 2, 15)}
    assert stamped.columns == ["id", "changed_at", "_LOAD_TIMESTAMP"]


def test_cutoff_is_pushed_to_the_parquet_scan(spark, changes, tmp_path):
    path = str(tmp_path / "changes")
    changes.write.parquet(path)
    plan = filter_since(spark.read.parquet(path), "changed_at", "2024-02-28 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(changed_at), GreaterThanOrEqual(changed_at,2024-02-28T00:00)]" in plan


def test_override_text():
    assert parse_override("N") is None
    assert parse_override(" N") is None
    assert parse_override("2024-03-10") == datetime(2024, 3, 10)
    assert parse_override("2024-03-10 06:00:01") == datetime(2024, 3, 10, 6, 0, 1)
