"""Extracts and writes on the shared order, line-item and event tables, against known row counts."""

from __future__ import annotations

import pytest

from lakeloader.operators.extract import add_load_timestamp, filter_lookback, filter_since
from lakeloader.operators.merge import delete_by_key, upsert_frames
from tests.conftest import data_dir

# scale -> (lookback rows, watermark rows), then (target, deleted, batch, result) per write.
EXPECTED = {
    "sf0.001": {
        "extracts": (232, 324),
        "append": (822, 0, 232, 1054),
        "orders": (1378, 111, 233, 1500),
        "lineitem": (5269, 929, 1170, 5510),
    },
    "sf0.01": {
        "extracts": (2665, 3577),
        "append": (7994, 0, 2665, 10659),
        "orders": (13692, 1177, 2485, 15000),
        "lineitem": (52737, 9391, 11684, 55030),
    },
}


@pytest.fixture(params=sorted(EXPECTED))
def scale(request):
    return request.param, data_dir(request.param)


def test_event_extracts(spark, scale):
    name, folder = scale
    events = spark.read.parquet(f"{folder}/events.parquet")
    lookback, since = EXPECTED[name]["extracts"]
    assert filter_lookback(events, "ts", 7, "2024-01-30").count() == lookback
    assert filter_since(events, "ts", "2024-01-20 06:30:15").count() == since


def test_keyless_append(spark, scale):
    name, folder = scale
    events = spark.read.parquet(f"{folder}/events.parquet")
    target = add_load_timestamp(events.where("ts < TIMESTAMP_NTZ'2024-01-25 00:00:00'"), "2024-01-25 02:00:00")
    batch = add_load_timestamp(filter_since(events, "ts", "2024-01-23 00:00:00"), "2024-01-30 02:00:00")
    n_target, _, n_batch, n_result = EXPECTED[name]["append"]
    assert (target.count(), batch.count(), target.unionByName(batch).count()) == (n_target, n_batch, n_result)


@pytest.mark.parametrize(
    "table, change, keys",
    [("orders", "o_orderdate", "o_orderkey"), ("lineitem", "l_shipdate", "l_orderkey,l_linenumber")],
)
def test_keyed_upserts(spark, scale, table, change, keys):
    name, folder = scale
    frame = spark.read.parquet(f"{folder}/{table}.parquet")
    target = add_load_timestamp(frame.where(f"{change} < TIMESTAMP_NTZ'2001-01-01 00:00:00'"), "2001-01-01 02:00:00")
    batch = add_load_timestamp(filter_since(frame, change, "2000-07-01 00:00:00"), "2001-08-01 02:00:00")
    n_target, n_deleted, n_batch, n_result = EXPECTED[name][table]
    kept = delete_by_key(target, batch, keys).count()
    assert (target.count(), target.count() - kept, batch.count()) == (n_target, n_deleted, n_batch)
    assert upsert_frames(target, batch, keys).count() == n_result
