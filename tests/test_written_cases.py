"""Reports over a few rows each, with the expected rows written out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from lakeloader.operators import drift, versions
from lakeloader.plans import specs as plans
from lakeloader.plans.ledger import manifests_of_jobs
from lakeloader.reports import feeds, runs

D = datetime


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def same(frame, *expected):
    assert rows(frame) == sorted(expected, key=repr)


@pytest.fixture
def entries(spark):
    schema = (
        "spec_id long, manifest string, position int, target_db string, target_schema string, target_tname string, "
        "load_type string, cdc_column string, lookback_days int, primary_key string"
    )
    return spark.createDataFrame(
        [
            (1, "m", 1, "lake_{{ENV}}", "s", "A", "full", None, None, None),
            (2, "m", 2, "lake_{{ENV}}", "s", "b", "append", "changed", 3, " id , id,no,"),
            (3, "m", 3, "lake_{{ENV}}", "S ", "a", "append", " ", 0, None),
            (4, "n", 1, "x", "s", "c", "append", "changed", None, " , "),
            (5, "n", 2, "x", "s", "d", "Full", None, None, "id"),
        ],
        schema,
    )


def test_entries_are_validated(entries):
    same(
        plans.validate_specs_frame(entries),
        (1, "full", [], None), (2, "append", ["id", "no"], None), (3, "append", [], "missing_cdc_column"),
        (4, "append", [], "empty_key"), (5, "skip", ["id"], "unknown_load_type"),
    )


def test_load_plans(entries):
    mark = D(2024, 3, 14, 6, 30, 15)
    same(
        plans.load_plan_frame(entries, "prod", "N", "2024-03-20", mark),
        (1, "lake_prod.s.A", "everything", "truncate", None), (2, "lake_prod.s.b", "lookback", "upsert", D(2024, 3, 17)),
        (3, "lake_prod.S .a", "since", "append", mark), (4, "x.s.c", "since", "upsert", mark), (5, "x.s.d", "none", "none", None),
    )


def test_shared_targets(entries):
    same(plans.target_collisions_frame(entries), ("lake_{{env}}.s.a", 2, [1, 3], ["m"]))


def test_manifests_of_jobs(spark, entries):
    ledger = spark.createDataFrame([("m-prod",), ("m-prod",), ("other-dev",)], "job_name string")
    same(manifests_of_jobs(ledger, entries), ("m-prod", "m", 3), ("other-dev", "other", 0))


@pytest.fixture
def sides(spark):
    schema = "k int, n int, v string, updated_at timestamp_ntz"
    source = [
        (1, 1, "a", D(2024, 3, 1)), (1, 1, "b", D(2024, 3, 5)), (2, 1, "c", D(2024, 3, 2)), (3, 1, "d", None), (4, 1, "e", D(2024, 3, 3)),
        (4, 1, "e", D(2024, 3, 3)), (5, None, "f", D(2024, 3, 3)), (7, 1, "g", D(2024, 3, 9)),
    ]
    target = [(1, 1, "a", D(2024, 3, 1)), (2, 1, "c", D(2024, 3, 2)), (3, 1, "d", D(2024, 3, 2)), (6, 1, "z", D(2024, 3, 1)), (6, 1, "z", D(2024, 3, 1)), (7, 1, "g", D(2024, 3, 10))]
    return spark.createDataFrame(source, schema), spark.createDataFrame(target, schema)


def test_drift_between_source_and_target(sides):
    source, target = sides
    same(
        drift.reconcile_keys(source, target, ["k", "n"]),
        ("source_only", 1), ("target_only", 1), ("same", 1), ("target_older", 1), ("target_newer", 1), ("unknown", 1),
    )
    same(drift.keys_only_in_target(source, target, ["k", "n"]), (6, 1, 2))
    same(drift.rows_missed_before(source, target, ["k", "n"], "updated_at", "2024-03-05"), (4, 1, "e", D(2024, 3, 3)))
    same(drift.keys_behind_source(source, target, ["k", "n"], "updated_at", "2024-03-06"), (1, 1, D(2024, 3, 5), D(2024, 3, 1)))
    same(drift.null_key_count(source, "source", ["k", "n"]), ("source", 1))
    same(drift.null_change_count(source, "source", "updated_at"), ("source", 1))
    same(drift.after_count(source, "source", "updated_at", "2024-03-05"), ("source", 1))


def test_repeats_and_versions(spark, sides):
    source, _ = sides
    same(versions.duplicate_keys(source, ["k", "n"]), (1, 1, 2, 2), (4, 1, 2, 1))
    loads = spark.createDataFrame([(1, None, 1), (1, None, 2), (None, 1, 1), (1, "x", 1), (1, "x", 1)], "k int, v string, at int")
    same(versions.repeated_rows(loads.selectExpr("k", "v", "at AS _LOAD_TIMESTAMP")), (1, None, 2, 2), (1, "x", 2, 1))
    same(versions.current_rows(source, ["k", "n"], ["updated_at"]).where("k = 1"), (1, 1, "b", D(2024, 3, 5)))


@pytest.fixture
def history(spark):
    ledger = spark.createDataFrame(
        [
            (1, "j", "SUCCEEDED", D(2024, 3, 1, 2), D(2024, 3, 1, 2, 1)), (1, "j", "SUCCEEDED", D(2024, 3, 1, 2), D(2024, 3, 1, 2, 1)),
            (2, "j", "TIMEOUT", D(2024, 3, 2, 2), D(2024, 3, 2, 3)), (3, "j", "STOPPED", D(2024, 3, 3, 2), None), (4, "j", "SUCCEEDED", D(2024, 3, 4, 2), D(2024, 3, 4, 2, 3)),
        ],
        "run_id long, job_name string, state string, started_on timestamp_ntz, completed_on timestamp_ntz",
    )
    at = lambda day, minute: D(2024, 3, day, 2, minute)
    loads = [
        (10, 1, 5, "t", "upsert", 100, "ok", at(1, 0), at(1, 1)), (11, 1, 6, "u", "full", None, "failed", at(1, 2), at(1, 3)), (12, 1, 7, "v", "skipped", None, "skipped", at(1, 3), at(1, 3)),
        (13, 9, 5, "t", "upsert", None, "failed", at(4, 0), at(4, 1)), (14, 4, 5, "t", "upsert", 7, "ok", at(4, 5), at(4, 6)),
    ]
    schema = "load_id long, run_id long, spec_id long, target string, mode string, row_count long, status string, started_at timestamp_ntz, finished_at timestamp_ntz"
    return ledger, spark.createDataFrame(loads, schema)


def test_run_reports(history):
    ledger, _ = history
    same(runs.run_summary(ledger), ("j", 4, 2, 1, 1, D(2024, 3, 4, 2), D(2024, 3, 2, 2)))
    same(runs.duration_profile(ledger), ("j", 2, 120.0, 60.0, 180.0))


def test_load_reports(history):
    ledger, loads = history
    same(runs.failed_loads(loads, ledger), (11, 1, "j", 6, "u", 1), (13, 9, None, 5, "t", 0))
    same(runs.daily_volume(loads), ("t", date(2024, 3, 1), 1, 0, 100), ("u", date(2024, 3, 1), 1, 1, 0), ("t", date(2024, 3, 4), 2, 1, 7))
    same(runs.stale_target_report(loads, "2024-03-06", timedelta(days=1)), ("t", D(2024, 3, 4, 2, 6), True), ("u", None, True), ("v", None, True))
    same(runs.load_gaps(loads, "2024-03-05"), ("t", date(2024, 3, 1), 3, date(2024, 3, 5)))


def test_feed_reports(spark):
    listing = spark.createDataFrame(
        [("/a", "x.csv", "/a/x.csv", 5, D(2024, 3, 2)), ("/a", "x.csv", "/a/x.csv", 5, D(2024, 3, 2)), ("/b", "x.csv", "/b/x.csv", 0, D(2024, 3, 1)), ("/b", "_tmp", "/b/_tmp", 3, D(2024, 3, 4))],
        "folder string, name string, path string, size long, modified timestamp_ntz",
    )
    expected = spark.createDataFrame([("f", "/a/x.csv"), ("f", "/b/x.csv"), ("f", "/a/X.csv"), ("g", "/a/x"), ("h", None)], "feed string, path string")
    same(feeds.feed_status(expected, listing), ("f", 3, 2, ["x.csv"], False), ("g", 1, 0, [], True), ("h", 0, 0, [], True))
    same(feeds.missing_files(expected, listing), ("f", "/a/X.csv"), ("g", "/a/x"))
    same(feeds.attachment_clashes(expected, listing), ("f", "x.csv", ["/a/x.csv", "/b/x.csv"]))
    same(feeds.folder_summary(listing), ("/a", 1, 5, 0, D(2024, 3, 2)), ("/b", 2, 3, 1, D(2024, 3, 4)))
    same(feeds.hidden_or_empty(listing), ("/b/x.csv", 0, False, True), ("/b/_tmp", 3, True, False))
    same(feeds.files_since(listing, "2024-03-02"), ("/a", "x.csv", "/a/x.csv", 5, D(2024, 3, 2)), ("/b", "_tmp", "/b/_tmp", 3, D(2024, 3, 4)))
