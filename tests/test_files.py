"""Listing share folders, checking feeds and delivering files."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from lakeloader.reports.feeds import NO_DATA_NOTICE, attachment_clashes, feed_notices, feed_status, missing_files
from lakeloader.sources.listing import list_files


@pytest.fixture
def share(tmp_path):
    folder = tmp_path / "share" / "out"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_bytes(b"abc")
    (folder / "empty.csv").write_bytes(b"")
    (folder / "_x.csv").write_bytes(b"x")
    (folder / "b.csv.bak").write_bytes(b"bak")
    (folder / "sub").mkdir()
    (folder / "sub" / "deep.csv").write_bytes(b"deep")
    return str(tmp_path / "share")


def test_listing_includes_empty_and_hidden_files_and_does_not_recurse(spark, share):
    folders = spark.createDataFrame([("/out",), ("/out",), ("/missing",)], "folder string")
    listed = {(r["name"], r["path"], r["size"]) for r in list_files(folders, share).collect()}
    assert listed == {
        ("a.csv", "/out/a.csv", 3),
        ("empty.csv", "/out/empty.csv", 0),
        ("_x.csv", "/out/_x.csv", 1),
        ("b.csv.bak", "/out/b.csv.bak", 3),
    }


@pytest.fixture
def feeds(spark):
    listing = spark.createDataFrame(
        [
            ("/out", "a.csv", "/out/a.csv", 3, datetime(2024, 3, 1)),
            ("/out", "empty.csv", "/out/empty.csv", 0, datetime(2024, 3, 1)),
            ("/out", "empty.csv", "/out/empty.csv", 0, datetime(2024, 3, 1)),
            ("/out", "b.csv.bak", "/out/b.csv.bak", 3, datetime(2024, 3, 1)),
            ("/in", "a.csv", "/in/a.csv", 5, datetime(2024, 3, 2)),
        ],
        "folder string, name string, path string, size bigint, modified timestamp_ntz",
    )
    expected = spark.createDataFrame(
        [
            ("f1", "/out/a.csv"),
            ("f1", "/out/missing.csv"),
            ("f2", "/out/empty.csv"),
            ("f3", "/out/missing.csv"),
            ("f4", "/out/b.csv"),
            ("f5", None),
            ("f6", "/out/a.csv"),
            ("f6", "/in/a.csv"),
            ("f6", "/in/a.csv"),
            ("f7", "/OUT/a.csv"),
        ],
        "feed string, path string",
    )
    return expected, listing


def test_feed_check(feeds):
    status = {r["feed"]: (r["n_expected"], r["n_present"], list(r["files"]), r["no_data"]) for r in feed_status(*feeds).collect()}
    assert status == {
        "f1": (2, 1, ["a.csv"], False),
        "f2": (1, 1, ["empty.csv"], False),
        "f3": (1, 0, [], True),
        "f4": (1, 0, [], True),
        "f5": (0, 0, [], True),
        "f6": (2, 2, ["a.csv"], False),
        "f7": (1, 0, [], True),
    }


def test_missing_files_notices_and_clashes(feeds):
    missing = {tuple(r) for r in missing_files(*feeds).collect()}
    assert missing == {("f1", "/out/missing.csv"), ("f3", "/out/missing.csv"), ("f4", "/out/b.csv"), ("f7", "/OUT/a.csv")}
    notices = {r["feed"]: r["notice"] for r in feed_notices(*feeds).collect()}
    assert notices["f5"] == NO_DATA_NOTICE and notices["f1"] is None and NO_DATA_NOTICE.endswith("...... ")
    clashes = [(r["feed"], r["file_name"], list(r["paths"])) for r in attachment_clashes(*feeds).collect()]
    assert clashes == [("f6", "a.csv", ["/in/a.csv", "/out/a.csv"])]
