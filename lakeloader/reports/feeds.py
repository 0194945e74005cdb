"""Reports over file listings and the files outgoing feeds expect.

A path is present when it equals a listed path exactly: case, spaces and Unicode
as stored, no trimming, and a prefix is no match. An empty file is present.
Listing rows equal in path are copies and count once, as do repeated
expectations.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloader.functions.names import last_segment
from lakeloader.functions.time import ts_literal

# Line prefixed to a feed's mail when none of its expected files exists (trailing space included).
NO_DATA_NOTICE = "Note: No data is available for todays feed, if you feel this is in error please contact us...... "


def distinct_files(listing: DataFrame) -> DataFrame:
    """One listing row per path."""
    return listing.dropDuplicates(["path"])


def expected_presence(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct (feed, path) expectations with ``present``: the path is listed."""
    listed = listing.select("path").distinct().withColumn("present", F.lit(True))
    pairs = expected.select("feed", "path").distinct()
    return pairs.join(listed, "path", "left").select(
        "feed", "path", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def feed_status(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Per feed: n_expected, n_present, files (present base names, distinct, ascending), no_data."""
    seen = expected_presence(expected, listing)
    present_path = F.when(F.col("present"), F.col("path"))
    return seen.groupBy("feed").agg(
        F.count(F.col("path")).alias("n_expected"),
        F.count(present_path).alias("n_present"),
        F.sort_array(F.collect_set(last_segment(present_path))).alias("files"),
    ).withColumn("no_data", F.col("n_present") == 0)


def missing_files(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct (feed, path) with a non-NULL path that is not listed."""
    seen = expected_presence(expected, listing)
    return seen.where(F.col("path").isNotNull() & ~F.col("present")).select("feed", "path")


def feed_notices(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Per feed: the no-data notice when nothing it expects is present, else NULL."""
    status = feed_status(expected, listing)
    return status.select("feed", F.when(F.col("no_data"), F.lit(NO_DATA_NOTICE)).alias("notice"))


def attachment_clashes(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Per feed and file name shared by two or more present paths: the paths, ascending."""
    seen = expected_presence(expected, listing).where(F.col("present"))
    return (
        seen.groupBy("feed", last_segment("path").alias("file_name"))
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.size("paths") >= 2)
    )


def folder_summary(listing: DataFrame) -> DataFrame:
    """Per folder: n_files, total_bytes, n_empty and last_modified over distinct paths."""
    files = distinct_files(listing)
    return files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("size") == 0, True)).alias("n_empty"),
        F.max("modified").alias("last_modified"),
    )


def hidden_or_empty(listing: DataFrame) -> DataFrame:
    """Distinct paths that generic readers skip (names starting '_' or '.') or that are empty."""
    files = distinct_files(listing)
    hidden = F.col("name").startswith("_") | F.col("name").startswith(".")
    empty = F.col("size") == 0
    return files.where(hidden | empty).select("path", "size", hidden.alias("hidden"), empty.alias("empty"))


def files_since(listing: DataFrame, watermark: datetime | date | str) -> DataFrame:
    """Distinct files modified at or after the watermark."""
    files = distinct_files(listing)
    return files.where(F.col("modified") >= ts_literal(watermark)).select("folder", "name", "path", "size", "modified")
