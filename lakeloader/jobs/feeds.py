"""Runnable feed and file-share reports over ``file_listing``, ``feed_expectations`` and ``file_transfers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloader.plans.transfers import balance_transfers
from lakeloader.reports.feeds import (
    attachment_clashes,
    feed_notices,
    feed_status,
    files_since,
    folder_summary,
    hidden_or_empty,
    missing_files,
)
from lakeloader.sinks.transfer import destination_clashes
from lakeloader.sources.tables import given_table

# Watermark of the next delivery run.
DELIVERY_WATERMARK = "2024-03-25 00:00:00"


# Tasks that a bulk copy of all shares runs at once.
COPY_TASKS = 64


def bulk_copy_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file and the copy task that moves it, with about the same number of bytes a task."""
    return balance_transfers(given_table(spark, tables_dir, "file_listing"), COPY_TASKS)


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return given_table(spark, tables_dir, "feed_expectations"), given_table(spark, tables_dir, "file_listing")


def feed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: expected and present files, the present names, and whether it has no data."""
    return feed_status(*_feeds(spark, tables_dir))


def feed_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected feed files that are not in the listing."""
    return missing_files(*_feeds(spark, tables_dir))


def feed_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: the no-data notice its mail carries, or NULL."""
    return feed_notices(*_feeds(spark, tables_dir))


def feed_attachment_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds whose present files share a name and would overwrite each other as attachments."""
    return attachment_clashes(*_feeds(spark, tables_dir))


def folder_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per share folder: files, bytes, empty files and latest change."""
    return folder_summary(given_table(spark, tables_dir, "file_listing"))


def skipped_by_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty files and hidden names that generic file readers skip."""
    return hidden_or_empty(given_table(spark, tables_dir, "file_listing"))


def files_for_next_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files modified at or after the delivery watermark."""
    return files_since(given_table(spark, tables_dir, "file_listing"), DELIVERY_WATERMARK)


def transfer_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations that more than one transfer request would write."""
    return destination_clashes(given_table(spark, tables_dir, "file_transfers"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job above returns.

_PRESENCE = """
WITH listed AS (SELECT DISTINCT path FROM file_listing),
pairs AS (SELECT DISTINCT feed, path FROM feed_expectations),
seen AS (SELECT p.feed, p.path, l.path IS NOT NULL AS present FROM pairs p LEFT JOIN listed l ON l.path = p.path)
"""

FEED_CHECK_SQL = _PRESENCE + """
SELECT feed, count(path) AS n_expected, count(path) FILTER (WHERE present) AS n_present,
  coalesce(list(DISTINCT regexp_extract(path, '[^/]*$') ORDER BY regexp_extract(path, '[^/]*$'))
           FILTER (WHERE present), CAST([] AS VARCHAR[])) AS files,
  count(path) FILTER (WHERE present) = 0 AS no_data
FROM seen GROUP BY feed
"""

FEED_MISSING_FILES_SQL = _PRESENCE + "SELECT feed, path FROM seen WHERE path IS NOT NULL AND NOT present"

FEED_NOTICE_SQL = _PRESENCE + """
SELECT feed, CASE WHEN count(path) FILTER (WHERE present) = 0
  THEN 'Note: No data is available for todays feed, if you feel this is in error please contact us...... ' END AS notice
FROM seen GROUP BY feed
"""

FEED_ATTACHMENT_CLASHES_SQL = _PRESENCE + """
SELECT feed, regexp_extract(path, '[^/]*$') AS file_name, list(path ORDER BY path) AS paths
FROM seen WHERE present GROUP BY 1, 2 HAVING count(*) >= 2
"""

FOLDER_INVENTORY_SQL = """
SELECT folder, count(*) AS n_files, sum(size) AS total_bytes, count(*) FILTER (WHERE size = 0) AS n_empty,
  max(modified) AS last_modified
FROM (SELECT DISTINCT ON (path) * FROM file_listing) GROUP BY folder
"""

SKIPPED_BY_READERS_SQL = """
SELECT path, size, (name LIKE '\\_%' ESCAPE '\\' OR name LIKE '.%') AS hidden, size = 0 AS empty
FROM (SELECT DISTINCT ON (path) * FROM file_listing)
WHERE size = 0 OR name LIKE '\\_%' ESCAPE '\\' OR name LIKE '.%'
"""

FILES_FOR_NEXT_DELIVERY_SQL = """
SELECT folder, name, path, size, modified FROM (SELECT DISTINCT ON (path) * FROM file_listing)
WHERE modified >= TIMESTAMP '2024-03-25 00:00:00'
"""

TRANSFER_CLASHES_SQL = """
WITH latest AS (
  SELECT * FROM file_transfers
  QUALIFY row_number() OVER (PARTITION BY transfer_id
    ORDER BY requested_at DESC, source DESC, share DESC, folder DESC, name DESC NULLS LAST) = 1
),
d AS (SELECT transfer_id, share || '/' || folder || '/' || coalesce(name, regexp_extract(source, '[^/]*$')) AS destination
      FROM latest)
SELECT destination, count(*) AS n_transfers, list(transfer_id ORDER BY transfer_id) AS transfer_ids
FROM d GROUP BY destination HAVING count(*) >= 2
"""
