"""Runnable load jobs over a folder of source tables (``<name>.parquet``).

Each function takes a Spark session and the folder that holds the source
tables and returns a DataFrame. Jobs that write create their targets in a new
run-unique folder under the session's ``spark.checkpoint.dir`` and return what
they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloader.operators.extract import add_load_timestamp, filter_lookback, filter_since
from lakeloader.operators.merge import delete_by_key, insert_all, upsert_frames
from lakeloader.operators.replay import daily_runs, replay_upserts
from lakeloader.plans.sync import full_load as run_full_load
from lakeloader.plans.sync import incremental_batch, incremental_load
from lakeloader.sinks.lake import Lake, read_target, scratch_dir
from lakeloader.sinks.writes import append_load, write_counted
from lakeloader.sources.tables import (
    RangeSplit,
    Source,
    extract_in_ranges,
    given_table,
    scan_query,
)
from lakeloader.sources.tables import scan_table as read_source_table
from lakeloader.functions.time import lookback_cutoff, to_datetime

# The nightly run these jobs reproduce: as-of date, load time and the job's watermark.
AS_OF = "2024-03-20"
LOAD_TIME = "2024-03-20 02:15:00"
WATERMARK = "2024-03-14 06:30:15"
POS_KEY = "txn_id,line_no"


def _source(tables_dir: str, name: str) -> Source:
    return Source.files(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the stock table, read as parallel file splits."""
    return read_source_table(spark, _source(tables_dir, "stock_levels"))


def scan_changed_since_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a source query returns for 'changed since 2024-03-10', read as parallel file ranges."""
    sql = "SELECT * FROM {source} WHERE updated_at >= TIMESTAMP_NTZ'2024-03-10 00:00:00'"
    return scan_query(spark, _source(tables_dir, "pos_lines"), sql)


def lookback_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS lines changed since midnight three days before the as-of date."""
    return filter_lookback(given_table(spark, tables_dir, "pos_lines"), "updated_at", 3, AS_OF)


def since_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS lines changed at or after the job's watermark."""
    return filter_since(given_table(spark, tables_dir, "pos_lines"), "updated_at", WATERMARK)


def stamped_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock table stamped with one load time."""
    return add_load_timestamp(given_table(spark, tables_dir, "stock_levels"), LOAD_TIME)


def extract_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carried by each extract of the nightly loads, counted on the write that stores them."""
    pos = given_table(spark, tables_dir, "pos_lines")
    stock = given_table(spark, tables_dir, "stock_levels")
    product = given_table(spark, tables_dir, "product_master")
    extracts = [
        ("pos_lines_full", pos),
        ("pos_lines_since", filter_since(pos, "updated_at", WATERMARK)),
        ("pos_lines_lookback", filter_since(pos, "updated_at", "2024-03-18 00:00:00")),
        ("stock_levels_full", stock),
        ("product_master_lookback", filter_lookback(product, "modified_on", 3, AS_OF)),
    ]
    root = scratch_dir(spark, "row-count-audit")
    rows = []
    for name, frame in extracts:
        count = write_counted(add_load_timestamp(frame, LOAD_TIME), f"{root}/{name}")
        rows.append((name, count))
    return spark.createDataFrame(rows, "extract string, row_count bigint")


def changed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POS lines changed since the watermark, stamped with the load time."""
    pos = given_table(spark, tables_dir, "pos_lines")
    return incremental_batch(pos, "updated_at", to_datetime(WATERMARK), LOAD_TIME)


def stage_minus_batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged POS target without the rows whose key the changed batch carries."""
    stage = given_table(spark, tables_dir, "pos_lines_stage")
    return delete_by_key(stage, changed_batch(spark, tables_dir), POS_KEY)


def stage_plus_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged POS target with every row of the changed batch added (bag union)."""
    stage = given_table(spark, tables_dir, "pos_lines_stage")
    return insert_all(stage, changed_batch(spark, tables_dir))


def stock_full_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the stock target from its source and return its content afterwards."""
    lake = Lake(scratch_dir(spark, "full-load"))
    path = lake.path("lake_prod.stage.stock_levels")
    run_full_load(given_table(spark, tables_dir, "stock_levels"), path, LOAD_TIME)
    return read_target(spark, path)


def product_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A keyed lookback load of the product master into a target that does not exist yet."""
    lake = Lake(scratch_dir(spark, "first-load"))
    path = lake.path("lake_prod.stage.product_master")
    product = given_table(spark, tables_dir, "product_master")
    incremental_load(product, path, "modified_on", lookback_cutoff(AS_OF, 3), LOAD_TIME, "sku")
    return read_target(spark, path)


def ranged_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed POS lines read as 16 parallel ranges of txn_id; every row exactly once."""
    pos = given_table(spark, tables_dir, "pos_lines")
    split = RangeSplit("txn_id", 100_000_000, 100_500_000, 16)
    return extract_in_ranges(filter_since(pos, "updated_at", WATERMARK), split)


def keyless_appends_three_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three daily keyless lookback loads into an empty target; overlapping windows repeat rows."""
    lake = Lake(scratch_dir(spark, "keyless-appends"))
    path = lake.path("lake_prod.raw.pos_lines_log")
    pos = given_table(spark, tables_dir, "pos_lines")
    for as_of in ["2024-03-16", "2024-03-17", "2024-03-18"]:
        batch = add_load_timestamp(filter_lookback(pos, "updated_at", 2, as_of), f"{as_of} 02:15:00")
        append_load(batch, path)
    return read_target(spark, path)


def daily_backfill_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The POS target rebuilt from empty by one 1-day lookback upsert per day, 2024-01-02 to 2024-04-01."""
    pos = given_table(spark, tables_dir, "pos_lines")
    runs = daily_runs("2024-01-02", "2024-04-01", 1)
    return replay_upserts(pos, "updated_at", POS_KEY, runs)


# Reference SQL (DuckDB, tables as views under their names) stating what each job above returns.

POS_COLUMNS = (
    "txn_id, line_no, store_code, sku, qty, unit_price, amount, currency, line_status, created_at, updated_at, note"
)

STOCK_TABLE_SQL = "SELECT * FROM stock_levels"

CHANGED_SINCE_QUERY_SQL = "SELECT * FROM pos_lines WHERE updated_at >= TIMESTAMP '2024-03-10 00:00:00'"

LOOKBACK_EXTRACT_SQL = "SELECT * FROM pos_lines WHERE updated_at >= TIMESTAMP '2024-03-17 00:00:00'"

SINCE_EXTRACT_SQL = "SELECT * FROM pos_lines WHERE updated_at >= TIMESTAMP '2024-03-14 06:30:15'"

STAMPED_STOCK_SQL = "SELECT *, TIMESTAMP '2024-03-20 02:15:00' AS _LOAD_TIMESTAMP FROM stock_levels"

EXTRACT_ROW_COUNTS_SQL = """
SELECT 'pos_lines_full' AS extract, count(*) AS row_count FROM pos_lines
UNION ALL SELECT 'pos_lines_since', count(*) FROM pos_lines WHERE updated_at >= TIMESTAMP '2024-03-14 06:30:15'
UNION ALL SELECT 'pos_lines_lookback', count(*) FROM pos_lines WHERE updated_at >= TIMESTAMP '2024-03-18 00:00:00'
UNION ALL SELECT 'stock_levels_full', count(*) FROM stock_levels
UNION ALL SELECT 'product_master_lookback', count(*) FROM product_master WHERE modified_on >= DATE '2024-03-17'
"""

STAGE_MINUS_BATCH_KEYS_SQL = """
SELECT * FROM pos_lines_stage t
WHERE NOT EXISTS (
  SELECT 1 FROM pos_lines b
  WHERE b.updated_at >= TIMESTAMP '2024-03-14 06:30:15' AND b.txn_id = t.txn_id AND b.line_no = t.line_no
)
"""

STAGE_PLUS_BATCH_SQL = """
SELECT * FROM pos_lines_stage
UNION ALL
SELECT *, TIMESTAMP '2024-03-20 02:15:00' AS _LOAD_TIMESTAMP FROM pos_lines
WHERE updated_at >= TIMESTAMP '2024-03-14 06:30:15'
"""

STOCK_FULL_RELOAD_SQL = STAMPED_STOCK_SQL

PRODUCT_FIRST_LOAD_SQL = """
SELECT *, TIMESTAMP '2024-03-20 02:15:00' AS _LOAD_TIMESTAMP FROM product_master
WHERE modified_on >= DATE '2024-03-17'
"""

RANGED_EXTRACT_SQL = SINCE_EXTRACT_SQL

KEYLESS_APPENDS_THREE_DAYS_SQL = """
SELECT *, TIMESTAMP '2024-03-16 02:15:00' AS _LOAD_TIMESTAMP FROM pos_lines WHERE updated_at >= TIMESTAMP '2024-03-14 00:00:00'
UNION ALL
SELECT *, TIMESTAMP '2024-03-17 02:15:00' FROM pos_lines WHERE updated_at >= TIMESTAMP '2024-03-15 00:00:00'
UNION ALL
SELECT *, TIMESTAMP '2024-03-18 02:15:00' FROM pos_lines WHERE updated_at >= TIMESTAMP '2024-03-16 00:00:00'
"""

DAILY_BACKFILL_STATE_SQL = f"""
WITH held AS (
  SELECT *, least(CAST(updated_at AS DATE) + 1, DATE '2024-04-01') AS last_day
  FROM pos_lines WHERE updated_at IS NOT NULL
),
held_any AS (SELECT * FROM held WHERE last_day >= DATE '2024-01-02'),
keyed AS (
  SELECT *, max(last_day) OVER (PARTITION BY txn_id, line_no) AS final_day
  FROM held_any WHERE txn_id IS NOT NULL AND line_no IS NOT NULL
)
SELECT {POS_COLUMNS}, CAST(final_day AS TIMESTAMP) + INTERVAL '2 hours 15 minutes' AS _LOAD_TIMESTAMP
FROM keyed WHERE last_day = final_day
UNION ALL
SELECT {POS_COLUMNS}, d + INTERVAL '2 hours 15 minutes'
FROM (
  SELECT *, unnest(generate_series(TIMESTAMP '2024-01-02', CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS d
  FROM held_any WHERE txn_id IS NULL OR line_no IS NULL
)
"""


def stage_after_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged POS target after upserting the changed batch, as one lazy plan (nothing is written)."""
    stage = given_table(spark, tables_dir, "pos_lines_stage")
    return upsert_frames(stage, changed_batch(spark, tables_dir), POS_KEY)
