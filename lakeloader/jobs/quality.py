"""Runnable data-quality and drift reports over the POS source and its staged target.

The source table is ``pos_lines`` and its lake target ``pos_lines_stage``, keyed
on (txn_id, line_no) with change column ``updated_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.operators.drift import (
    after_count,
    keys_behind_source,
    keys_only_in_target,
    null_change_count,
    null_key_count,
    reconcile_keys,
    rows_missed_before,
)
from lakeloader.operators.range_tree import drifted_ranges
from lakeloader.operators.versions import current_rows, duplicate_keys, repeated_rows
from lakeloader.reports.lookback import smallest_lookback
from lakeloader.reports.profile import approx_distinct_keys, change_lag_quantiles, late_changes, top_values
from lakeloader.sources.tables import given_table

POS_KEYS = ["txn_id", "line_no"]

# The cutoff of a past run, before which late rows were missed.
PAST_CUTOFF = "2024-03-15 00:00:00"

# The end of the period covered by the sources.
PERIOD_END = "2024-04-01 00:00:00"
LAST_DAY = "2024-03-31"

# Change times from here on come from wrong clocks.
CLOCKS_RIGHT_UNTIL = "2025-01-01 00:00:00"


def _pos(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return given_table(spark, tables_dir, "pos_lines"), given_table(spark, tables_dir, "pos_lines_stage")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def drifted_key_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of ten transactions in which the staged target lacks source rows or holds others, so only they need repair."""
    source, target = _pos(spark, tables_dir)
    return drifted_ranges(source, target, "txn_id", source.columns)


def store_lookbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: the fewest days an extract must look back to catch 99.9 % of changes."""
    source, _ = _pos(spark, tables_dir)
    known = source.where((F.col("created_at") < F.lit(PERIOD_END).cast("timestamp_ntz")) & (F.col("updated_at") < F.lit(CLOCKS_RIGHT_UNTIL).cast("timestamp_ntz")))
    return smallest_lookback(known, "store_code", "created_at", "updated_at", LAST_DAY)


def duplicate_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source keys in two or more rows, with the number of distinct rows among them."""
    pos, _ = _pos(spark, tables_dir)
    return duplicate_keys(pos, POS_KEYS)


def null_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a NULL key part in the source and in the target."""
    pos, stage = _pos(spark, tables_dir)
    return _union([null_key_count(pos, "pos_lines", POS_KEYS), null_key_count(stage, "pos_lines_stage", POS_KEYS)])


def key_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and target keys classified by presence and by which side changed last."""
    pos, stage = _pos(spark, tables_dir)
    return reconcile_keys(pos, stage, POS_KEYS, "updated_at")


def deleted_at_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys still in the target that the source no longer has."""
    pos, stage = _pos(spark, tables_dir)
    return keys_only_in_target(pos, stage, POS_KEYS)


def late_rows_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows changed before a past cutoff whose key never reached the target."""
    pos, stage = _pos(spark, tables_dir)
    return rows_missed_before(pos, stage, POS_KEYS, "updated_at", PAST_CUTOFF)


def target_behind_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose target copy is older than a source change that predates the past cutoff."""
    pos, stage = _pos(spark, tables_dir)
    return keys_behind_source(pos, stage, POS_KEYS, "updated_at", PAST_CUTOFF)


def future_dated_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dated after the end of the period, which every incremental extract picks up again."""
    pos = given_table(spark, tables_dir, "pos_lines")
    product = given_table(spark, tables_dir, "product_master")
    return _union(
        [after_count(pos, "pos_lines", "updated_at", PERIOD_END), after_count(product, "product_master", "modified_on", PERIOD_END)]
    )


def null_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows no incremental extract can select because their change value is NULL."""
    return _union(
        [
            null_change_count(given_table(spark, tables_dir, "pos_lines"), "pos_lines", "updated_at"),
            null_change_count(given_table(spark, tables_dir, "product_master"), "product_master", "modified_on"),
            null_change_count(given_table(spark, tables_dir, "stock_levels"), "stock_levels", "counted_on"),
        ]
    )


def overlapping_load_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows loaded more than once by overlapping keyless extracts."""
    _, stage = _pos(spark, tables_dir)
    return repeated_rows(stage)


def current_target_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per key of the staged target."""
    _, stage = _pos(spark, tables_dir)
    return current_rows(stage, POS_KEYS)


def distinct_keys_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct source keys per store."""
    pos, _ = _pos(spark, tables_dir)
    return approx_distinct_keys(pos, "store_code", POS_KEYS)


def frequent_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 SKUs with the most source lines."""
    pos, _ = _pos(spark, tables_dir)
    return top_values(pos, "sku", 20, "approx_rows")


def change_lag_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: quantiles of hours from a row's change to the load that wrote it."""
    _, stage = _pos(spark, tables_dir)
    return change_lag_quantiles(stage, "store_code")


def late_rows_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: source rows, rows changed more than a day after creation, and the longest delay."""
    pos, _ = _pos(spark, tables_dir)
    return late_changes(pos, "store_code")


# Reference SQL (DuckDB, tables as views under their names) stating what each exact job above returns.

POS_COLUMNS = (
    "txn_id, line_no, store_code, sku, qty, unit_price, amount, currency, line_status, created_at, updated_at, note"
)

DUPLICATE_SOURCE_KEYS_SQL = """
SELECT txn_id, line_no, sum(c) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS c FROM pos_lines WHERE txn_id IS NOT NULL AND line_no IS NOT NULL GROUP BY ALL)
GROUP BY txn_id, line_no HAVING sum(c) >= 2
"""

NULL_KEY_COUNTS_SQL = """
SELECT 'pos_lines' AS table_name, count(*) AS n_rows FROM pos_lines WHERE txn_id IS NULL OR line_no IS NULL
UNION ALL
SELECT 'pos_lines_stage', count(*) FROM pos_lines_stage WHERE txn_id IS NULL OR line_no IS NULL
"""

KEY_RECONCILIATION_SQL = """
WITH s AS (SELECT txn_id, line_no, max(updated_at) AS s FROM pos_lines
           WHERE txn_id IS NOT NULL AND line_no IS NOT NULL GROUP BY 1, 2),
t AS (SELECT txn_id, line_no, max(updated_at) AS t FROM pos_lines_stage
      WHERE txn_id IS NOT NULL AND line_no IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT CASE
    WHEN t.txn_id IS NULL THEN 'source_only'
    WHEN s.txn_id IS NULL THEN 'target_only'
    WHEN s.s IS NULL OR t.t IS NULL THEN 'unknown'
    WHEN s.s = t.t THEN 'same'
    WHEN t.t < s.s THEN 'target_older'
    ELSE 'target_newer' END AS category
  FROM s FULL OUTER JOIN t ON s.txn_id = t.txn_id AND s.line_no = t.line_no
)
SELECT k.category, count(c.category) AS n_keys
FROM (VALUES ('source_only'), ('target_only'), ('same'), ('target_older'), ('target_newer'), ('unknown')) k(category)
LEFT JOIN c USING (category) GROUP BY k.category
"""

DELETED_AT_SOURCE_SQL = """
SELECT txn_id, line_no, count(*) AS n_target_rows FROM pos_lines_stage t
WHERE txn_id IS NOT NULL AND line_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pos_lines s WHERE s.txn_id = t.txn_id AND s.line_no = t.line_no)
GROUP BY txn_id, line_no
"""

LATE_ROWS_MISSED_SQL = """
SELECT DISTINCT * FROM pos_lines s
WHERE updated_at IS NOT NULL AND updated_at < TIMESTAMP '2024-03-15 00:00:00'
  AND txn_id IS NOT NULL AND line_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pos_lines_stage t WHERE t.txn_id = s.txn_id AND t.line_no = s.line_no)
"""

TARGET_BEHIND_SOURCE_SQL = """
WITH s AS (SELECT txn_id, line_no, max(updated_at) AS s FROM pos_lines
           WHERE txn_id IS NOT NULL AND line_no IS NOT NULL GROUP BY 1, 2),
t AS (SELECT txn_id, line_no, max(updated_at) AS t FROM pos_lines_stage
      WHERE txn_id IS NOT NULL AND line_no IS NOT NULL GROUP BY 1, 2)
SELECT txn_id, line_no, s.s AS source_updated_at, t.t AS target_updated_at
FROM s JOIN t USING (txn_id, line_no)
WHERE s.s IS NOT NULL AND t.t IS NOT NULL AND s.s < TIMESTAMP '2024-03-15 00:00:00' AND t.t < s.s
"""

FUTURE_DATED_COUNTS_SQL = """
SELECT 'pos_lines' AS table_name, count(*) AS n_rows FROM pos_lines WHERE updated_at > TIMESTAMP '2024-04-01 00:00:00'
UNION ALL
SELECT 'product_master', count(*) FROM product_master WHERE modified_on > DATE '2024-04-01'
"""

NULL_CHANGE_COUNTS_SQL = """
SELECT 'pos_lines' AS table_name, count(*) AS n_rows FROM pos_lines WHERE updated_at IS NULL
UNION ALL SELECT 'product_master', count(*) FROM product_master WHERE modified_on IS NULL
UNION ALL SELECT 'stock_levels', count(*) FROM stock_levels WHERE counted_on IS NULL
"""

OVERLAPPING_LOAD_COPIES_SQL = f"""
SELECT {POS_COLUMNS}, count(*) AS n_copies, count(DISTINCT _LOAD_TIMESTAMP) AS n_loads
FROM pos_lines_stage GROUP BY {POS_COLUMNS} HAVING count(*) >= 2
"""

CURRENT_TARGET_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY txn_id, line_no
    ORDER BY updated_at DESC NULLS LAST, _LOAD_TIMESTAMP DESC NULLS LAST,
      store_code DESC NULLS LAST, sku DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST,
      amount DESC NULLS LAST, currency DESC NULLS LAST, line_status DESC NULLS LAST,
      created_at DESC NULLS LAST, note DESC NULLS LAST) AS rn
  FROM pos_lines_stage WHERE txn_id IS NOT NULL AND line_no IS NOT NULL
) WHERE rn = 1
"""

FREQUENT_SKUS_SQL = """
SELECT sku, count(*) AS approx_rows FROM pos_lines GROUP BY sku ORDER BY approx_rows DESC, sku ASC LIMIT 20
"""

LATE_ROWS_PER_STORE_SQL = """
SELECT store_code, count(*) AS n_rows,
  count(*) FILTER (WHERE updated_at IS NOT NULL AND epoch_us(updated_at - created_at) / 86400e6 > 1) AS n_late,
  max(epoch_us(updated_at - created_at) / 86400e6) FILTER (WHERE updated_at IS NOT NULL
    AND epoch_us(updated_at - created_at) / 86400e6 > 1) AS max_delay_days
FROM pos_lines GROUP BY store_code
"""

DRIFTED_KEY_RANGES_SQL = """
WITH copies AS (
  SELECT COLUMNS(* EXCLUDE (_side)), sum(_side) AS n FROM (
    SELECT *, 1 AS _side FROM pos_lines
    UNION ALL BY NAME SELECT * EXCLUDE (_LOAD_TIMESTAMP), -1 AS _side FROM pos_lines_stage)
  GROUP BY ALL HAVING sum(_side) <> 0
)
SELECT txn_id - ((txn_id % 10) + 10) % 10 AS range_start,
  sum(greatest(n, 0))::BIGINT AS n_missing, sum(greatest(-n, 0))::BIGINT AS n_surplus
FROM copies GROUP BY 1
"""

STORE_LOOKBACKS_SQL = """
WITH r AS (
  SELECT store_code, greatest(date_diff('day', created_at::DATE, updated_at::DATE), 0) AS delay,
    date_diff('day', created_at::DATE, DATE '2024-03-31') AS seen
  FROM pos_lines WHERE created_at < '2024-04-01' AND updated_at < '2025-01-01'
),
k AS (SELECT store_code, unnest(range(0, max(seen) + 1)) AS day FROM r GROUP BY store_code),
c AS (
  SELECT k.store_code, k.day, count(*) FILTER (WHERE delay = k.day) AS changed, count(*) AS at_risk
  FROM k JOIN r ON r.store_code = k.store_code AND delay >= k.day AND seen >= k.day GROUP BY ALL
),
o AS (SELECT store_code, day, product(1 - changed / at_risk) OVER (PARTITION BY store_code ORDER BY day) AS open FROM c)
SELECT store_code, min(day) FILTER (WHERE open <= 0.001 + 1e-12)::INT AS lookback_days FROM o GROUP BY store_code
"""
