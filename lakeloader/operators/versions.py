"""Views over targets that hold several versions and copies of a row.

Each of these aggregates partially inside every task, so a key or a group of
identical rows holding a large share of the table is reduced before the shuffle
rather than gathered into one task. Rows are compared by a 64-bit fingerprint
first, so wide rows are not shuffled only to be counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.functions.keys import all_present
from lakeloader.operators.extract import LOAD_TIMESTAMP


def fingerprint(columns: Sequence[str]) -> Column:
    """A hash of the columns that tells a NULL from a value and from a NULL elsewhere."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def current_rows(
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("updated_at", LOAD_TIMESTAMP),
) -> DataFrame:
    """One row per key with no NULL part: the row that is greatest by ``order_by``.

    NULL ranks lowest. Remaining ties go to the row that is greatest in the other
    columns, taken in table order, so the result is deterministic. The choice is a
    ``max`` over a struct, which aggregates partially inside each task.
    """
    keys = list(keys)
    rest = [c for c in target.columns if c not in keys and c not in order_by]
    ranked = F.struct(*[F.col(c) for c in [*order_by, *rest]])
    best = (
        target.where(all_present(keys))
        .groupBy(*keys)
        .agg(F.max(ranked).alias("_best"))
    )
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in [*order_by, *rest]]).select(
        *target.columns
    )


def repeated_rows(target: DataFrame, ignore: str = LOAD_TIMESTAMP) -> DataFrame:
    """Groups of rows equal in every column but ``ignore`` (NULL equals NULL) with two or more rows.

    Returns the shared columns, ``n_copies`` and ``n_loads`` (distinct values of ``ignore``).
    """
    shared = [c for c in target.columns if c != ignore]
    marked = target.withColumn("_print", fingerprint(shared))
    seen_twice = marked.groupBy("_print").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_print")
    return (
        marked.join(seen_twice, "_print", "left_semi")
        .groupBy(*shared)
        .agg(F.count(F.lit(1)).alias("n_copies"), F.countDistinct(F.col(ignore)).alias("n_loads"))
        .where(F.col("n_copies") >= 2)
    )


def duplicate_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with no NULL part found in two or more rows, with row and distinct-row counts.

    Distinct rows treat NULL as equal to NULL. Only the keys and each row's
    fingerprint are shuffled.
    """
    keys = list(keys)
    marked = frame.where(all_present(keys)).select(*keys, fingerprint(frame.columns).alias("_print"))
    distinct_rows = marked.groupBy(*keys, "_print").agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("n_rows") >= 2)
    )
