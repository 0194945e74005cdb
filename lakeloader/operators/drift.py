"""How far a staged target has drifted from its source.

Both sides are first reduced to one row per key (an aggregate that combines
map-side), so the joins below shuffle distinct keys only and a hot key cannot
skew them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.keys import all_present, any_missing
from lakeloader.functions.time import to_datetime, ts_literal
from lakeloader.operators.extract import at_or_after, change_value

# Classes of a key when a source is compared with its target.
RECONCILIATION_CATEGORIES = ["source_only", "target_only", "same", "target_older", "target_newer", "unknown"]


def latest_change_per_key(frame: DataFrame, keys: Sequence[str], change_column: str, alias: str) -> DataFrame:
    """One row per key with no NULL part and the latest non-NULL change value (NULL when none)."""
    keys = list(keys)
    return frame.where(all_present(keys)).groupBy(*keys).agg(F.max(change_column).alias(alias))


def reconcile_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str], change_column: str = "updated_at"
) -> DataFrame:
    """Count keys by class: source_only, target_only, same, target_older, target_newer, unknown.

    All six classes are returned, with 0 where none.
    """
    keys = list(keys)
    s = latest_change_per_key(source, keys, change_column, "_s").withColumn("_in_s", F.lit(True))
    t = latest_change_per_key(target, keys, change_column, "_t").withColumn("_in_t", F.lit(True))
    both = s.join(t, on=keys, how="full_outer")
    category = (
        F.when(F.col("_in_t").isNull(), "source_only")
        .when(F.col("_in_s").isNull(), "target_only")
        .when(F.col("_s").isNull() | F.col("_t").isNull(), "unknown")
        .when(F.col("_s") == F.col("_t"), "same")
        .when(F.col("_t") < F.col("_s"), "target_older")
        .otherwise("target_newer")
    )
    counts = both.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("n_keys"))
    spark = SparkSession.getActiveSession() or source.sparkSession
    names = spark.createDataFrame([(c,) for c in RECONCILIATION_CATEGORIES], "category string")
    return names.join(F.broadcast(counts), "category", "left").select(
        "category", F.coalesce(F.col("n_keys"), F.lit(0)).cast("bigint").alias("n_keys")
    )


def keys_only_in_target(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys in the target that no source row has, with their row count in the target."""
    keys = list(keys)
    in_target = target.where(all_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_target_rows"))
    in_source = source.where(all_present(keys)).select(*keys).dropDuplicates(keys)
    return in_target.join(in_source, on=keys, how="left_anti")


def rows_missed_before(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    change_column: str,
    cutoff: datetime | date | str,
) -> DataFrame:
    """Distinct source rows changed before ``cutoff`` whose key never reached the target."""
    keys = list(keys)
    col, _ = change_value(source, change_column)
    before = source.where(col.isNotNull() & ~at_or_after(source, change_column, cutoff) & all_present(keys))
    target_keys = target.where(all_present(keys)).select(*keys).dropDuplicates(keys)
    return before.join(target_keys, on=keys, how="left_anti").select(*source.columns).dropDuplicates()


def keys_behind_source(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    change_column: str,
    cutoff: datetime | date | str,
) -> DataFrame:
    """Keys whose target copy is older than the source's latest change, which predates ``cutoff``."""
    keys = list(keys)
    s = latest_change_per_key(source, keys, change_column, "source_updated_at")
    t = latest_change_per_key(target, keys, change_column, "target_updated_at")
    s_before = s.where(
        F.col("source_updated_at").isNotNull() & ~at_or_after(s, "source_updated_at", cutoff)
    )
    return (
        s_before.join(t, on=keys, how="inner")
        .where(F.col("target_updated_at").isNotNull() & (F.col("target_updated_at") < F.col("source_updated_at")))
        .select(*keys, "source_updated_at", "target_updated_at")
    )


def count_where(frame: DataFrame, label: str, predicate) -> DataFrame:
    """One row (table_name, n_rows) counting the rows that match ``predicate``."""
    return frame.where(predicate).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(label).alias("table_name"), F.col("n_rows").cast("bigint")
    )


def null_key_count(frame: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    return count_where(frame, label, any_missing(list(keys)))


def null_change_count(frame: DataFrame, label: str, change_column: str) -> DataFrame:
    col, _ = change_value(frame, change_column)
    return count_where(frame, label, col.isNull())


def after_count(frame: DataFrame, label: str, change_column: str, as_of: datetime | date | str) -> DataFrame:
    """Rows whose change value lies strictly after ``as_of``."""
    col, dtype = change_value(frame, change_column)
    when = to_datetime(as_of)
    if isinstance(dtype, T.DateType):
        bound = F.lit(when.date())
    elif isinstance(dtype, T.TimestampNTZType):
        bound = ts_literal(when)
    else:
        bound = F.lit(when.isoformat(sep=" ")).cast("timestamp")
    return count_where(frame, label, col > bound)
