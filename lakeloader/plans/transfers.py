"""Dividing a bulk copy among tasks by bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def balance_transfers(files: DataFrame, tasks: int) -> DataFrame:
    """``path, size, task``: every file once, with tasks that hold about the same number of bytes.

    Files stand in one long row, and a task takes those that begin in its share of the
    bytes. So no task holds more than an equal share and its largest file. Where a
    file begins is added up in two passes, the bytes before its bucket and those before it
    inside the bucket, so no task sorts all files.
    """
    once = files.groupBy("path").agg(F.max("size").alias("size")).withColumn("bucket", F.pmod(F.xxhash64("path"), F.lit(BUCKETS)))
    buckets = once.groupBy("bucket").agg(F.sum("size").alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("bucket")) - F.col("bytes")
    offsets = buckets.select("bucket", before.alias("before"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = F.sum("size").over(Window.partitionBy("bucket").orderBy("path")) - F.col("size")
    placed = once.withColumn("inside", inside).join(F.broadcast(offsets), "bucket")
    share = F.expr(f"(before + inside) * {int(tasks)} div greatest(total, 1)")
    return placed.select("path", "size", F.least(share, F.lit(tasks - 1)).cast("int").alias("task"))
