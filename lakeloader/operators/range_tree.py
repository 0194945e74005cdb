"""Where a target differs from its source, found by comparing sums over key ranges.

Each side is reduced to one sum of row digests a range, which doesn't depend on the
order of rows. Ranges form a tree: wide blocks are compared first, and only blocks
whose sums differ are looked into. Rows themselves are compared in the differing
ranges alone, so checking a target that is mostly right costs one narrow aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.sinks.lake import scratch_dir

# Ranges a block, and blocks a wider block.
FANOUT = 256
LEVELS = 2
SUMS = ["n_rows", "low", "high"]


def range_start(key: str, width: int) -> Column:
    """The lowest key of the range of ``width`` keys that a key falls into."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def range_sums(rows: DataFrame, key: str, columns: Sequence[str], width: int) -> DataFrame:
    """Per range its ``start`` and three sums that identify its rows, repeats included. Rows without a key form one range."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    digest = F.xxhash64(*columns, missing)
    low, high = digest.bitwiseAND(F.lit(2**32 - 1)), F.shiftright(digest, 32)
    return rows.select(range_start(key, width).alias("start"), low.alias("low"), high.alias("high")).groupBy("start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("low").alias("low"), F.sum("high").alias("high")
    )


def differing_ranges(source: DataFrame, target: DataFrame, width: int) -> DataFrame:
    """The ``start`` of every range whose sums differ between two sides, blocks first."""
    minus = target.select("start", *[(-F.col(c)).alias(c) for c in SUMS])
    ranges = source.select("start", *SUMS).unionByName(minus)
    for level in range(LEVELS, -1, -1):
        block = F.col("start") - F.pmod(F.col("start"), F.lit(width * FANOUT**level))
        sums = ranges.groupBy(block.alias("block")).agg(*[F.sum(c).alias(c) for c in SUMS])
        differ = sums.where(" or ".join(f"{c} <> 0" for c in SUMS)).select("block")
        if level:
            ranges = ranges.join(differ, block.eqNullSafe(differ["block"]), "left_semi")
    return differ.toDF("start")


def drifted_ranges(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str], width: int = 10) -> DataFrame:
    """``range_start, n_missing, n_surplus`` of every key range in which the target differs from the source.

    Rows are compared on ``columns``, NULL equal to NULL. A row that the source holds
    more often is missing so many times, one that the target holds more often is surplus.
    """
    spark, columns = source.sparkSession, list(columns)
    sides = []
    for name, rows in (("source", source), ("target", target)):
        path = scratch_dir(spark, f"{name}-range-sums")
        range_sums(rows, key, columns, width).write.parquet(path)
        sides.append(spark.read.parquet(path))
    path = scratch_dir(spark, "drifted-ranges")
    differing_ranges(*sides, width).write.parquet(path)
    drifted = spark.read.parquet(path)

    def within(rows: DataFrame, sign: int) -> DataFrame:
        found = rows.select(*columns).join(drifted, range_start(key, width).eqNullSafe(drifted["start"]), "left_semi")
        return found.withColumn("_copies", F.lit(sign))

    copies = within(source, 1).union(within(target, -1)).groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    return copies.groupBy(range_start(key, width).alias("range_start")).agg(
        F.sum(F.greatest("_copies", F.lit(0))).alias("n_missing"), F.sum(F.greatest(-F.col("_copies"), F.lit(0))).alias("n_surplus")
    )
