"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.sinks.lake import delete_own, scratch_dir


_made: list[str] = []


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written once as Parquet under the shared checkpoint folder, and read back.

    Later stages start from the written rows, so a lost executor costs no
    recomputation of what came before, and a join of two stored tables reads
    both sides straight from a shuffle, which adaptive execution can split
    where a key is hot.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, label)
    _made.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def drop_stored(spark: SparkSession) -> None:
    """Delete the tables that ``stored`` has written in this process, and let Spark free its shuffle files.

    Only for callers whose results so far are written elsewhere: frames that read those tables fail afterwards.
    """
    while _made:
        delete_own(spark, _made.pop())
    gc.collect()
    spark._jvm.System.gc()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once per row however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """The frame without the columns an operator is about to add, whatever their case."""
    taken = {name.lower() for name in names}
    return frame.select(*[frame[f"`{c}`"] for c in frame.columns if c.lower() not in taken])
