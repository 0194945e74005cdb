"""Alerts for outgoing feeds that are still incomplete at a deadline, from the file listing as a stream.

Every expected path has a timer in the stream's state. Timers follow the listing's own
times, not the clock, so a replay raises the same alerts. When the stream's time
passes the deadline, the paths that have not arrived are reported, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakeloader.functions.time import ts_literal

EXPECTATIONS = "feed string, path string"
ALERTS = "feed string, n_missing bigint, missing array<string>"
# Before any file: expectations must not count as late.
FIRST_TIME = "1971-01-01 00:00:00"


def alert_late_feeds(
    spark: SparkSession,
    listing: DataFrame,
    expectations_path: str,
    deadline: datetime | str,
    alerts_path: str,
    checkpoint_path: str,
    lateness: str = "1 hour",
) -> None:
    """Take in all of the listing that has arrived, and write an alert for each late feed once the deadline has passed.

    ``listing`` is a stream with ``path`` and ``modified``, whose rows may be out of
    order by ``lateness``. ``expectations_path`` is a folder of Parquet files with
    ``feed, path``, complete before the first run. Call again when more has
    arrived: the checkpoint keeps what was seen, and no feed is reported twice.
    """
    due = ts_literal(deadline).cast("timestamp")
    due_ms = spark.range(1).select(F.unix_millis(due)).first()[0]
    expected = spark.readStream.schema(EXPECTATIONS).parquet(expectations_path).where("path is not null")
    first_seen = expected.select("path", F.lit(FIRST_TIME).cast("timestamp").alias("at"), F.lit(False).alias("arrived"))
    files = listing.select("path", F.col("modified").cast("timestamp").alias("at"), F.lit(True).alias("arrived"))
    feeds = spark.read.schema(EXPECTATIONS).parquet(expectations_path).where("path is not null").distinct()
    events = first_seen.union(files).withWatermark("at", lateness).where(F.col("at") <= due)
    wanted = events.join(feeds.select("path").distinct(), "path", "left_semi")

    def judge(key: tuple[str], events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            (arrived,) = state.get
            state.remove()
            if not arrived:
                yield pd.DataFrame({"path": [key[0]]})
            return
        before = state.exists and state.get[0]
        arrived = any([bool(some["arrived"].any()) for some in events])
        state.update((before or arrived,))
        state.setTimeoutTimestamp(due_ms)

    def write(missing: DataFrame, epoch: int) -> None:
        late = missing.join(feeds, "path").groupBy("feed").agg(F.count("path").alias("n_missing"), F.sort_array(F.collect_list("path")).alias("missing"))
        late.write.mode("overwrite").parquet(f"{alerts_path}/epoch={epoch}")

    missing = wanted.groupBy("path").applyInPandasWithState(judge, "path string", "arrived boolean", "append", GroupStateTimeout.EventTimeTimeout)
    stream = missing.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    stream.awaitTermination()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts raised so far: ``feed, n_missing, missing``."""
    return spark.read.schema(f"{ALERTS}, epoch bigint").parquet(alerts_path).drop("epoch")
