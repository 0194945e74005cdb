"""Tracking, from a listing read as a stream, when each feed's expected files have arrived.

Listing rows land as files in any order and with repeats. The stream joins them
to the feeds' expected paths (a stream-static join on the exact path), keeps the
first sighting of each (feed, path) in state, and counts sightings per feed. The
state lives in the checkpoint, so a restarted stream continues from it. Each
micro-batch writes the feeds' complete counts under its own epoch; the latest
epoch is the current status. A micro-batch repeated after a restart writes them
again as another attempt, and one attempt counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.sinks.lake import new_run_id

LISTING_STREAM_SCHEMA = "folder string, name string, path string, size bigint, modified timestamp_ntz"


def expected_paths(expectations: DataFrame) -> DataFrame:
    return expectations.where(F.col("path").isNotNull()).select("feed", "path").distinct()


def track_arrivals(
    spark: SparkSession,
    landing_path: str,
    expectations: DataFrame,
    result_path: str,
    checkpoint_path: str,
    file_format: str = "parquet",
) -> None:
    """Process every listing file landed so far, then stop (``availableNow``)."""
    listing = spark.readStream.schema(LISTING_STREAM_SCHEMA).format(file_format).load(landing_path)
    sightings = listing.select("path", "modified").join(expected_paths(expectations), "path")
    first = sightings.dropDuplicates(["feed", "path"])
    counts = first.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_arrived"), F.max("modified").alias("latest_modified")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.parquet(f"{result_path}/epoch={epoch}/attempt=a{new_run_id()}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def arrival_status(spark: SparkSession, expectations: DataFrame, result_path: str) -> DataFrame:
    """Per feed expecting at least one path: n_expected, n_arrived and completed_at.

    completed_at is the latest modification time among the feed's expected paths
    once all of them have arrived, else NULL.
    """
    expected = expected_paths(expectations).groupBy("feed").agg(F.count(F.lit(1)).alias("n_expected"))
    published = spark.read.parquet(result_path)
    latest = published.agg(F.max(F.struct("epoch", "attempt")).alias("latest")).select("latest.*")
    current = published.join(latest, ["epoch", "attempt"]).drop("epoch", "attempt")
    joined = expected.join(current, "feed", "left")
    n_arrived = F.coalesce(F.col("n_arrived"), F.lit(0)).cast("bigint")
    return joined.select(
        "feed",
        F.col("n_expected").cast("bigint").alias("n_expected"),
        n_arrived.alias("n_arrived"),
        F.when(n_arrived == F.col("n_expected"), F.col("latest_modified")).alias("completed_at"),
    )
