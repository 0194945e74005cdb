"""Streaming loads of landed files into a target, resumable from a checkpoint.

Files landed in a folder are read with ``readStream`` and the source's declared
schema; the stream's checkpoint records which files each micro-batch took, so a
restarted query reads only files it has not applied. Each micro-batch is
stamped with one load time and appended or upserted through the same writers
as batch loads (``foreachBatch``).

Micro-batches are exactly once. The target's pointer names the last micro-batch
of each stream, and is switched in one step with the rows it brought. A
micro-batch replayed after a restart is either in the target, and skipped, or not at all.
A record with its row count and load time is kept for the stream's load audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.time import wall_clock_now
from lakeloader.operators.extract import LOAD_TIMESTAMP, add_load_timestamp
from lakeloader.sinks.lake import current_content
from lakeloader.sinks.writes import BATCHES_DIR, MicroBatch, append_load, upsert_load


def stream_name(checkpoint_path: str) -> str:
    """How a target calls the stream with this checkpoint."""
    return hashlib.sha1(checkpoint_path.encode("utf-8")).hexdigest()[:12]


def stream_load(
    spark: SparkSession,
    landing_path: str,
    schema: T.StructType | str,
    target_path: str,
    checkpoint_path: str,
    primary_key: str | Sequence[str] | None = None,
    file_format: str = "parquet",
    load_clock: Callable[[], datetime] = wall_clock_now,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply every landed file not yet applied, then stop (``availableNow``).

    With a key each micro-batch is upserted (delete-then-insert); without one it
    is appended. Call again after more files land: the checkpoint resumes the
    stream where it stopped.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream, name = reader.load(landing_path), stream_name(checkpoint_path)

    def apply(batch: DataFrame, epoch: int) -> None:
        content = current_content(spark, target_path)
        if content and content.streams.get(name, -1) >= epoch:
            return
        load_time = load_clock()
        stamped = add_load_timestamp(batch, load_time)
        micro_batch = MicroBatch(name, epoch, load_time.isoformat(sep=" "))
        if primary_key is None:
            append_load(stamped, target_path, micro_batch=micro_batch)
        else:
            upsert_load(stamped, target_path, primary_key, micro_batch=micro_batch)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_audit(spark: SparkSession, target_path: str) -> DataFrame:
    """The rows each applied micro-batch wrote and its load time: epoch, rows, load_time."""
    schema = "stream string, epoch bigint, rows bigint, load_time string"
    content = current_content(spark, target_path)
    applied = [(F.col("stream") == name) & (F.col("epoch") <= last) for name, last in (content.streams if content else {}).items()]
    if not applied:
        records = spark.createDataFrame([], schema)
    else:
        records = spark.read.schema(schema).option("pathGlobFilter", "*.json").json(f"{target_path.rstrip('/')}/{BATCHES_DIR}").where(reduce(or_, applied))
    return records.selectExpr("epoch", "rows", f"cast(load_time as timestamp_ntz) as {LOAD_TIMESTAMP}")
