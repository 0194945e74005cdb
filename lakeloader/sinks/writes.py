"""Writing batches into file targets: truncate, append and upsert by key.

Each writer counts the rows it stores with ``DataFrame.observe`` on the write
itself, so the audit count and the stored rows come from one action and cannot
disagree. One Spark job writes a load's rows to a new folder; then the target's
pointer is switched to it. A load that fails or dies before that leaves the target
as it was. A target is written by one load at a time.

A keyed load of a partitioned target writes whole partitions anew: those that hold a key of the batch.
An unpartitioned target only gains the batch, which readers put in place of older rows. Once such
batches are as large as the rest of the target, or many, the next keyed load merges all into one.
So the work of a series of loads grows with their batches, not with the target's size times their number.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.keys import all_present
from lakeloader.operators.merge import align_batch_schema, delete_by_key, normalise_keys
from lakeloader.sinks.lake import (
    LOAD_COLUMN,
    Content,
    current_content,
    current_rows,
    delete_own,
    hadoop_fs,
    hadoop_path,
    list_dir_names,
    load_folder,
    new_run_id,
    replace_text,
    scan_content,
    staging_path,
    switch_content,
    target_exists,
)

BATCHES_DIR = "_batches"
# An unpartitioned target is merged at the latest when this many loads wait for it.
MOST_UNMERGED = 32


@dataclass(frozen=True)
class WriteResult:
    """What a write stored: the target path, the rows it wrote from the batch, and how."""

    path: str
    row_count: int
    mode: str
    created: bool


@dataclass(frozen=True)
class MicroBatch:
    """The micro-batch of a stream that a load applies; it is applied once, however often it is tried."""

    stream: str
    epoch: int
    load_time: str


def write_counted(frame: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> int:
    """Write ``frame`` as Parquet and return the row count observed on that same write."""
    observation = Observation(f"rows_{new_run_id()}")
    observed = frame.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get.get("rows", 0))


def partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """The columns that name a folder's ``column=value`` subfolders, outermost first."""
    columns: list[str] = []
    current = folder.rstrip("/")
    while True:
        folders = [n for n in list_dir_names(spark, current) if "=" in n and not n.startswith(("_", "."))]
        if not folders:
            return columns
        columns.append(folders[0].split("=", 1)[0])
        current = f"{current}/{folders[0]}"


def _made_elsewhere(spark: SparkSession, target_path: str, batch_schema: T.StructType) -> tuple[DataFrame, Content]:
    """The rows and layout of a target without a pointer.

    Its partition columns take the batch's types, because folder names alone do not tell them.
    """
    names = partition_columns(spark, target_path)
    given = {field.name.lower(): field.dataType for field in batch_schema.fields}
    fields = [
        T.StructField(f.name, given.get(f.name.lower(), f.dataType), True) if f.name in names else f
        for f in spark.read.parquet(target_path).schema.fields
    ]
    schema = T.StructType(fields)
    return spark.read.schema(schema).parquet(target_path).select(*[f"`{n}`" for n in schema.names]), Content(schema, tuple(names))


def _checked_partitions(frame: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The frame, failing on an empty text in a partition column: a folder name cannot tell it from NULL."""
    for name in partition_by:
        if frame.schema[name].dataType == T.StringType():
            message = F.lit(f"partition column {name} holds an empty text, which would be stored as NULL")
            frame = frame.withColumn(name, F.when(F.col(name) == "", F.raise_error(message)).otherwise(F.col(name)))
    return frame


def _partition_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """The partition folders that a load wrote, relative to its own folder."""
    if not depth:
        return [""]
    root = hadoop_fs(spark, folder).makeQualified(hadoop_path(spark, folder)).toUri().getPath().rstrip("/")
    found = hadoop_fs(spark, folder).globStatus(hadoop_path(spark, folder + "/*=*" * depth))
    return sorted(status.getPath().toUri().getPath()[len(root) + 1 :] for status in found)


def _store(frame: DataFrame, target_path: str, load_id: str, content: Content) -> tuple[int, list[str]]:
    """Write a load's rows to its own folder, in the target's layout; gives their number and the partitions they are in."""
    spark, folder = frame.sparkSession, load_folder(target_path, load_id)
    if LOAD_COLUMN in (name.lower() for name in content.schema.names):
        raise ValueError(f"{LOAD_COLUMN} is a reserved column name")
    checked = _checked_partitions(frame.select(*[f"`{n}`" for n in content.schema.names]), content.partition_by)
    if content.partition_by:
        checked = checked.hint("rebalance", *content.partition_by)
    count = write_counted(checked, folder, partition_by=content.partition_by)
    return count, _partition_folders(spark, folder, len(content.partition_by))


def _added(content: Content, partitions: Sequence[str], load_id: str) -> Content:
    loads = dict(content.loads)
    for partition in partitions:
        loads[partition] = [*loads.get(partition, []), load_id]
    return replace(content, loads=loads, replacing={load: keys for load, keys in content.replacing.items() if load in loads.get("", [])})


def _finish(spark: SparkSession, target_path: str, content: Content, batch: MicroBatch | None, rows: int) -> None:
    """Switch the target to its new content, noting the micro-batch that it includes."""
    if batch:
        record = {"stream": batch.stream, "epoch": batch.epoch, "rows": rows, "load_time": batch.load_time}
        replace_text(spark, f"{target_path.rstrip('/')}/{BATCHES_DIR}/{batch.stream}-{batch.epoch:012d}.json", json.dumps(record))
        content = replace(content, streams={**content.streams, batch.stream: batch.epoch})
    switch_content(spark, target_path, content)


def _load(spark: SparkSession, target_path: str, load_id: str, mode: str, created: bool, run: Callable[[], tuple[int, Content]], batch: MicroBatch | None = None) -> WriteResult:
    """Run a load up to the switch; if it fails before, its folder is removed and the target is as it was."""
    try:
        count, content = run()
        _finish(spark, target_path, content, batch, count)
    except Exception:
        delete_own(spark, load_folder(target_path, load_id))
        raise
    return WriteResult(target_path, count, mode, created)


def _taken_over(spark: SparkSession, target_path: str, batch_schema: T.StructType) -> Content:
    """The target's content. One made elsewhere is first copied into a load of its own; its old files stay but are no longer read."""
    content = current_content(spark, target_path)
    if content is None:
        rows, layout = _made_elsewhere(spark, target_path, batch_schema)
        load_id = new_run_id()
        _load(spark, target_path, load_id, "take over", False, lambda: _whole(rows, target_path, load_id, layout))
        content = current_content(spark, target_path)
    return content


def _whole(frame: DataFrame, target_path: str, load_id: str, content: Content) -> tuple[int, Content]:
    """Write the whole new content of a target."""
    count, partitions = _store(frame, target_path, load_id, content)
    return count, _added(replace(content, loads={}), partitions, load_id)


def create_target(frame: DataFrame, target_path: str, run_id: str | None = None, partition_by: Sequence[str] = (), mode: str = "create", batch: MicroBatch | None = None) -> WriteResult:
    """Create an absent target from a frame, with the frame's names and types."""
    spark, load_id = frame.sparkSession, run_id or new_run_id()
    if target_exists(spark, target_path):
        raise FileExistsError(target_path)
    content = Content(frame.schema, tuple(partition_by))
    return _load(spark, target_path, load_id, mode, True, lambda: _whole(frame, target_path, load_id, content), batch)


def truncate_load(frame: DataFrame, target_path: str, run_id: str | None = None) -> WriteResult:
    """Replace a target's whole content with ``frame``, keeping the target's column types and folders.

    An empty frame empties the target. An absent target is created.
    """
    spark, load_id = frame.sparkSession, run_id or new_run_id()
    if not target_exists(spark, target_path):
        return create_target(frame, target_path, load_id, mode="truncate")
    content = current_content(spark, target_path) or _made_elsewhere(spark, target_path, frame.schema)[1]
    aligned = align_batch_schema(frame, content.schema)
    return _load(spark, target_path, load_id, "truncate", False, lambda: _whole(aligned, target_path, load_id, content))


def append_load(batch: DataFrame, target_path: str, run_id: str | None = None, micro_batch: MicroBatch | None = None) -> WriteResult:
    """Add every batch row to a target, keeping all earlier rows. An absent target is created."""
    spark, load_id = batch.sparkSession, run_id or new_run_id()
    if not target_exists(spark, target_path):
        return create_target(batch, target_path, load_id, mode="append", batch=micro_batch)
    content = _taken_over(spark, target_path, batch.schema)
    aligned = align_batch_schema(batch, content.schema)

    def run() -> tuple[int, Content]:
        count, partitions = _store(aligned, target_path, load_id, content)
        return count, _added(content, partitions, load_id)

    return _load(spark, target_path, load_id, "append", False, run, micro_batch)


def upsert_load(
    batch: DataFrame,
    target_path: str,
    primary_key: str | Sequence[str],
    run_id: str | None = None,
    partition_by: Sequence[str] = (),
    micro_batch: MicroBatch | None = None,
) -> WriteResult:
    """Replace target rows by key with the batch, as one unit. An absent target is created from the batch, with the folders of ``partition_by``.

    The batch is stored once, and its observed count is the extracted row count.
    A partitioned target's key columns are scanned for the partitions that hold a key of the batch. Those are written
    anew; other partitions only gain the batch's rows, if any fall there.
    An unpartitioned target gains the batch, or is merged with it when that is due.
    """
    spark, load_id = batch.sparkSession, run_id or new_run_id()
    keys = normalise_keys(primary_key)
    if not target_exists(spark, target_path):
        return create_target(batch, target_path, load_id, partition_by, "upsert", micro_batch)
    content = _taken_over(spark, target_path, batch.schema)
    aligned, staged = align_batch_schema(batch, content.schema), staging_path(target_path, load_id, "batch")
    if unknown := {key.lower() for key in keys} - {name.lower() for name in content.schema.names}:
        raise ValueError(f"key columns that the target lacks: {sorted(unknown)}")

    def add() -> tuple[int, Content]:
        count, partitions = _store(aligned, target_path, load_id, content)
        return count, _added(replace(content, replacing={**content.replacing, load_id: keys}), partitions, load_id)

    def run() -> tuple[int, Content]:
        count = write_counted(_checked_partitions(aligned, content.partition_by), staged)
        rows = staged_batch = spark.read.schema(content.schema).parquet(staged)
        touched = _touched_partitions(spark, target_path, content, staged_batch, keys) if content.partition_by else set(content.loads)
        if touched:
            old = current_rows(spark, target_path, replace(content, loads={p: content.loads[p] for p in touched}))
            rows = delete_by_key(old.drop(LOAD_COLUMN), staged_batch, keys).unionByName(staged_batch)
        partitions = _store(rows, target_path, load_id, content)[1]
        kept = replace(content, loads={p: loads for p, loads in content.loads.items() if p not in touched})
        return count, _added(kept, partitions, load_id)

    if not content.partition_by and not _merge_is_due(spark, target_path, content):
        return _load(spark, target_path, load_id, "upsert", False, add, micro_batch)
    try:
        return _load(spark, target_path, load_id, "upsert", False, run, micro_batch)
    finally:
        delete_own(spark, staged)


def _merge_is_due(spark: SparkSession, target_path: str, content: Content) -> bool:
    """Whether the loads that wait to be merged are many, or as large as the merged ones."""
    unmerged = content.unmerged()

    def size(loads: Sequence[str]) -> int:
        return sum(hadoop_fs(spark, target_path).getContentSummary(hadoop_path(spark, load_folder(target_path, load))).getLength() for load in loads)

    return len(unmerged) >= MOST_UNMERGED or bool(unmerged) and size(unmerged) >= size([load for load in content.loads[""] if load not in unmerged])


def _touched_partitions(spark: SparkSession, target_path: str, content: Content, batch: DataFrame, keys: list[str]) -> set[str]:
    """The partitions that hold a key of the batch."""
    batch_keys = batch.select(*keys).where(all_present(keys)).dropDuplicates(keys)
    folder = F.regexp_extract(F.col("_metadata.file_path"), f"/{LOAD_COLUMN}=[^/]*/(?:(.*)/)?[^/]*$", 1)
    if not any(content.loads.values()):
        return set()
    located = scan_content(spark, target_path, content).select(*keys, folder.alias("_partition"))
    found = located.join(batch_keys, keys, "left_semi").select("_partition").distinct().collect()
    return {unquote(urlparse(row["_partition"]).path) for row in found}


def partitioned_upsert(
    batch: DataFrame,
    target_path: str,
    primary_key: str | Sequence[str],
    partition_column: str,
    run_id: str | None = None,
) -> WriteResult:
    """Upsert into a target stored in folders by ``partition_column``; an absent one is created so.

    Partitions without a key of the batch keep their files, and a key that moves to another partition leaves its old one.
    """
    return upsert_load(batch, target_path, primary_key, run_id, [partition_column])


def _crowded_partitions(spark: SparkSession, target_path: str, content: Content, file_bytes: int) -> set[str]:
    """The partitions that have more files than their size calls for, or replaced rows."""
    file = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    files = scan_content(spark, target_path, content).select(*file).distinct()
    partition = F.regexp_extract("file", f"/{LOAD_COLUMN}=[^/]*/(?:(.*)/)?[^/]*$", 1).alias("partition")
    sizes = files.groupBy(partition).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    return {unquote(urlparse(row["partition"]).path) for row in sizes.where(F.col("files") > F.ceil(F.col("bytes") / file_bytes)).collect()} | ({""} if content.replacing else set())


def compact_target(spark: SparkSession, target_path: str, file_bytes: int = 128 * 2**20) -> int:
    """Write the partitions that many loads have left with small files anew, in files of about ``file_bytes``.

    Rows that later loads have replaced are left out for good. Gives the number of partitions written. No row changes, and a failure leaves the target as it was.
    """
    content, load_id = current_content(spark, target_path), new_run_id()
    crowded = _crowded_partitions(spark, target_path, content, file_bytes) if content and content.loads else set()
    if not crowded:
        return 0
    rows = current_rows(spark, target_path, replace(content, loads={p: content.loads[p] for p in crowded}))

    def run() -> tuple[int, Content]:
        # Rebalanced rows fill whole files; partition folders are rebalanced when they are stored.
        count, partitions = _store(rows if content.partition_by else rows.hint("rebalance"), target_path, load_id, content)
        return count, _added(replace(content, loads={p: loads for p, loads in content.loads.items() if p not in crowded}), partitions, load_id)

    _load(spark, target_path, load_id, "compact", False, run)
    return len(crowded)
