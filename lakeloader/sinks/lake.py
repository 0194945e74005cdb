"""File targets: where a table lives, and which of its files are current.

A lake maps 'db.schema.table' to a folder under a root. Every load writes its rows
to a folder of its own in there (``_load_id=<id>/``, and below it the partition
folders). A small file beside them, ``_current.json``, names for each partition the loads
whose rows count now, and the table's columns and types. Replacing that one file
is what changes a table: readers see the state before a load or after it. Folders
that are no longer named stay, so running reads go on undisturbed and an earlier state can be
restored; their retention is left to the operator. Only folders that a run made itself are deleted by that run.

A keyed load into an unpartitioned target stores its batch alone. The pointer names its key, and readers
leave out rows of earlier loads that have a key of the batch, until a later load or compaction merges them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.keys import all_present

STAGING_DIR = "_staging"
POINTER_FILE = "_current.json"
LOAD_COLUMN = "_load_id"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def hadoop_fs(spark: SparkSession, path: str):
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(hadoop_fs(spark, path).exists(hadoop_path(spark, path)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a directory that this run created (staging output)."""
    fs = hadoop_fs(spark, path)
    p = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    fs = hadoop_fs(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return str(root).rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, run-unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lakeloader-{label}-{new_run_id()}"


@dataclass(frozen=True)
class Lake:
    """A root folder holding targets as ``root/db/schema/table`` Parquet directories."""

    root: str

    def path(self, target: str) -> str:
        parts = target.split(".")
        if len(parts) != 3 or not all(parts):
            raise ValueError(f"target must be db.schema.table: {target!r}")
        return f"{self.root.rstrip('/')}/{'/'.join(parts)}"

    def ledger_path(self) -> str:
        return f"{self.root.rstrip('/')}/_ledger/job_runs"


def staging_path(target_path: str, run_id: str, role: str) -> str:
    parent, _, name = target_path.rstrip("/").rpartition("/")
    return f"{parent}/{STAGING_DIR}/{name}.{run_id}.{role}"


def read_text(spark: SparkSession, path: str) -> str:
    stream = hadoop_fs(spark, path).open(hadoop_path(spark, path))
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in place of the one there may be; readers see the old text or the new one, never a part."""
    fs = hadoop_fs(spark, path)
    final, draft = fs.makeQualified(hadoop_path(spark, path)), fs.makeQualified(hadoop_path(spark, f"{path}.{new_run_id()}.tmp"))
    fs.mkdirs(final.getParent())
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, final, options)


@dataclass(frozen=True)
class Content:
    """What a target holds: its columns, the columns its partition folders are named by, and the current loads of each partition.

    An unpartitioned target is one partition with an empty name. ``streams`` holds the last
    micro-batch that each streaming load has applied. ``replacing`` holds the key of each load of an
    unpartitioned target whose rows replace those of earlier loads.
    """

    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    loads: dict[str, list[str]] = field(default_factory=dict)
    streams: dict[str, int] = field(default_factory=dict)
    replacing: dict[str, list[str]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"schema": self.schema.jsonValue(), "partition_by": list(self.partition_by), "loads": self.loads, "streams": self.streams, "replacing": self.replacing})

    def unmerged(self) -> list[str]:
        """The loads from the first one on that replaces rows, oldest first."""
        loads = self.loads.get("", [])
        return loads[next((i for i, load in enumerate(loads) if load in self.replacing), len(loads)) :]


def load_folder(target_path: str, load_id: str) -> str:
    return f"{target_path.rstrip('/')}/{LOAD_COLUMN}={load_id}"


def current_content(spark: SparkSession, target_path: str) -> Content | None:
    """What the target's pointer names; None for a target that this library never wrote."""
    path = f"{target_path.rstrip('/')}/{POINTER_FILE}"
    if not path_exists(spark, path):
        return None
    found = json.loads(read_text(spark, path))
    return Content(T.StructType.fromJson(found["schema"]), tuple(found["partition_by"]), found["loads"], found["streams"], found.get("replacing", {}))


def switch_content(spark: SparkSession, target_path: str, content: Content) -> None:
    """Make ``content`` what the target holds, in one step."""
    replace_text(spark, f"{target_path.rstrip('/')}/{POINTER_FILE}", content.to_json())


def scan_content(spark: SparkSession, target_path: str, content: Content) -> DataFrame:
    """The rows of the named loads, with the scan's own columns."""
    paths = [f"{load_folder(target_path, load)}/{partition}".rstrip("/") for partition, loads in content.loads.items() for load in loads]
    schema = T.StructType([*content.schema.fields, T.StructField(LOAD_COLUMN, T.StringType())])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", target_path).parquet(*paths)


def current_rows(spark: SparkSession, target_path: str, content: Content) -> DataFrame:
    """The rows of the named loads that no later load replaces, with the scan's own columns."""
    rows, unmerged = scan_content(spark, target_path, content), content.unmerged()

    def place(load: Column) -> Column:
        return F.array_position(F.array(*[F.lit(name) for name in unmerged]), load)

    for keys in sorted({tuple(content.replacing[load]) for load in unmerged if load in content.replacing}):
        loads = [load for load in unmerged if tuple(content.replacing.get(load, ())) == keys]
        names = [f"_key_{i}" for i in range(len(keys))]
        batches = scan_content(spark, target_path, replace(content, loads={"": loads})).where(all_present(keys))
        last = batches.select(*[F.col(key).alias(name) for key, name in zip(keys, names)], place(F.col(LOAD_COLUMN)).alias("_last"))
        last = last.groupBy(*names).agg(F.max("_last").alias("_last"))
        same = [rows[key] == last[name] for key, name in zip(keys, names)]
        rows = rows.join(last, [*same, place(rows[LOAD_COLUMN]) < last["_last"]], "left_anti")
    return rows


def read_target(spark: SparkSession, target_path: str) -> DataFrame:
    """The target's current rows. Loads that end later don't change what this frame reads."""
    content = current_content(spark, target_path)
    if content is None:
        return spark.read.parquet(target_path)
    return current_rows(spark, target_path, content).select(*[f"`{name}`" for name in content.schema.names])


def target_exists(spark: SparkSession, target_path: str) -> bool:
    """Whether there is a table: one with a pointer, or data files made elsewhere. Folders of loads that never finished are none."""
    names = list_dir_names(spark, target_path)
    return POINTER_FILE in names or any(not name.startswith(("_", ".")) for name in names)
