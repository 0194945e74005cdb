"""Listing share folders on the executors.

Spark's ``binaryFile`` source skips empty files and names starting with '_' or
'.', which are exactly the files a feed check must see, so folders are listed
with ``pyarrow.fs`` inside ``mapInPandas``: each task lists its share of the
folders, and no listing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDERS_PER_TASK = 8
LISTING_SCHEMA = "folder string, name string, path string, size bigint, modified timestamp_ntz"


def _list_batches(root: str):
    """The per-task listing function; it refers to no module of this package, so tasks need only pyarrow."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        local = root[len("file:"):] if root.startswith("file:") and not root.startswith("file://") else root
        filesystem, base = pafs.FileSystem.from_uri(local) if "://" in local else (pafs.LocalFileSystem(), local)
        for batch in batches:
            for folder in batch["folder"]:
                rows = []
                where = f"{base.rstrip('/')}/{folder.lstrip('/')}" if base else folder
                selector = pafs.FileSelector(where, allow_not_found=True, recursive=False)
                for info in filesystem.get_file_info(selector):
                    if info.type != pafs.FileType.File:
                        continue
                    rows.append(
                        (
                            folder,
                            info.base_name,
                            f"{folder.rstrip('/')}/{info.base_name}",
                            int(info.size),
                            pd.Timestamp(info.mtime_ns, unit="ns").floor("us"),
                        )
                    )
                yield pd.DataFrame(
                    rows, columns=["folder", "name", "path", "size", "modified"]
                ).astype({"size": "int64", "modified": "datetime64[us]"})

    return run


def list_files(folders: DataFrame, root: str = "", folders_per_task: int = FOLDERS_PER_TASK) -> DataFrame:
    """One row per file directly inside each listed folder: folder, name, path, size, modified.

    ``folders`` has a string column ``folder``; folders are taken relative to
    ``root`` (a local path or a filesystem URI) and shown as given. Empty files
    and hidden names are listed; subfolders are not entered. Modification times
    are wall-clock UTC. The number of tasks follows the number of folders, since
    a listing waits for the share and not for data.
    """
    distinct = folders.select("folder").where(F.col("folder").isNotNull()).distinct()
    tasks = distinct.count() // folders_per_task + 1
    return distinct.repartition(tasks).mapInPandas(_list_batches(root), LISTING_SCHEMA)
