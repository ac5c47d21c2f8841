"""Recursively list and read all files under a directory.

Spark's built-in file sources skip empty files and names starting with '_' or '.', so a scanner
built on them would miss every `__init__.py`. They also collect the full listing on the driver.
This module lists the tree with a distributed breadth-first traversal. File contents are a lazily
evaluated column on the listing, so path and timestamp filters apply before any file is opened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, substr

from vulnlake.functions.columns import evaluate_once
from vulnlake.session import checkpoint_to_shared_dir, get_parallelism
from vulnlake.sources.folders import Folder

BYTES_PER_BATCH = 32 * 1024 * 1024

_ENTRY_SCHEMA = "path string, time timestamp, is_folder boolean"
_ENTRY_ARROW_TYPES = {
    "path": pa.string(),
    "time": pa.timestamp("us", "UTC"),
    "is_folder": pa.bool_(),
}


def _to_uri(root: Folder) -> str:
    return quote(re.sub(r"^s3[an]:", "s3:", root.qualified_path()), safe="/:@")


def list_tree(root: Folder) -> DataFrame:
    """List all files under `root` with their relative `path` and modification `time`."""
    uri = _to_uri(root)
    num_partitions = get_parallelism(root.spark)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                {
                    "path": f"{folder}/{entry.base_name}",
                    "time": entry.mtime,
                    "is_folder": not entry.is_file,
                }
                for entry in filesystem.get_file_info(
                    fs.FileSelector(base_path + folder)
                )
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
                and not _is_symlink(filesystem, entry.path)
            ]
            yield pa.RecordBatch.from_pylist(entries, pa.schema(_ENTRY_ARROW_TYPES))

    level_dfs = []
    folders_df = root.spark.range(1, numPartitions=1).select(lit("").alias("path"))
    while not folders_df.isEmpty():
        level_dfs.append(
            checkpoint_to_shared_dir(
                folders_df.repartition(num_partitions, "path").mapInArrow(
                    list_folders, _ENTRY_SCHEMA
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("path")
    files_df = reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
    return files_df.select(
        substr(col("path"), lit(2)).alias("path"), "time"
    ).repartition(num_partitions, "path")


def _is_symlink(filesystem: fs.FileSystem, path: str) -> bool:
    """Check for a local symlink. Symlinks are skipped because they may form cycles or point outside the checkout."""
    return isinstance(filesystem, fs.LocalFileSystem) and os.path.islink(path)


def read_file_content(root: Folder, path: Column) -> Column:
    """Return the bytes of the file at `path` under `root`, or null if unreadable. Reusing the column does not reread it."""
    uri = _to_uri(root)

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for files_read, relative_path in enumerate(paths.to_pylist(), 1):
                contents.append(_content(filesystem, f"{base_path}/{relative_path}"))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BYTES_PER_BATCH or files_read == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return evaluate_once(read_files(path))


def _content(filesystem: fs.FileSystem, path: str) -> bytes | None:
    """Read a file, returning None on permanent errors. Other errors fail the task so that Spark retries it."""
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (PermissionError, FileNotFoundError):
        return None
