"""File system paths and versioned output directories.

Nothing is overwritten or deleted. Each run writes a new version directory and adds a completion
marker last, so readers see either the previous version or the complete new one.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vulnlake.session import run_concurrently

_COMPLETE = "_COMPLETE"
_SCHEMA_FILE = "_schema.json"
_VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _locate(self) -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path, which use the same URI schemes and credentials as Spark."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        filesystem, path = self._locate()
        return filesystem.exists(path)

    def is_folder(self) -> bool:
        filesystem, path = self._locate()
        return filesystem.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        filesystem, path = self._locate()
        return (
            sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))
            if filesystem.exists(path)
            else []
        )

    def qualified_path(self) -> str:
        filesystem, path = self._locate()
        return filesystem.makeQualified(path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        filesystem, path = self._locate()
        return filesystem.getContentSummary(path).getLength()

    def stamp(self) -> tuple[int, int] | None:
        """Return the length and modification time of this path (non-recursive), or None if it does not exist."""
        filesystem, path = self._locate()
        if not filesystem.exists(path):
            return None
        status = filesystem.getFileStatus(path)
        return status.getLen(), status.getModificationTime()

    def fingerprint(self) -> list[int]:
        """Return a metadata-only fingerprint that changes when a file at or under this path is added, removed or modified."""
        if not self.is_folder():
            return list(self.stamp() or ())
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return [
            self.size(),
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
            or 0,
        ]

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and read it back, truncating its lineage."""
        table_dir = self / name
        df.write.parquet(table_dir.path)
        table_dir.write_document(_SCHEMA_FILE, df.schema.jsonValue())
        return self.read_table(name)

    def write_partitioned(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        partition_values: Sequence[str],
    ) -> DataFrame:
        """Like `write_table`, but partitioned by a low-cardinality column with known `partition_values`.

        Each partition is written by a separate job because `partitionBy` would sort full rows and spill to disk.
        """
        table_dir = self / name
        for value in partition_values:
            df.filter(df[partition_col] == value).drop(partition_col).write.parquet(
                (table_dir / f"{partition_col}={value}").path
            )
        table_dir.write_document(_SCHEMA_FILE, df.schema.jsonValue())
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by `write_table`, using the saved schema so that empty tables keep their columns."""
        table_dir = self / name
        schema = StructType.fromJson(table_dir.read_document(_SCHEMA_FILE))
        quoted_columns = (f"`{column.replace('`', '``')}`" for column in schema.names)
        return (
            self.spark.read.schema(schema)
            .parquet(table_dir.path)
            .select(*quoted_columns)
        )

    def write_reports(self, **reports: DataFrame) -> None:
        """Write each DataFrame as JSON Lines to a subdirectory named after its keyword argument."""
        run_concurrently(
            self.spark,
            *(
                partial(df.write.json, (self / name).path)
                for name, df in reports.items()
            ),
        )

    def write_ranking(self, name: str, df: DataFrame, rank_col: str) -> None:
        """Write a small ranking, such as one row per model, as a single CSV file sorted by `rank_col`."""
        df.repartition(1).sortWithinPartitions(rank_col).write.csv(
            (self / name).path, header=True
        )

    def write_document(self, name: str, content: Any) -> None:
        """Write settings, fitted parameters or totals as a single JSON file."""
        filesystem, path = (self / name)._locate()
        stream = filesystem.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_document(self, name: str) -> Any:
        """Read a small JSON file."""
        filesystem, path = (self / name)._locate()
        stream = filesystem.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @contextmanager
    def new_version(self) -> Iterator[Folder]:
        """Yield a new version directory and commit it as the latest version if the block succeeds."""
        existing_versions = [
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self.names())
            if match
        ]
        version_dir = (
            self
            / f"v{max(existing_versions, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        yield version_dir
        version_dir.write_document(_COMPLETE, {})

    def versions(self) -> Iterator[Folder]:
        """Yield the committed versions, newest first."""
        for name in reversed(self.names()):
            if _VERSION_PATTERN.fullmatch(name) and (self / name / _COMPLETE).exists():
                yield self / name

    def latest(self) -> Folder | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)
