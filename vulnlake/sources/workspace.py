"""Access to a job's input tables, upstream job outputs and its own output directory."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vulnlake.errors import InputError
from vulnlake.functions.columns import nan_to_null
from vulnlake.session import checkpoint_to_shared_dir, get_shared_dir
from vulnlake.sources import landed
from vulnlake.sources.folders import Folder
from vulnlake.sources.schemas import TABLE_SCHEMAS

# Below this many bytes per core, a table has too few input partitions for CPU-heavy work.
REPARTITION_THRESHOLD_BYTES_PER_CORE = 128 * 1024 * 1024

# Fallback raw sources: table name -> (file or directory name in the data directory, reader).
RAW_SOURCE_READERS = {
    "cve_files": ("cve_files", landed.cve_tree),
    "nvd_pages": ("nvd_pages", landed.nvd_page_files),
    "ghsa_feed": ("ghsa_feed", landed.ghsa_page_files),
    "function_lines": ("function_lines.jsonl", landed.function_line_files),
    "fix_records": ("fix_records.csv", landed.fix_record_files),
}


class Workspace:
    """Manages the input table directory and the job output directory.

    Each job publishes versioned output under `<output_dir>/<job>`, where downstream jobs load saved
    training sets and models. Without `output_dir`, output goes under the cluster's shared directory,
    keyed by application ID and input fingerprint. `checkout` is the path to a single repository's
    working tree; if set, it is read in place of the `source_files` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        checkout: str | None = None,
    ):
        self.spark = spark
        self.data = Folder(spark, str(data_dir))
        self._output_dir = output_dir
        self._checkout = checkout and Folder(
            spark, Folder(spark, str(checkout)).qualified_path()
        )

    @cached_property
    def output(self) -> Folder:
        if self._output_dir:
            return Folder(self.spark, str(self._output_dir))
        inputs = [
            (name, (self.data / name).stamp()) for name in self._entries(*TABLE_SCHEMAS)
        ]
        digest = hashlib.sha256(
            repr((self.data.qualified_path(), inputs)).encode()
        ).hexdigest()[:16]
        return (
            Folder(self.spark, get_shared_dir(self.spark))
            / "vulnlake"
            / self.spark.sparkContext.applicationId
            / digest
        )

    @cached_property
    def _source_tree(self) -> tuple[Folder, DataFrame] | None:
        """The checkout directory and its file listing, computed once, or None if `source_files` is a table."""
        if self._checkout:
            if not self._checkout.is_folder():
                raise InputError(f"The checkout {self._checkout.path} is no folder.")
            return self._checkout, landed.list_source_files(
                self._checkout, repo=self._checkout.name
            )
        if self._entries("source_files") == ["source_files"]:
            return self.data / "source_files", landed.list_source_files(
                self.data / "source_files"
            )
        return None

    def _entries(self, *table_names: str) -> list[str]:
        return [name for name in self.data.names() if name.split(".")[0] in table_names]

    def state(self, *table_names: str) -> dict[str, list[int]]:
        """Return the fingerprints of the given input tables, keyed by qualified path, for change detection."""
        locations = [self.data / name for name in self._entries(*table_names)]
        return {
            location.qualified_path(): location.fingerprint() for location in locations
        }

    def source_paths(self) -> DataFrame:
        """Return the ID, repo, path and commit time of every `source_files` row without opening checkout files."""
        files_df = (
            self._source_tree[1] if self._source_tree else self.table("source_files")
        )
        return files_df.select("file_id", "repo", "file_path", "committed_at")

    def reusable_sources(self, condition: Column) -> DataFrame:
        """Filter `source_files` for a multi-pass job. A checkout is checkpointed so it is read only once."""
        files_df = self.table("source_files", spread=True).filter(condition)
        return checkpoint_to_shared_dir(files_df) if self._source_tree else files_df

    def _open(self, name: str) -> tuple[Folder, DataFrame]:
        for file_format in ("parquet", "json"):
            location = self.data / f"{name}.{file_format}"
            if location.exists():
                if name == "fix_records":
                    # Validate the inferred columns, since an explicit schema silently reads missing ones as null.
                    landed.require_fix_fields(
                        self.spark.read.format(file_format).load(location.path).columns,
                        location,
                    )
                return location, self.spark.read.schema(TABLE_SCHEMAS[name]).format(
                    file_format
                ).load(location.path)
        raw_path, reader = RAW_SOURCE_READERS.get(name, (None, None))
        if raw_path and (self.data / raw_path).exists():
            return self.data / raw_path, reader(self.data / raw_path)
        raise InputError(f"The table {name} is missing from {self.data.path}.")

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input table with its declared schema, converting NaN CVSS scores to null.

        Set `spread` for CPU-heavy jobs to repartition a small table across all cores.
        Large tables are not shuffled because they already have enough input partitions.
        """
        if name == "source_files" and self._source_tree:
            return landed.read_source_files(*self._source_tree)
        location, df = self._open(name)
        if "cvss_score" in df.columns:
            df = df.withColumn("cvss_score", nan_to_null(col("cvss_score")))
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            spread
            and location.size() < num_cores * REPARTITION_THRESHOLD_BYTES_PER_CORE
        ):
            return df.repartition(num_cores, df.columns[0])
        return df

    def publish(self, job_name: str) -> AbstractContextManager[Folder]:
        """Create a new output version for a job, visible to readers once the `with` block completes."""
        return (self.output / job_name).new_version()

    def produce(
        self, job_name: str, build_fn: Callable[[Workspace, Folder], object]
    ) -> Folder:
        """Run `build_fn` and publish its results as a new output version of the job."""
        with self.publish(job_name) as version_dir:
            build_fn(self, version_dir)
        return version_dir

    def saved(
        self, job_name: str, build_fn: Callable[[Workspace, Folder], object]
    ) -> Folder:
        """Return a job's latest output version, building it first if none exists."""
        return (self.output / job_name).latest() or self.produce(job_name, build_fn)

    def resumable(self, job_name: str) -> Folder:
        """Return the directory for a job's checkpoints and output. Runs resume only if `output_dir` is set."""
        return (
            self.output / job_name
            if self._output_dir
            else self.output / job_name / uuid.uuid4().hex
        )
