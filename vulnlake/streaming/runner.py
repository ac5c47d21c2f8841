"""Helpers for reading input tables as streams and upserting streaming aggregates into stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vulnlake.session import SHUFFLE_PARTITIONS_KEY, get_parallelism
from vulnlake.sources.folders import Folder
from vulnlake.sources.keyed_table import KeyedTable
from vulnlake.sources.schemas import TABLE_SCHEMAS
from vulnlake.sources.workspace import Workspace

DEFAULT_BATCHES = 2
MAX_BATCH_MEGABYTES = 64_000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _stage_new_rows(
    workspace: Workspace, table_name: str, staging_dir: Folder
) -> Folder:
    """Append rows not yet in `staging_dir`, matched on ID and timestamp. Directory sources open only the new files."""
    df = workspace.table(table_name, spread=True)
    if staging_dir.exists():
        join_keys = [
            df.columns[0],
            *(name for name, dtype in df.dtypes if dtype == "timestamp"),
        ]
        staged_keys_df = (
            workspace.spark.read.schema(TABLE_SCHEMAS[table_name])
            .parquet(staging_dir.path)
            .select(*join_keys)
        )
        df = df.join(staged_keys_df, join_keys, "left_anti")
    df.write.mode("append").parquet(staging_dir.path)
    return staging_dir


def read_table_stream(
    workspace: Workspace,
    table_name: str,
    job_dir: Folder,
    batches: int,
    batch_megabytes: int,
) -> DataFrame:
    """Read a table as a stream, limiting each micro-batch to 1/`batches` of its size and at most `batch_megabytes`.

    A Parquet directory is read in place, and files added later are picked up by the next run. Spark's file source cannot
    track overwritten files or a changing checkout, so each run first appends their new rows to a staging directory.
    """
    source = workspace.data / f"{table_name}.parquet"
    if not source.is_folder():
        source = _stage_new_rows(workspace, table_name, job_dir / "inbox")
    max_batch_bytes = max(
        1, min(math.ceil(source.size() / batches), batch_megabytes * 1_000_000)
    )
    return (
        workspace.spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(source.path)
    )


def build_append_writer(
    df: DataFrame, job_dir: Folder, table_name: str
) -> DataStreamWriter:
    """Build a writer that appends a stream to the Parquet table `table_name` with exactly-once semantics."""
    return df.writeStream.format("parquet").options(
        path=(job_dir / table_name).path,
        checkpointLocation=(job_dir / "progress" / table_name).path,
    )


def build_upsert_writer(
    aggregate_df: DataFrame, job_dir: Folder, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts an aggregate's changed rows. They are running totals, so replays are idempotent."""
    writer = aggregate_df.writeStream.outputMode("update").option(
        "checkpointLocation", (job_dir / "progress" / "table").path
    )
    return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply default configs to streams started in this block, unless the session already sets them.

    State is never evicted, so it is stored off-heap in RocksDB. State partitions are never coalesced,
    so the shuffle partition count is set explicitly.
    """
    defaults = {
        _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        SHUFFLE_PARTITIONS_KEY: str(get_parallelism(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_until_caught_up(
    spark: SparkSession,
    *writers: DataStreamWriter,
    follower: Callable[[], DataStreamWriter] | None = None,
) -> None:
    """Run streaming queries concurrently until all available input has been processed.

    `follower` builds a downstream query that runs alongside them and stops once it has consumed all their output.
    """
    queries = []
    try:
        with _stream_defaults(spark):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
            if follower:
                queries.append(
                    follower().trigger(processingTime="500 milliseconds").start()
                )
        for query in queries[: len(writers)]:
            query.awaitTermination()
        if follower:
            # Call twice: the first call may return on a source poll that started before the final upstream write.
            queries[-1].processAllAvailable()
            queries[-1].processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def read_upserted_table(table: KeyedTable, aggregate_df: DataFrame) -> DataFrame:
    """Read the table written by `build_upsert_writer`, or return an empty DataFrame if nothing has been written yet."""
    return (
        table.read()
        if table.folder.latest()
        else table.folder.spark.createDataFrame([], aggregate_df.schema)
    )
