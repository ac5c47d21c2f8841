"""Helpers for reading the input tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from vulnlake.errors import InputError
from vulnlake.sources.folders import Folder

# Below this many bytes per core, a table has too few input partitions to use all cores.
REPARTITION_BELOW_BYTES_PER_CORE = 4 << 20

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batch size in bytes, since text lengths vary widely. An existing session setting takes precedence."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read `<table_name>.parquet`. With `spread`, repartition a small table across all cores; a large one is never shuffled."""
    location = Folder(spark, str(data_dir)) / f"{table_name}.parquet"
    if not location.exists():
        raise InputError(f"The table {table_name} is missing from {data_dir}.")
    limit_arrow_batch_bytes(spark)
    df = spark.read.parquet(location.path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and location.size() < num_cores * REPARTITION_BELOW_BYTES_PER_CORE:
        return df.repartition(num_cores, df[0])
    return df


def held_out() -> Column:
    """Return a predicate for the 25% holdout split that is excluded from training. A null `doc_id` is never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
