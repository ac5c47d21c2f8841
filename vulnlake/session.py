"""SparkSession defaults, checkpointing to shared storage, and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("vulnlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session falls back to a temporary folder. On a cluster that folder would vanish
    with its machine, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vulnlake-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory to avoid recomputation on reuse or executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for wide transformations. Spark's default of 200 is too high for local mode."""
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), sc.defaultParallelism)


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already configured.

    Rows with TF-IDF weights fill Spark's default 64 MB batches, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")


class GroupLock:
    """A lock that lets actions in the same group run concurrently while blocking other groups."""

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._running = []

    @contextmanager
    def of(self, group: Hashable) -> Iterator[None]:
        with self._changed:
            self._changed.wait_for(
                lambda: all(active_group == group for active_group in self._running)
            )
            self._running.append(group)
        try:
            yield
        finally:
            with self._changed:
                self._running.pop()
                self._changed.notify_all()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
