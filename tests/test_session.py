"""Tests that checkpoints and results are written to the shared directory and only complete results are read."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import make_source_file
from vulnlake.session import (
    SHUFFLE_PARTITIONS_KEY,
    checkpoint_to_shared_dir,
    get_parallelism,
    get_shared_dir,
)
from vulnlake.sources.workspace import Workspace


def test_checkpoints_are_written_to_configured_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = checkpoint_to_shared_dir(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3


def test_cluster_without_shared_dir_raises_error():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_parallelism_uses_shuffle_partitions_or_falls_back_to_default(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "4000")
    assert get_parallelism(session) == 4000
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert get_parallelism(session) == spark.sparkContext.defaultParallelism


def test_failed_run_preserves_previous_version(lake):
    workspace = Workspace(lake.spark, lake.data, lake.output)
    with workspace.publish("job") as folder:
        folder.write_document("result.json", "complete")
    with pytest.raises(KeyboardInterrupt), workspace.publish("job") as folder:
        folder.write_document("result.json", "half done")
        raise KeyboardInterrupt
    assert lake.latest("job").read_document("result.json") == "complete"


def test_results_are_cached_until_input_changes_without_output_dir(lake):
    def get_saved_row_count():
        def write_row_count(workspace, folder):
            folder.write_document("rows.json", workspace.table("source_files").count())

        return Workspace(lake.spark, lake.data).saved("job", write_row_count)

    lake.put("source_files", [make_source_file(1, "a.py", "")])
    first_result = get_saved_row_count()
    assert first_result == get_saved_row_count() and first_result.path.startswith(
        get_shared_dir(lake.spark)
    )
    lake.put(
        "source_files",
        [make_source_file(1, "a.py", ""), make_source_file(2, "b.py", "")],
    )
    assert get_saved_row_count().read_document("rows.json") == 2
