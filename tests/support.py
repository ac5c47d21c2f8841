"""Test helpers for building input tables, reading job output and comparing rows."""

import inspect
import json
import math
from contextlib import redirect_stdout
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vulnlake.plans.specifications import build_specification
from vulnlake.sources.folders import Folder
from vulnlake.sources.schemas import TABLE_SCHEMAS


def day_timestamp(day_offset):
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


def make_cve_file(file_id, cve_id, description, collected_day):
    record = {
        "cveMetadata": {"cveId": cve_id},
        "containers": {"cna": {"descriptions": [{"value": description}]}},
    }
    path = f"2025/0xxx/{cve_id}.json"
    return {
        "file_id": file_id,
        "file_path": path,
        "collected_at": day_timestamp(collected_day),
        "body": json.dumps(record),
    }


def make_source_file(file_id, path, content, **overrides):
    metadata = {"repo": "shop/web", "file_path": path, "committed_at": day_timestamp(0)}
    return {"file_id": file_id, **metadata, "content": content, **overrides}


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def collect_rows(df):
    return df.toArrow().to_pylist()


def get_query_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@dataclass
class LakeHarness:
    """Test harness that runs jobs and their reference SQL using an input directory and an output directory."""

    spark: SparkSession
    data: Path
    output: Path

    def put(self, table_name, rows, delivery=None):
        """Write rows as an input table, or as one of its part files if `delivery` is set. Omitted columns are null."""
        path = self.data / f"{table_name}.parquet"
        if delivery is not None:
            path.mkdir(exist_ok=True)
            path = path / f"{delivery}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
            ),
            path,
        )

    def table(self, name):
        return pq.read_table(self.data / f"{name}.parquet").to_pylist()

    def run(self, job, **options):
        if "output_dir" in inspect.signature(job).parameters:
            options["output_dir"] = str(self.output)
        return job(self.spark, str(self.data), **options)

    def rows(self, job, **options):
        return collect_rows(self.run(job, **options))

    def latest(self, job_name):
        return Folder(self.spark, str(self.output / job_name)).latest()

    def report(self, job_name, report_name):
        """Return the records of a JSON Lines report from the job's latest run, in file order."""
        report_dir = Path(self.latest(job_name).path, report_name)
        assert report_dir.is_dir()
        return [
            json.loads(line)
            for part in sorted(report_dir.glob("part-*"))
            for line in part.read_bytes().splitlines()
        ]

    def specified_rows(self, name):
        with duckdb.connect() as conn:
            for path in self.data.glob("*.parquet"):
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
            return conn.sql(build_specification(name)).to_arrow_table().to_pylist()


def _sort_key(value):
    if isinstance(value, float):
        return "number"
    if isinstance(value, datetime):
        return str(value.timestamp())
    if isinstance(value, (dict, list)):
        return repr(
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, dict) else value)
            ]
        )
    return repr(value)


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_equal(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring row order but not column order. Floats are compared with a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n{str(actual_row)[:1500]}\ndiffers from\n{str(expected_row)[:1500]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def pairwise_auc(scores, is_positive):
    scores = np.asarray(scores, float)
    is_positive = np.asarray(is_positive, bool)
    score_diffs = scores[is_positive][:, None] - scores[~is_positive]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def class_f1(y_true, y_pred, label):
    true_positives = ((y_true == label) & (y_pred == label)).sum()
    return (
        2 * true_positives / max((y_true == label).sum() + (y_pred == label).sum(), 1)
    )


def weighted_f1(y_true, y_pred):
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    return sum(
        class_f1(y_true, y_pred, label) * (y_true == label).mean()
        for label in set(y_true)
    )
