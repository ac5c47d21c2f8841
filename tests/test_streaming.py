"""Streams give the same tables for any batching and order, and after a stop in the middle of a batch."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, make_cve_file, write_file
from vulnlake.sources.keyed_table import KeyedTable
from vulnlake.streaming.jobs import (
    stream_advisory_upsert,
    stream_commit_scan,
    stream_daily_findings,
)

STREAMING_JOBS = {
    "cve_files": stream_advisory_upsert,
    "source_files": stream_commit_scan,
    "scan_findings": stream_daily_findings,
}


@pytest.mark.parametrize("table", STREAMING_JOBS)
def test_a_restart_neither_loses_nor_doubles(supplied, lake, monkeypatch, table):
    job = STREAMING_JOBS[table]
    rows = supplied.table(table)
    random.Random(1).shuffle(rows)
    lake.put(table, rows[0::3], delivery="first")
    lake.run(job)
    lake.put(table, rows[1::3], delivery="second")
    upsert = KeyedTable.upsert

    def upsert_and_stop(self, changed):
        upsert(self, changed)
        raise RuntimeError("stopped before the batch was acknowledged")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_stop)
        lake.run(job)
    lake.put(table, rows[2::3], delivery="third")
    assert_same_rows(lake.rows(job), supplied.specified_rows(job.__name__))
    if job is stream_commit_scan:
        versions = lake.spark.read.parquet(
            str(lake.output / "stream_commit_scan/versions")
        )
        assert versions.selectExpr("sum(size(hits))").first()[0] == len(
            supplied.specified_rows("ci_rule_scan")
        )


@pytest.mark.parametrize("table", STREAMING_JOBS)
def test_a_table_file_that_was_replaced_by_a_larger_one_is_followed(
    supplied, lake, table
):
    job = STREAMING_JOBS[table]
    rows = supplied.table(table)[:200]
    for arrived in (rows[:50], rows):
        lake.put(table, arrived)
        assert_same_rows(lake.rows(job, batches=1), lake.specified_rows(job.__name__))


def test_new_and_changed_files_of_a_checkout_are_followed(lake):
    checkout = lake.data / "source_files/shop/web"
    write_file(checkout / "fixed.py", "eval(text)")
    write_file(checkout / "same.py", "md5(text)")
    os.utime(checkout / "fixed.py", (0, 0))
    lake.run(stream_commit_scan, batches=1)
    write_file(checkout / "fixed.py", "int(text)")
    write_file(checkout / "__init__.py", "eval(text)")
    found = {
        row["file_path"]: (row["versions"], row["cwes"])
        for row in lake.rows(stream_commit_scan, batches=1)
    }
    assert found == {
        "fixed.py": (2, []),
        "same.py": (1, ["CWE-327"]),
        "__init__.py": (1, ["CWE-78"]),
    }


def test_malformed_files_are_quarantined_once(lake):
    # A deliberately corrupted record, made up for the test.
    lake.put(
        "cve_files",
        [
            make_cve_file(1, "CVE-2025-1", "good", 0),
            {**make_cve_file(2, "CVE-2025-1", "", 1), "body": "[]"},
        ],
    )
    for _ in range(2):
        assert [
            (row["description"], row["deliveries"])
            for row in lake.rows(stream_advisory_upsert)
        ] == [("good", 1)]
    quarantine = lake.spark.read.parquet(
        str(lake.output / "stream_advisory_upsert/quarantine")
    )
    assert quarantine.select("file_id", "problem").collect() == [
        (2, "not a JSON object")
    ]
