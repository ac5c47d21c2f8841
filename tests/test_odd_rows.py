"""Tests for the deterministic jobs against their SQL specs on nested nulls, ties, hot keys and empty tables."""

import json
import random

import pytest

from tests.support import LakeHarness, assert_same_rows, day_timestamp
from tests.test_specifications import JOBS_WITH_SPECS
from vulnlake.cli import discover_jobs
from vulnlake.errors import InputError
from vulnlake.sources.schemas import TABLE_SCHEMAS

NON_NULLABLE_COLUMNS = {
    "cve_files": {"file_id", "file_path", "collected_at"},
    "nvd_pages": {"page_id", "fetched_at"},
    "ghsa_feed": {"fetch_id", "fetched_at"},
    "advisory_store": {"doc_id", "source", "advisory_id", "collected_at"},
    "source_files": {"file_id", "repo", "file_path", "committed_at"},
    "function_lines": {"line_id", "line"},
    "fix_records": {"record_id"},
    "code_samples": {"sample_id"},
    "scan_findings": {
        "finding_id",
        "scan_id",
        "repo",
        "scanner",
        "scanned_at",
        "file_path",
    },
    "model_scores": {"score_id", "model", "scored_at"},
    "cwe_catalog": {"cwe_id", "name", "severity"},
    "scan_rules": {"rule_id", "regex"},
}
JSON_COLUMNS = {"cve_files": "body", "function_lines": "line"}
# Applied to about a third of each table's rows to create ties and hot keys.
SKEWED_VALUES = {
    "cve_files": {"collected_at": day_timestamp(0)},
    "nvd_pages": {"fetched_at": day_timestamp(0)},
    "ghsa_feed": {"ghsa_id": "GHSA-hot", "fetched_at": day_timestamp(0)},
    "advisory_store": {"cve_id": "CVE-2025-1", "collected_at": day_timestamp(0)},
    "source_files": {
        "repo": "hot/repo",
        "file_path": "main.py",
        "committed_at": day_timestamp(0),
    },
    "scan_findings": {"scan_id": 1, "repo": "hot/repo", "line_start": 1},
    "model_scores": {"model": "hot", "p_code": 0.7},
}


def corrupt_value(value, rng):
    """Recursively corrupt a value by randomly injecting nulls, emptying lists and strings, and duplicating elements."""
    random_value = rng.random()
    if random_value < 0.06:
        return None
    if isinstance(value, dict):
        return {name: corrupt_value(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        return (
            []
            if random_value < 0.1
            else [
                corrupt_value(item, rng)
                for item in (value * 2 if random_value < 0.2 else value)
            ]
        )
    return "" if isinstance(value, str) and random_value < 0.1 else value


def corrupt_row(table, row):
    """Return a synthetically corrupted copy of a row, seeded by its ID so that duplicate rows stay identical."""
    rng = random.Random(f"{table} {next(iter(row.values()))}")
    row = {
        name: (
            value if name in NON_NULLABLE_COLUMNS[table] else corrupt_value(value, rng)
        )
        for name, value in row.items()
    }
    if json_column := JSON_COLUMNS.get(table):
        try:
            row[json_column] = json.dumps(
                corrupt_value(json.loads(row[json_column]), rng)
            )
        except (TypeError, ValueError):
            pass
    return {**row, **SKEWED_VALUES.get(table, {})} if rng.random() < 1 / 3 else row


@pytest.fixture(scope="module")
def odd(spark, supplied, tmp_path_factory):
    lake = LakeHarness(
        spark, tmp_path_factory.mktemp("data"), tmp_path_factory.mktemp("output")
    )
    rng = random.Random(9)
    for table in TABLE_SCHEMAS:
        rows = [corrupt_row(table, row) for row in supplied.table(table)[:300]]
        if table in ("scan_findings", "model_scores"):
            rows += rng.choices(rows, k=50) + rows[:1] * 150
        lake.put(table, rng.sample(rows, len(rows)))
    return lake


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    lake = LakeHarness(
        spark, tmp_path_factory.mktemp("data"), tmp_path_factory.mktemp("output")
    )
    for table in TABLE_SCHEMAS:
        lake.put(table, [])
    return lake


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_spec_on_corrupted_rows(odd, name):
    assert_same_rows(odd.rows(discover_jobs()[name]), odd.specified_rows(name))


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_handles_empty_tables(empty, name):
    fixed_row_counts = {
        "cwe_pattern_index": 10,
        "feature_correlations": 64,
        "rule_accuracy": 7,
    }
    if name == "advisory_exploration":
        with pytest.raises(InputError, match="is empty"):
            empty.rows(discover_jobs()[name])
    else:
        assert len(empty.rows(discover_jobs()[name])) == fixed_row_counts.get(name, 0)
