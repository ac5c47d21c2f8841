"""Tests for incremental upserts, failure recovery, quarantining and raw file ingestion."""

import csv
import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    LakeHarness,
    assert_same_rows,
    make_cve_file,
    write_file,
    collect_rows,
)
from vulnlake.errors import InputError
from vulnlake.plans.chunking.files import source_tree_load
from vulnlake.plans.corpus.functions import fix_function_extract, function_corpus_load
from vulnlake.plans.corpus.mining import repository_mining
from vulnlake.plans.ingest.feeds import cve_ingest, ghsa_ingest, nvd_ingest
from vulnlake.plans.ingest.store_merge import MERGED_STORE_PATH, advisory_store_merge
from vulnlake.plans.reporting.findings import findings_report
from vulnlake.plans.scanning.lines import ci_quality_gate, ci_rule_scan
from vulnlake.plans.scanning.rules import balanced_rule_cascade
from vulnlake.sources import file_tree
from vulnlake.sources.folders import Folder
from vulnlake.sources.keyed_table import KeyedTable
from vulnlake.sources.workspace import Workspace


def test_incremental_runs_upsert_without_overwriting_from_stale_or_malformed_files(
    lake,
):
    lake.put(
        "cve_files",
        [
            make_cve_file(1, "CVE-2025-1", "first", 5),
            make_cve_file(2, "CVE-2025-2", "first", 5),
        ],
    )
    initial_rows = lake.rows(cve_ingest)
    assert_same_rows(lake.rows(cve_ingest), initial_rows)
    # Synthetic record, deliberately truncated.
    malformed = {**make_cve_file(6, "CVE-2025-2", "", 9), "body": '{"cveMetadata": '}
    newer = make_cve_file(3, "CVE-2025-1", "newer", 6)
    stale = make_cve_file(4, "CVE-2025-2", "late", 4)
    lake.put(
        "cve_files", [newer, stale, make_cve_file(5, "CVE-2025-3", "new", 1), malformed]
    )
    descriptions = {row["cve_id"]: row["description"] for row in lake.rows(cve_ingest)}
    assert descriptions == {
        "CVE-2025-1": "newer",
        "CVE-2025-2": "first",
        "CVE-2025-3": "new",
    }
    quarantine = lake.report("cve_ingest", "quarantine")
    assert [(row["file_id"], row["problem"]) for row in quarantine] == [
        (6, "malformed JSON")
    ]
    assert lake.report("cve_ingest", "counts") == [{"processed": 3, "skipped": 1}]


def test_keyed_table_compacts_and_survives_failed_upsert(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), ["id"], max_changes=2)
    with pytest.raises(InputError):
        table.read()
    for version in range(5):
        table.upsert(
            spark.range(version, version + 2).withColumn("version", lit(version))
        )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(3).withColumn("version", raise_error("stopped").cast("int"))
        )
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), ["id"], max_changes=2)
    table.upsert(spark.range(50_000).withColumn("version", lit(0)))
    for version in range(1, 7):
        table.upsert(
            spark.range(version, version + 2, numPartitions=1).withColumn(
                "version", lit(version)
            )
        )
    assert (
        len(list(tmp_path.glob("*/snapshot"))) == 1 and table.read().count() == 50_000
    )
    assert dict(table.read().filter("version > 0").collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: 6,
    }


def test_advisory_store_merge_is_idempotent(supplied, lake):
    supplied.run(advisory_store_merge)
    merged = collect_rows(
        supplied.latest("advisory_store_merge")
        .read_table(MERGED_STORE_PATH)
        .drop("action")
    )
    doc_ids = {(row["source"], row["advisory_id"]): row["doc_id"] for row in merged}
    assert len(set(doc_ids.values())) == len(merged)
    assert all(
        doc_ids[row["source"], row["advisory_id"]] == row["doc_id"]
        for row in supplied.table("advisory_store")
    )
    lake.put("advisory_store", merged)
    for feed in ("cve_files", "nvd_pages", "ghsa_feed"):
        lake.put(feed, supplied.table(feed))
    lake.run(advisory_store_merge)
    assert_same_rows(
        collect_rows(
            lake.latest("advisory_store_merge")
            .read_table(MERGED_STORE_PATH)
            .drop("action")
        ),
        merged,
    )
    counts = lake.report("advisory_store_merge", "counts")
    assert len(counts) == 3 and all(
        count["inserted"] == 0 and count["skipped"] > 0 for count in counts
    )


def test_ingests_cve_records_from_directory_tree(lake):
    write_file(
        lake.data / "cve_files/2025/0xxx/CVE-2025-1.json",
        make_cve_file(1, "CVE-2025-1", "old", 0)["body"],
    )
    write_file(
        lake.data / "cve_files/2025/1xxx/CVE-2025-1.json",
        make_cve_file(1, "CVE-2025-1", "new", 0)["body"],
    )
    os.utime(lake.data / "cve_files/2025/0xxx/CVE-2025-1.json", (0, 0))
    write_file(lake.data / "cve_files/2025/0xxx/CVE-2025-2.json", "{\n}")
    write_file(lake.data / "cve_files/2025/0xxx/CVE-2025-3.json", b"\xff\xfe")
    write_file(lake.data / "cve_files/2025/notes.json", "{}")
    descriptions = {row["cve_id"]: row["description"] for row in lake.rows(cve_ingest)}
    assert descriptions == {"CVE-2025-1": "new", "CVE-2025-2": ""}
    assert [row["problem"] for row in lake.report("cve_ingest", "quarantine")] == [
        "unreadable"
    ]


def test_ingests_raw_feed_pages(lake):
    item = {
        "id": "CVE-2025-1",
        "vulnStatus": "Analyzed",
        "metrics": {"cvssMetricV2": [{"cvssData": {"baseScore": 7}}]},
    }
    write_file(
        lake.data / "nvd_pages/page-0.json",
        json.dumps({"vulnerabilities": [{"cve": item}, {"cve": {}}]}, indent=1),
    )
    rated_advisory = {
        "ghsa_id": "GHSA-1",
        "severity": "low",
        "references": ["https://example.org"],
    }
    advisories = [rated_advisory, {"ghsa_id": "GHSA-2"}]
    write_file(lake.data / "ghsa_feed/page-0.json", json.dumps(advisories))
    assert [(row["severity"], row["vuln_status"]) for row in lake.rows(nvd_ingest)] == [
        ("HIGH", "Analyzed")
    ]
    assert [row["problem"] for row in lake.report("nvd_ingest", "quarantine")] == [
        "missing id"
    ]
    actual = sorted(
        (row["severity"], row["ref_urls"]) for row in lake.rows(ghsa_ingest)
    )
    assert actual == [("LOW", ["https://example.org"]), ("UNKNOWN", [])]


@pytest.mark.parametrize(
    ("job", "folder", "page"),
    [
        (nvd_ingest, "nvd_pages", {"vulnerabilities": [{"cve": {"id": "CVE-2025-1"}}]}),
        (ghsa_ingest, "ghsa_feed", [{"ghsa_id": "GHSA-1"}]),
    ],
)
def test_truncated_page_is_counted_and_quarantined(lake, job, folder, page):
    # Synthetic page, deliberately corrupted.
    truncated = json.dumps(page)[:-4]
    write_file(lake.data / folder / "good.json", json.dumps(page))
    write_file(lake.data / folder / "cut.json", truncated)
    assert len(lake.rows(job)) == 1
    assert lake.report(job.__name__, "counts") == [{"processed": 1, "skipped": 1}]
    quarantined = [
        (row["problem"], row["unparsed"])
        for row in lake.report(job.__name__, "quarantine")
    ]
    assert quarantined == [("malformed page", truncated)]


@pytest.mark.parametrize(
    "job",
    [
        source_tree_load,
        ci_rule_scan,
        ci_quality_gate,
        balanced_rule_cascade,
        repository_mining,
    ],
)
def test_scan_reads_only_matching_files_exactly_once(lake, tmp_path, monkeypatch, job):
    for path in (
        "app.py",
        "lib/util.js",
        ".git/objects/pack",
        "logo.png",
        "node_modules/left/README.md",
    ):
        write_file(lake.data / "source_files/shop/web" / path, "")
    log_path = str(tmp_path / "opened")

    def fake_read_content(filesystem, path):
        with open(log_path, "a") as log_file:
            log_file.write(path.rpartition("/")[2] + "\n")
        return b"def evaluate(text):\n    result = eval(text)\n    print(result)\n    return result\n"

    monkeypatch.setattr(file_tree, "_content", fake_read_content)
    assert lake.rows(job)
    assert sorted(Path(log_path).read_text().split()) == ["app.py", "util.js"]


def test_loads_source_files_from_checkouts(lake):
    checkout = lake.data / "source_files/shop/web"
    for path, content in {
        "app/my views.py": "a\r\nb",
        "app/__init__.py": "x",
        "app/empty.py": "",
        ".ci/run.py": "y",
        "old.js": b"caf\xe9",
        "venv/lib.py": "z",
        "main.c": "int a;",
    }.items():
        write_file(checkout / path, content)
    (checkout / "loop").symlink_to(checkout)
    actual = {
        row["file_path"]: (row["repo"], row["status"], row["text"])
        for row in lake.rows(source_tree_load)
    }
    assert actual == {
        "app/my views.py": ("shop/web", "ok", "a\nb"),
        "app/__init__.py": ("shop/web", "ok", "x"),
        "app/empty.py": ("shop/web", "ok", ""),
        ".ci/run.py": ("shop/web", "ok", "y"),
        "old.js": ("shop/web", "repaired", "caf"),
    }
    assert [
        row["file_path"] for row in lake.rows(source_tree_load, extensions=[".c"])
    ] == ["main.c"]


def test_jsonl_line_order_is_preserved_across_partitions(supplied, lake):
    lines = sorted(supplied.table("function_lines"), key=lambda row: row["line_id"])
    write_file(
        lake.data / "function_lines.jsonl", "\n".join(row["line"] for row in lines)
    )
    small_partition_lake = LakeHarness(lake.spark.newSession(), lake.data, lake.output)
    small_partition_lake.spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    loaded = small_partition_lake.rows(function_corpus_load)
    actual = [
        {**row, "line_id": lines[row["line_id"] - 1]["line_id"]} for row in loaded
    ]
    assert_same_rows(actual, supplied.rows(function_corpus_load))
    (counts,) = lake.report("function_corpus_load", "counts")
    assert sum(counts.values()) == sum(bool(row["line"].strip()) for row in lines)
    assert (
        counts["malformed"]
        == len(lake.report("function_corpus_load", "quarantine"))
        > 0
    )


def test_fix_records_round_trip_through_csv(supplied, lake):
    records = sorted(supplied.table("fix_records"), key=lambda row: row["record_id"])
    with open(lake.data / "fix_records.csv", "w", newline="") as file:
        writer = csv.DictWriter(
            file, ["vul", "summary", "func_before", "cwe_id"], extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(records)
    extracted = lake.rows(fix_function_extract)
    actual = [
        {**row, "record_id": records[row["record_id"] - 1]["record_id"]}
        for row in extracted
    ]
    assert_same_rows(actual, supplied.rows(fix_function_extract))


def test_rejects_fix_records_without_code_column(lake):
    write_file(lake.data / "fix_records.csv", "cve_id,vul\nCVE-2025-1,1\n")
    with pytest.raises(InputError, match="lack func_before"):
        lake.run(fix_function_extract)


def test_reads_findings_from_json(supplied, lake):
    Workspace(lake.spark, supplied.data).table("scan_findings").write.json(
        str(lake.data / "scan_findings.json")
    )
    lake.put("cwe_catalog", supplied.table("cwe_catalog"))
    assert_same_rows(
        lake.rows(findings_report), supplied.specified_rows("findings_report")
    )
    sort_keys = [
        (finding["scan_id"], finding["place"])
        for finding in lake.report("findings_report", "findings")
    ]
    assert sort_keys == sorted(sort_keys)


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(InputError, match="cve_files is missing"):
        lake.run(cve_ingest)
