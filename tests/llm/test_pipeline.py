"""End-to-end test of the corpus pipeline with injected bad rows, and empty-input tests for every job."""

import hashlib
import json

import corpus_pipeline
from tests.llm.support import documents, kept, random_text
from tests.support import collect_rows
from vulnlake.cli import get_module_jobs
from vulnlake.llm import jobs

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}
JOBS = [
    job for job in get_module_jobs(jobs).values() if job.__module__ == jobs.__name__
]


def put(lake, table_name, rows):
    lake.spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
        str(lake.data / f"{table_name}.parquet")
    )


def test_each_stage_drops_only_its_injected_rows(lake):
    clean = [(doc_id, random_text(doc_id, 60)) for doc_id in range(100)]
    clean += [
        (None, random_text(200, 60)),
        (201, None),
        (202, random_text(202, 30_000)),
    ]
    # The insult "blockhead" marks the synthetic toxic documents.
    injected_by_stage = {
        "toxicity": [
            (
                doc_id,
                f"{random_text(doc_id, 30)} blockhead {random_text(doc_id + 500, 9)}",
            )
            for doc_id in range(300, 330)
        ],
        "exact_dedup": [(400, clean[1][1].replace(" ", "\n ")), clean[2], (402, "")],
        "near_dedup": [(500, f"{clean[3][1]} and more"), (501, clean[-1][1][50:])],
        "decontamination": [(600, f"{random_text(600, 40)} {random_text(700, 30)}")],
    }
    remaining = clean + [row for rows in injected_by_stage.values() for row in rows]
    documents(lake.spark, remaining).write.parquet(str(lake.data / "documents.parquet"))
    put(
        lake,
        "labels",
        [(doc_id, int(doc_id >= 300)) for doc_id in (*range(90), *range(300, 320))],
    )
    put(lake, "benchmark", [(1, random_text(700, 30))])
    encoded = collect_rows(
        corpus_pipeline.run(lake.spark, str(lake.data), str(lake.output))
    )
    for stage, dropped in injected_by_stage.items():
        for row in dropped:
            remaining.remove(row)
        (stage_path,) = lake.output.glob(f"corpus_pipeline/*/{stage}")
        assert kept(lake.spark.read.parquet(str(stage_path))) == sorted(
            remaining, key=repr
        ), stage
    expected_digests = {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in clean
    }
    assert {row["doc_id"]: row["decoded_sha256"] for row in encoded} == expected_digests
    assert all(len(row["token_ids"]) == row["n_tokens"] for row in encoded)
    (report_path,) = lake.output.glob("corpus_pipeline/*/rows.json")
    assert list(json.loads(report_path.read_text()).values()) == [
        139,
        109,
        106,
        104,
        103,
        103,
    ]


def test_empty_tables_produce_empty_results(lake):
    for table_name in SCHEMAS:
        put(lake, table_name, [])
    assert len(JOBS) == 10
    for job in (*JOBS, corpus_pipeline.run):
        assert lake.rows(job) == [], job.__name__
