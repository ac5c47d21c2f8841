"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage except the last is a filter that leaves all columns unchanged. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vulnlake.llm.byte_pairs import BytePairCodec
from vulnlake.llm.decontamination import drop_contaminated
from vulnlake.llm.exact_duplicates import drop_duplicates
from vulnlake.llm.jobs import BYTE_PAIR_RANKS_FILE
from vulnlake.llm.near_duplicates import drop_near_duplicates
from vulnlake.llm.pieces import resolve_vocabulary_path
from vulnlake.llm.tables import limit_arrow_batch_bytes, held_out, read_table
from vulnlake.llm.toxicity import ToxicityModel
from vulnlake.session import get_shared_dir
from vulnlake.sources.folders import Folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keeps all rows if no label is toxic."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return ToxicityModel.fit(
        read_table(spark, sf_dir, "documents", spread=True), train_labels
    ).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest doc_id (nulls last)."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id per near-duplicate cluster (Jaccard >= 0.75 on five-word shingles)."""
    limit_arrow_batch_bytes(spark)
    return drop_near_duplicates(docs, words=5, similarity=0.75)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Keeps all rows if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, token_ids, their count and digest, and the digest of the decoded text."""
    limit_arrow_batch_bytes(spark)
    codec = BytePairCodec(spark, resolve_vocabulary_path(BYTE_PAIR_RANKS_FILE))
    encoded_df = docs.select(
        "doc_id", codec.audit(codec.encode("text"), keep_ids=True).alias("encoded")
    )
    return encoded_df.select("doc_id", "encoded.*")


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each to a new directory under `output_dir` (default: shared directory).

    The input row count and each stage's output row count are written to `rows.json` alongside the stage outputs.
    """
    run_dir = (
        Folder(spark, output_dir or get_shared_dir(spark))
        / "corpus_pipeline"
        / uuid.uuid4().hex
    )
    docs = read_table(spark, sf_dir, "documents", spread=True)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        docs = run_dir.write_table(name, stage(spark, docs, sf_dir))
        row_counts[name] = docs.count()
    run_dir.write_document("rows.json", row_counts)
    return docs
