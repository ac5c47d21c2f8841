"""Scanning C and C++ repositories with the trained detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from vulnlake.functions.patterns import prepare_searchable_text
from vulnlake.functions.text import ends_with_any
from vulnlake.functions.weakness_rules import c_weaknesses
from vulnlake.operators import chunking
from vulnlake.operators.counting import count_by
from vulnlake.operators.repositories import scan_statistics
from vulnlake.operators.source_trees import C_EXTENSIONS, texts, unreadable
from vulnlake.plans.training.corpora import saved_c_detector
from vulnlake.sources.workspace import Workspace


def c_repository_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 0.65,
) -> DataFrame:
    """Score every C chunk with the best detector from `c_detector_training`, and assign CWEs using rules.

    The detector is trained first if none is saved. A chunk is a finding if its score exceeds `threshold`.

    Input: `source_files`.
    Output: the `chunks` table; the `findings` with the model name; their counts `by_repo`,
    `by_file` and `by_cwe`; the `unreadable` files.
    Result: one row per chunk of `c_chunks`, whether or not it is a finding.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    detector = saved_c_detector(workspace)
    files_df = workspace.reusable_sources(ends_with_any(col("file_path"), C_EXTENSIONS))
    functions_df = chunking.with_snippets(
        chunking.cut(texts(files_df), chunking.c_functions)
    )
    scored_df, code = prepare_searchable_text(
        detector.detect(functions_df, "confidence")
    )
    verdict_cols = {
        "probable_cwes": c_weaknesses(code),
        "is_finding": col("confidence") > threshold,
    }
    classified_df = scored_df.withColumns(verdict_cols).select(
        "file_id",
        "chunk_index",
        "repo",
        "file_path",
        "line_start",
        "line_end",
        "probable_cwes",
        "snippet",
        "confidence",
        "is_finding",
    )
    with workspace.publish("c_repository_scan") as folder:
        chunks_df = folder.write_table("chunks", classified_df)
        findings_df = chunks_df.filter("is_finding").drop("is_finding")
        counts_by_file_df = count_by(findings_df, "repo", "file_id", "file_path")
        counts_by_cwe_df = count_by(
            findings_df.withColumn("cwe_id", explode("probable_cwes")), "repo", "cwe_id"
        )
        folder.write_reports(
            findings=findings_df.withColumn("model", lit(detector.name)),
            by_repo=scan_statistics(files_df, counts_by_file_df, counts_by_cwe_df),
            by_file=counts_by_file_df,
            by_cwe=counts_by_cwe_df,
            unreadable=unreadable(files_df),
        )
    return chunks_df.drop("file_path")
