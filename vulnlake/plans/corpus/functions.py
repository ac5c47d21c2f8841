"""Jobs that build training samples from labelled C functions and fix commit records.

A sample has `code`, a boolean `vulnerable`, and a `label`: SAFE, a CWE id, or CWE-Unknown.
Samples are not deduplicated, even when identical texts have conflicting labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, sort_array

from vulnlake.operators import corpus
from vulnlake.operators.counting import count_by
from vulnlake.operators.sampling import add_label_counts
from vulnlake.session import checkpoint_to_shared_dir
from vulnlake.sources.workspace import Workspace


def _load_function_lines(workspace: Workspace) -> DataFrame:
    return checkpoint_to_shared_dir(
        corpus.parse_function_lines(workspace.table("function_lines"))
    )


def balanced_corpus(workspace: Workspace) -> DataFrame:
    """Build a corpus with equal vulnerable and safe counts from labelled functions and vulnerability summaries."""
    functions_df = corpus.select_function_samples(_load_function_lines(workspace))
    return corpus.build_balanced_corpus(
        functions_df, corpus.extract_summary_samples(workspace.table("fix_records"))
    )


def _save_samples(
    workspace: Workspace, job_name: str, samples_df: DataFrame
) -> DataFrame:
    with workspace.publish(job_name) as output:
        saved_df = output.write_table("samples", samples_df)
        output.write_reports(
            counts=count_by(saved_df, "vulnerable", "label", name="samples")
        )
    return saved_df


def function_corpus_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse labelled C functions from JSON Lines into cleaned samples.

    Input: `function_lines`.
    Output: `quarantine` for lines that are not JSON objects; `counts` that account for every non-blank line.
    Result: one row per function of at least 50 characters.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    parsed_df = _load_function_lines(workspace)
    with workspace.publish("function_corpus_load") as output:
        output.write_reports(
            quarantine=corpus.select_malformed_lines(parsed_df),
            counts=corpus.count_load_outcomes(parsed_df),
        )
    return corpus.select_function_samples(parsed_df)


def function_corpus_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine labelled functions and vulnerability summaries into one class-balanced corpus.

    Vulnerable functions are scarce, so summaries of fixed vulnerabilities are appended as additional
    vulnerable samples. The majority class is then downsampled to the minority class size, in input order.

    Input: `function_lines`, `fix_records`.
    Output: `samples`, `totals` and `labels`; each run supersedes the previous corpus.
    Result: one row per sample, with its position in its class and its label's row count.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with workspace.publish("function_corpus_build") as output:
        samples_df = output.write_table("samples", balanced_corpus(workspace))
        totals_df = samples_df.agg(
            count("*").alias("samples"),
            count_if("vulnerable").alias("vulnerable"),
            count_if(~col("vulnerable")).alias("safe"),
            sort_array(collect_set("origin")).alias("sources"),
        )
        output.write_reports(
            totals=totals_df, labels=count_by(samples_df, "label", name="samples")
        )
    return add_label_counts(samples_df)


def fix_function_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the pre-fix version of each function from fix commit records as samples.

    Raises `InputError` if the `func_before` or `vul` column is missing.

    Input: `fix_records`.
    Output: `samples` and their `counts` per class.
    Result: one row per record with a valid `vul` flag and more than 50 characters of code.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    samples_df = corpus.extract_pre_fix_samples(workspace.table("fix_records"))
    return _save_samples(workspace, "fix_function_extract", samples_df)


def fix_summary_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract vulnerability summaries from fix commit records as samples, with normalised CWE ids.

    Input: `fix_records`.
    Output: `samples` and their `counts` per class.
    Result: one row per record whose summary has more than 100 characters.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return _save_samples(
        workspace,
        "fix_summary_extract",
        corpus.extract_summary_samples(workspace.table("fix_records")),
    )
