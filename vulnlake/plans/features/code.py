"""Feature tables for code. All jobs except `java_syntax_features` read `code_samples`; null code is treated as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vulnlake.functions import code_features
from vulnlake.functions.columns import alias_columns, evaluate_once
from vulnlake.functions.java_syntax import parse_java_syntax
from vulnlake.functions.patterns import SearchableText, prepare_searchable_text
from vulnlake.functions.text import coalesce_text
from vulnlake.ml.tfidf import MAX_TERMS, Analyzer, Vocabulary
from vulnlake.operators.source_trees import file_text
from vulnlake.sources.workspace import Workspace


def load_searchable_samples(workspace: Workspace) -> tuple[DataFrame, SearchableText]:
    """Load all labelled snippets and prepare their code for pattern matching."""
    return prepare_searchable_text(
        workspace.table("code_samples", spread=True).withColumn(
            "code", coalesce_text("code")
        )
    )


def _extract_sample_features(
    workspace: Workspace, extractor: Callable[[SearchableText], dict[str, Column]]
) -> DataFrame:
    samples, code = load_searchable_samples(workspace)
    return samples.select("sample_id", *alias_columns(extractor(code)))


def code_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 size, syntax and security-keyword counts used to train the two-stage models.

    Result: one row per snippet.
    """
    return _extract_sample_features(
        Workspace(spark, data_dir), code_features.keyword_counts
    )


def code_indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the three size metrics and 22 weakness indicators used to train the C and Java models.

    Result: one row per snippet; indicators are 1 or 0.
    """
    return _extract_sample_features(
        Workspace(spark, data_dir), code_features.indicator_features
    )


def code_flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the three size metrics and 13 risk flags used to train the snippet detectors.

    Result: one row per snippet; flags are 1 or 0.
    """
    return _extract_sample_features(
        Workspace(spark, data_dir), code_features.flag_features
    )


def code_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the keyword-topic, punctuation and string-handling features used to train the segment models.

    Result: one row per snippet.
    """
    return _extract_sample_features(
        Workspace(spark, data_dir), code_features.category_features
    )


def _compute_code_tfidf(
    workspace: Workspace, job_name: str, analyzer: Analyzer, max_terms: int
) -> DataFrame:
    samples = workspace.table("code_samples", spread=True)
    code = col("code")
    vocabulary = Vocabulary.fit(samples, code, analyzer, max_terms)
    with workspace.publish(job_name) as folder:
        vocabulary.save(folder)
    return vocabulary.term_rows(samples, "sample_id", code)


def code_char_tfidf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_n: int = 2,
    max_n: int = 5,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Compute TF-IDF weights for each snippet's character n-grams, which need no language-specific tokenizer.

    Output: `vocabulary.json` with the terms and their document frequencies, for vectorising new code.
    Result: one row per snippet and vocabulary term in it.
    """
    analyzer = Analyzer("character", min_n, max_n)
    return _compute_code_tfidf(
        Workspace(spark, data_dir, output_dir), "code_char_tfidf", analyzer, max_terms
    )


def code_word_char_tfidf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_n: int = 1,
    max_n: int = 3,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Compute TF-IDF weights for each snippet's character n-grams within word boundaries, ignoring formatting.

    Output: `vocabulary.json` with the terms and their document frequencies, for vectorising new code.
    Result: one row per snippet and vocabulary term in it.
    """
    analyzer = Analyzer("character_in_word", min_n, max_n)
    return _compute_code_tfidf(
        Workspace(spark, data_dir, output_dir),
        "code_word_char_tfidf",
        analyzer,
        max_terms,
    )


def java_syntax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the methods, classes, branches, loops, try blocks and calls in each Java file.

    Comments and literals are ignored. A file that is unreadable or fails the Java structure checks has
    `parsed` set to false and zero counts; see `functions.java_syntax` for the checks.

    Input: `source_files`.
    Result: one row per .java file.
    """
    files = (
        Workspace(spark, data_dir)
        .table("source_files", spread=True)
        .filter(col("file_path").endswith(".java"))
    )
    parsed = files.withColumn("syntax", evaluate_once(parse_java_syntax(file_text())))
    return parsed.select("file_id", "repo", "file_path", "syntax.*")
