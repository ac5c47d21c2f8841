"""Training sets mined from `source_files`, labelled by rules instead of manual annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from vulnlake.functions.code_features import indicator_features
from vulnlake.functions.columns import alias_columns, evaluate_once
from vulnlake.functions.java_syntax import parse_java_syntax
from vulnlake.functions.patterns import prepare_searchable_text
from vulnlake.functions.taxonomy import SAFE
from vulnlake.ml.scaling import feature_array
from vulnlake.operators.counting import count_by
from vulnlake.operators.mining import is_minable, java_windows, mined_samples
from vulnlake.operators.source_trees import unreadable
from vulnlake.sources.workspace import Workspace


def repository_mining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract samples from each repository's production code and label them with the web CWE rules.

    Only files in the repository's declared language are used; tests and examples are excluded. Java and
    Python are split into top-level blocks, other languages into 60-line windows with 50% overlap.

    Output: `samples` with repository, path and language; `totals`; `by_cwe`; `unreadable` files.
    Result: one row per chunk and detected CWE, or a single SAFE row for a chunk with no matches.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    files = workspace.reusable_sources(is_minable())
    is_vulnerable = col("label") != SAFE
    with workspace.publish("repository_mining") as folder:
        samples = folder.write_table("samples", mined_samples(files))
        folder.write_reports(
            totals=samples.agg(
                count_if(is_vulnerable).alias("vulnerable"),
                count_if(~is_vulnerable).alias("safe"),
            ),
            by_cwe=count_by(samples.filter(is_vulnerable), "label", name="samples"),
            unreadable=unreadable(files),
        )
    return samples.drop("file_path", "language")


def mined_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a feature vector per mined chunk: nine Java syntax counts, three size metrics and 22 weakness indicators.

    Every chunk is parsed as a complete Java file regardless of language; syntax counts are 0 if `parsed` is false.

    Output: the `features` table; `feature_names.json`, in vector order; the `by_label` counts.
    Result: one row per row of `repository_mining`, with its 34 unscaled features ordered by name.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    samples, code = prepare_searchable_text(
        mined_samples(workspace.table("source_files", spread=True))
    )
    samples = samples.withColumn("syntax", evaluate_once(parse_java_syntax(code.text)))
    _, *count_fields = samples.schema["syntax"].dataType.names
    features = {
        **indicator_features(code),
        **{name: col("syntax")[name] for name in count_fields},
    }
    vector = feature_array({name: features[name] for name in sorted(features)}).alias(
        "features"
    )
    with workspace.publish("mined_feature_matrix") as folder:
        features_df = folder.write_table(
            "features",
            samples.select("file_id", "line_start", "label", "syntax.parsed", vector),
        )
        folder.write_document("feature_names.json", sorted(features))
        folder.write_reports(by_label=count_by(features_df, "label", name="samples"))
    return features_df


def java_dataset_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a balanced dataset of 60-line Java windows, each labelled with the first CWE detected in its file.

    Keeps all windows from vulnerable files and an equal number from safe files, taken in file order.

    Output: `windows` with their indicator features; `counts` per label.
    Result: one row per selected window.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    windows = java_windows(workspace.table("source_files", spread=True))
    searchable_df, code = prepare_searchable_text(windows)
    with workspace.publish("java_dataset_build") as folder:
        dataset = folder.write_table(
            "windows",
            searchable_df.select(
                *windows.columns, *alias_columns(indicator_features(code))
            ),
        )
        folder.write_reports(counts=count_by(dataset, "label", name="windows"))
    return dataset.select(*windows.columns)
