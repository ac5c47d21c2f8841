"""Build training samples from labelled C functions and fix commit records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, when

from vulnlake.functions.columns import alias_columns, evaluate_once
from vulnlake.functions.documents import parse_json_object, json_parse_error
from vulnlake.functions.taxonomy import SAFE, UNKNOWN_CWE, extract_cwe_id, is_cwe
from vulnlake.functions.text import has_content, coalesce_text
from vulnlake.operators.sampling import balance_classes
from vulnlake.sources.schemas import LABELLED_FUNCTION_SCHEMA

# Minimum lengths in characters; shorter texts carry too little signal for training.
MIN_FUNCTION_LENGTH = 50
MIN_FIXED_FUNCTION_LENGTH = 51
MIN_SUMMARY_LENGTH = 101

_TOO_SHORT = "too short"


def parse_function_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank JSON line into a candidate sample, with any rejection reason in `problem`."""
    line, function = col("line"), col("function")
    is_vulnerable = function["target"].eqNullSafe(1.0)
    length_error = when(
        length(coalesce_text(function["func"])) < MIN_FUNCTION_LENGTH, _TOO_SHORT
    )
    fields = {
        "code": function["func"],
        "label": when(
            is_vulnerable, extract_cwe_id(function["cwe"], r"(\d+)")
        ).otherwise(SAFE),
        "project": coalesce_text(function["project"]),
        "vulnerable": is_vulnerable,
        "problem": coalesce(json_parse_error(line, function), length_error),
        "malformed_line": when(function.isNull(), line),
    }
    parsed_df = lines_df.filter(has_content(line)).withColumn(
        "function", evaluate_once(parse_json_object(line, LABELLED_FUNCTION_SCHEMA))
    )
    return parsed_df.select("line_id", *alias_columns(fields))


def select_function_samples(parsed_df: DataFrame) -> DataFrame:
    """Return the valid samples from the output of `parse_function_lines`."""
    return parsed_df.filter(col("problem").isNull()).select(
        "line_id", "code", "label", "project", "vulnerable"
    )


def select_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that `parse_function_lines` could not parse as JSON objects, each with its `problem`."""
    return parsed_df.select(
        "line_id", col("malformed_line").alias("line"), "problem"
    ).dropna()


def count_load_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Aggregate the output of `parse_function_lines` into one row of counts covering every non-blank line."""
    is_valid = col("problem").isNull()
    is_vulnerable = col("vulnerable")
    return parsed_df.agg(
        count_if(is_valid & is_vulnerable).alias("vulnerable"),
        count_if(is_valid & ~is_vulnerable).alias("safe"),
        count_if(col("problem") == _TOO_SHORT).alias("too_short"),
        count("malformed_line").alias("malformed"),
    )


def extract_summary_samples(fix_records_df: DataFrame) -> DataFrame:
    """Convert sufficiently long summaries to samples. Each describes a vulnerability, so all are marked vulnerable."""
    return fix_records_df.filter(length("summary") >= MIN_SUMMARY_LENGTH).select(
        "record_id",
        col("summary").alias("code"),
        extract_cwe_id(col("cwe_id"), r"CWE-(\d+)").alias("label"),
        lit(True).alias("vulnerable"),
    )


def extract_pre_fix_samples(fix_records_df: DataFrame) -> DataFrame:
    """Return the pre-fix version of each modified function that is labelled as vulnerable or safe."""
    code = col("func_before")
    cwe_id = col("cwe_id")
    is_vulnerable = col("vul") == "1"
    label = (
        when(~is_vulnerable, SAFE).when(is_cwe(cwe_id), cwe_id).otherwise(UNKNOWN_CWE)
    )
    labelled_df = fix_records_df.filter(
        col("vul").isin("0", "1") & (length(code) >= MIN_FIXED_FUNCTION_LENGTH)
    )
    return labelled_df.select(
        "record_id",
        code.alias("code"),
        label.alias("label"),
        is_vulnerable.alias("vulnerable"),
    )


def build_balanced_corpus(
    functions_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Return equal numbers of vulnerable and safe samples, preferring function samples over summary samples."""

    def tag_with_origin(samples_df: DataFrame, origin: str, id_col: str) -> DataFrame:
        origin_cols = {"origin": lit(origin), "origin_id": col(id_col)}
        return samples_df.select(
            *alias_columns(origin_cols), "code", "label", "vulnerable"
        )

    combined_df = tag_with_origin(functions_df, "functions", "line_id").union(
        tag_with_origin(summaries_df, "summaries", "record_id")
    )
    return balance_classes(
        combined_df, "vulnerable", ["origin", "origin_id"], slice_on="origin_id"
    )
