"""Filtering source files and decoding them to normalised text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length

from vulnlake.functions.columns import evaluate_once, case_when
from vulnlake.functions.text import (
    contains_any,
    decode_dropping_invalid,
    ends_with_any,
    line_count,
    normalise_newlines,
)
from vulnlake.operators.ranking import newest

# File extensions by scan type.
SCANNABLE_EXTENSIONS = (".py", ".js", ".java", ".php", ".rb", ".go", ".txt", ".md")
WEB_EXTENSIONS = (".py", ".js", ".java", ".php")
SERVER_EXTENSIONS = (*WEB_EXTENSIONS, ".rb", ".go")
C_EXTENSIONS = (".c", ".cpp", ".cc", ".h")
# File extensions by a repository's declared language.
LANGUAGE_EXTENSIONS = {
    "java": (".java",),
    "python": (".py",),
    "javascript": (".js",),
    "php": (".php",),
    "csharp": (".cs",),
    "c": (".c",),
    "cpp": (".cpp", ".cc"),
}
# Path substrings that identify installed dependencies or generated code.
DEPENDENCY_DIRS = ("venv", "node_modules", "__pycache__")


def is_readable() -> Column:
    """Check whether the file has text content or raw bytes."""
    return col("content").isNotNull() | col("raw_bytes").isNotNull()


def is_scannable(extensions: Sequence[str] = SCANNABLE_EXTENSIONS) -> Column:
    """Check whether the file has one of the extensions and is outside dependency and version-control directories."""
    path = col("file_path")
    return ends_with_any(path, extensions) & ~contains_any(
        path, (*DEPENDENCY_DIRS, ".git")
    )


def file_text() -> Column:
    """Return the file's text with LF line endings and invalid UTF-8 bytes dropped, or null if unreadable."""
    return normalise_newlines(
        coalesce("content", decode_dropping_invalid(col("raw_bytes")))
    )


def texts(
    files_df: DataFrame,
    extensions: Sequence[str] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the id, repository, path and `text` of each readable file, optionally filtered by extension."""
    if extensions is not None:
        files_df = files_df.filter(ends_with_any(col("file_path"), extensions))
    text = evaluate_once(file_text()).alias("text")
    return files_df.filter(is_readable()).select(
        "file_id", "repo", "file_path", *extra_columns, text
    )


def unreadable(files_df: DataFrame) -> DataFrame:
    """Return the unreadable files, so jobs can report them instead of silently skipping them."""
    return files_df.filter(~is_readable()).select("file_id", "repo", "file_path")


def list_scannable_files(
    files_df: DataFrame, extensions: Sequence[str] = SCANNABLE_EXTENSIONS
) -> DataFrame:
    """Return each scannable file with its extension, decoding status, text and size."""
    decoded_df = files_df.filter(is_scannable(extensions)).withColumn(
        "text", file_text()
    )
    text = col("text")
    return decoded_df.select(
        "file_id",
        "repo",
        "file_path",
        case_when(
            (col("file_path").endswith(extension), extension)
            for extension in extensions
        ).alias("extension"),
        case_when(
            [(col("content").isNotNull(), "ok"), (is_readable(), "repaired")],
            "unreadable",
        ).alias("status"),
        text,
        length(text).alias("chars"),
        line_count(text).alias("line_count"),
    )


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the most recently committed version of each path, regardless of arrival order."""
    return newest(versions_df, ["repo", "file_path"], ["committed_at", "file_id"])
