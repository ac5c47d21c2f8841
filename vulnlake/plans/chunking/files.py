"""Jobs that load source trees and apply each chunking strategy used by the scanners and miners.

All of these jobs read `source_files` and process every version or copy of a file separately. Line
endings are normalised first, line numbers are 1-based, and unreadable files produce no chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from vulnlake.functions.text import contains_any
from vulnlake.operators import chunking, source_trees
from vulnlake.operators.source_trees import (
    C_EXTENSIONS,
    DEPENDENCY_DIRS,
    SCANNABLE_EXTENSIONS,
    SERVER_EXTENSIONS,
)
from vulnlake.session import checkpoint_to_shared_dir
from vulnlake.sources.workspace import Workspace

_SPAN_COLUMNS = ("file_id", "line_start", "line_end")


def chunk_source_files(
    workspace: Workspace,
    chunker: chunking.Chunker,
    extensions: Sequence[str] | None = None,
) -> DataFrame:
    """Chunk the source files, optionally filtered by extension. Each chunk has its file's id, repo and path."""
    return chunking.cut(
        source_trees.texts(workspace.table("source_files", spread=True), extensions),
        chunker,
    )


def chunk_first_party_functions(workspace: Workspace) -> DataFrame:
    """Split server code into function chunks, excluding dependency directories."""
    chunks_df = chunk_source_files(workspace, chunking.def_functions, SERVER_EXTENSIONS)
    return chunks_df.filter(~contains_any(col("file_path"), DEPENDENCY_DIRS))


def source_tree_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    extensions: Sequence[str] = SCANNABLE_EXTENSIONS,
) -> DataFrame:
    """Select the files to scan and decode each to normalised text.

    Dependency and version-control directories are skipped. Files decoded from raw bytes have any
    invalid UTF-8 dropped and get the `status` 'repaired'.

    Output: `unreadable`, the selected files that have no text.
    Result: one row per selected file, with its text and size.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    files_df = checkpoint_to_shared_dir(
        source_trees.list_scannable_files(workspace.table("source_files"), extensions)
    )
    with workspace.publish("source_tree_load") as output:
        output.write_reports(
            unreadable=files_df.filter(isnull("text")).select(
                "file_id", "repo", "file_path"
            )
        )
    return files_df


def line_windows(
    spark: SparkSession, data_dir: str, *, size: int = 30, step: int = 15
) -> DataFrame:
    """Split every source file into sliding windows of lines, which overlap to catch vulnerabilities at a boundary.

    Result: one row per non-blank window; the last windows of a file may be shorter than `size`.
    """
    return chunk_source_files(
        Workspace(spark, data_dir), chunking.line_windows(size, step)
    ).select(*_SPAN_COLUMNS, "code")


def c_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split C and C++ files into functions, falling back to 70-line windows if fewer than four are found.

    Result: one row per chunk of at least 50 characters. Dropping shorter chunks leaves gaps in `chunk_index`.
    """
    chunks_df = chunk_source_files(
        Workspace(spark, data_dir), chunking.c_functions, C_EXTENSIONS
    )
    return chunks_df.select(
        "file_id", "chunk_index", "kind", "line_start", "line_end", "code"
    )


def c_chunk_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a short snippet from each C chunk for reports, skipping leading comments and includes.

    Result: one row per chunk of `c_chunks`, with the snippet and its starting line number in the file.
    """
    chunks_df = chunk_source_files(
        Workspace(spark, data_dir), chunking.c_functions, C_EXTENSIONS
    )
    return chunking.with_snippets(chunks_df).select(
        "file_id", "chunk_index", "snippet_line", "snippet"
    )


def function_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split first-party server code into `def` functions, falling back to five-line groups if there are none.

    Result: one row per chunk of at least 20 characters. Dropping shorter chunks leaves gaps in `chunk_index`.
    """
    chunks_df = chunk_first_party_functions(Workspace(spark, data_dir))
    return chunks_df.select("file_id", "chunk_index", "kind", "line_start", "code")


def marker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split source files in any language at lines that mark a function, route or class.

    Result: one row per segment. Segments do not overlap, and every readable file has at least one.
    """
    return chunk_source_files(
        Workspace(spark, data_dir), chunking.marker_segments
    ).select(*_SPAN_COLUMNS, "code")


def declaration_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split server code at declarations, falling back to eight-line windows if the segments are too few or too long.

    Result: one row per chunk; all chunks of a file have the same `kind`.
    """
    chunks_df = chunk_source_files(
        Workspace(spark, data_dir), chunking.declaration_segments, SERVER_EXTENSIONS
    )
    return chunks_df.select(*_SPAN_COLUMNS, "kind", "code")


def java_brace_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Java files into top-level blocks with balanced braces.

    Braces in strings and comments are also counted, so a file whose braces never balance produces no blocks.

    Result: one row per block.
    """
    return chunk_source_files(
        Workspace(spark, data_dir), chunking.brace_blocks, [".java"]
    ).select(*_SPAN_COLUMNS, "code")


def python_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Python files into top-level functions and classes based on indentation.

    Result: one row per block, including the code before the first definition and blank blocks.
    """
    return chunk_source_files(
        Workspace(spark, data_dir), chunking.indented_blocks, [".py"]
    ).select(*_SPAN_COLUMNS, "code")
