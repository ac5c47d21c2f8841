"""Readers that map raw downloads and repository checkouts to the input table schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from vulnlake.errors import InputError
from vulnlake.functions.columns import case_when
from vulnlake.functions.text import ends_with_any
from vulnlake.operators.feeds import UNPARSED
from vulnlake.operators.source_trees import LANGUAGE_EXTENSIONS
from vulnlake.session import checkpoint_to_shared_dir
from vulnlake.sources import schemas
from vulnlake.sources.file_tree import read_file_content, list_tree
from vulnlake.sources.folders import Folder

REQUIRED_FIX_FIELDS = ("func_before", "vul")


def _list_files(root: Folder) -> DataFrame:
    """List all files under `root` with their relative path, modification time and an ID hashed from the path."""
    return list_tree(root).withColumn("file_id", xxhash64("path"))


def _add_file_bytes(files_df: DataFrame, root: Folder) -> DataFrame:
    return files_df.withColumn("bytes", read_file_content(root, col("path")))


def _decode_utf8(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))


def cve_tree(root: Folder) -> DataFrame:
    """Read a directory of YEAR/BUCKET/CVE-*.json and legacy/* files as `cve_files`."""
    return _add_file_bytes(_list_files(root), root).select(
        "file_id",
        col("path").alias("file_path"),
        col("time").alias("collected_at"),
        _decode_utf8(col("bytes")).alias("body"),
    )


def list_source_files(root: Folder, repo: str | None = None) -> DataFrame:
    """List the files in the checkouts under OWNER/NAME/, or in the single checkout `repo`, without reading them.

    Checkouts have no language metadata, so each file's language is inferred from its extension.
    """
    path = col("path")
    owner_and_name = regexp_extract(path, r"\A([^/]+(?:/[^/]+)?)/", 1)
    language = case_when(
        (ends_with_any(path, extensions), name)
        for name, extensions in LANGUAGE_EXTENSIONS.items()
    )
    return _list_files(root).select(
        "file_id",
        (lit(repo) if repo else owner_and_name).alias("repo"),
        language.alias("repo_language"),
        (path if repo else regexp_replace(path, r"\A(?:[^/]+/){1,2}", "")).alias(
            "file_path"
        ),
        col("time").alias("committed_at"),
        path,
    )


def read_source_files(root: Folder, listing_df: DataFrame) -> DataFrame:
    """Read the files listed by `list_source_files` as `source_files`."""
    text = _decode_utf8(col("bytes"))
    content_columns = {"content": text, "raw_bytes": when(text.isNull(), col("bytes"))}
    return (
        _add_file_bytes(listing_df, root)
        .withColumns(content_columns)
        .drop("path", "bytes")
    )


def _read_json_documents(
    root: Folder, schema_ddl: str, required_field: str
) -> DataFrame:
    """Read multi-line JSON files, keeping a corrupt file's text in `unparsed` if `required_field` cannot be parsed."""
    reader = root.spark.read.schema(f"{schema_ddl}, {UNPARSED} string").option(
        "columnNameOfCorruptRecord", UNPARSED
    )
    documents_df = reader.options(multiLine=True, recursiveFileLookup=True).json(
        root.path
    )
    return documents_df.withColumn(
        UNPARSED, when(isnull(required_field), col(UNPARSED))
    )


def nvd_page_files(root: Folder) -> DataFrame:
    """Read saved NVD API responses, one page per file, as `nvd_pages`."""
    return _read_json_documents(
        root, schemas.NVD_API_PAGE_SCHEMA, "vulnerabilities"
    ).select(
        xxhash64("_metadata.file_path").alias("page_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("startIndex").alias("start_index"),
        col("totalResults").alias("total_results"),
        col("vulnerabilities").cast(schemas.NVD_ITEMS_SCHEMA),
        UNPARSED,
    )


def ghsa_page_files(root: Folder) -> DataFrame:
    """Read saved GHSA advisories, a single object or an array per file, as `ghsa_feed`."""
    advisories_df = _read_json_documents(
        root, f"{schemas.GHSA_FIELDS}, references array<string>", "ghsa_id"
    )
    return advisories_df.select(
        xxhash64("_metadata.file_path", *advisories_df.columns).alias("fetch_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        *advisories_df.drop("references").columns,
        transform("references", lambda url: struct(url.alias("url"))).alias("refs"),
    )


def _add_sequential_ids(records_df: DataFrame, id_column: str) -> DataFrame:
    """Assign sequential IDs from 1 to the records of a file source, ordered by file path and position in the file.

    Each file block is read in order by one task. Cumulative record counts give each block
    its offset, so only the blocks are sorted, avoiding a global sort of the records.
    """
    block_keys = ["_file", "_block"]
    tagged_df = checkpoint_to_shared_dir(
        records_df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_block"),
            monotonically_increasing_id().alias("_read"),
        )
    )
    block_stats_df = tagged_df.groupBy(*block_keys).agg(
        count("*").alias("_records"), F.max("_read").alias("_last_read")
    )
    end_offsets_df = block_stats_df.withColumn(
        "_records_so_far", F.sum("_records").over(Window.orderBy(*block_keys))
    )
    sequential_id = col("_records_so_far") - (col("_last_read") - col("_read"))
    return tagged_df.join(end_offsets_df, block_keys).select(
        sequential_id.alias(id_column), *records_df.columns
    )


def function_line_files(root: Folder) -> DataFrame:
    """Read JSON Lines files of labelled functions as `function_lines`."""
    return _add_sequential_ids(
        root.spark.read.schema("line string").text(root.path), "line_id"
    )


def require_fix_fields(columns: list[str], source_dir: Folder) -> None:
    """Raise `InputError` if the fix records lack the code or label column."""
    missing_columns = [name for name in REQUIRED_FIX_FIELDS if name not in columns]
    if missing_columns:
        raise InputError(
            f"The fix records in {source_dir.path} lack {' and '.join(missing_columns)}."
        )


def fix_record_files(root: Folder) -> DataFrame:
    """Read CSV files with a header and quoted, possibly multi-line fields as `fix_records`."""
    records_df = root.spark.read.csv(
        root.path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    require_fix_fields(records_df.columns, root)
    id_column, *data_columns = StructType.fromDDL(
        schemas.TABLE_SCHEMAS["fix_records"]
    ).names
    null_columns = {
        name: lit(None).cast("string")
        for name in data_columns
        if name not in records_df.columns
    }
    return _add_sequential_ids(
        records_df.withColumns(null_columns).select(*data_columns), id_column
    )
