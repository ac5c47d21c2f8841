"""Exact deduplication by progressive refinement, with built-in functions only.

Texts are equal if they are identical once each run of ASCII white space is one space; null counts as empty. Rows are
grouped by length, those that share a length by the hash of a prefix, and only those that share both are read again
for a SHA-256 of the whole text. Every grouping is salted or pre-aggregated, so a group of copies may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from vulnlake.llm.grouping import (
    split_by_bloom_filter,
    get_first_row_per_group,
    with_group_aggregates,
)
from vulnlake.session import checkpoint_to_shared_dir

PREFIX_CHARS = 256

# Single spaces, which are most white space, are left unmatched because they need no change.
_IRREGULAR_SPACE = r"[\x09-\x0D ]{2,}+|[\x09-\x0D]"


def _normalise_whitespace(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_SPACE, " ")


def _hash_text(text: Column) -> Column:
    return sha2(_normalise_whitespace(text), 256)


def _with_row_ids(rows: DataFrame) -> DataFrame:
    """Tell even identical rows apart, by numbers that the checkpoint keeps stable."""
    return checkpoint_to_shared_dir(
        rows.withColumn("row", monotonically_increasing_id())
    )


def _split_duplicate_candidates(
    docs: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split off the rows that their length or prefix proves unique, without shuffling any text."""
    id_hash = xxhash64(docs[id_column])
    texts = docs.select(
        id_hash.alias("id_hash"), _normalise_whitespace(docs[text_column]).alias("text")
    )
    prefix = xxhash64(substring("text", 1, PREFIX_CHARS))
    survivors = _with_row_ids(
        texts.select(
            "id_hash", octet_length("text").alias("length"), prefix.alias("prefix")
        )
    )
    for keys in (["length"], ["length", "prefix"]):
        survivors = (
            with_group_aggregates(survivors, keys, "row", members=(F.sum, lit(1)))
            .filter("members > 1")
            .drop("members")
        )
    return split_by_bloom_filter(docs, id_hash, survivors.select("id_hash"))


def find_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest_all: bool = False,
) -> DataFrame:
    """For every row: (id, keep_id, group_size, kept, text_sha256).

    Of equal texts exactly one row is kept, that with the smallest id, even if the row is repeated. Null ids come last.
    Rows that share an id are judged by their own texts, other columns are ignored, and no rows give no rows.
    A text that its length or prefix proves unique is hashed only with `digest_all`; otherwise its digest is null.
    """
    suspects, unique = _split_duplicate_candidates(docs, id_column, text_column)
    doc_id = col(id_column).alias("id")
    digest = _hash_text(col(text_column))
    hashed = _with_row_ids(suspects.select(doc_id, digest.alias("digest")))
    order = struct(isnull("id").alias("is_last"), "id", "row")
    grouped = with_group_aggregates(
        hashed, ["digest"], "row", keeper=(F.min, order), members=(F.sum, lit(1))
    )
    judged = grouped.select(
        "id", "keeper.id", "members", col("row") == col("keeper.row"), "digest"
    )
    alone = unique.select(
        doc_id, doc_id, lit(1).cast("bigint"), lit(True), when(lit(digest_all), digest)
    )
    names = (id_column, "keep_id", "group_size", "kept", "text_sha256")
    return judged.toDF(*names).union(alone.toDF(*names))


def drop_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows that `duplicate_groups` keeps, with all their columns. Only rows that may have a copy are shuffled."""
    suspects, unique = _split_duplicate_candidates(docs, id_column, text_column)
    grouped = suspects.select(
        _hash_text(col(text_column)).alias("group"), struct("*").alias("row")
    )
    return unique.union(get_first_row_per_group(grouped, id_column, text_column))
