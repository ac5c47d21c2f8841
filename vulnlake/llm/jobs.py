"""Jobs that apply each corpus operator to a whole table and return one row per input row.

If `model_dir` is set, a model-based job loads the model saved there, and fits and saves one only if none exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from vulnlake.llm.batches import sanitise_text
from vulnlake.llm.byte_pairs import BytePairCodec
from vulnlake.llm.decontamination import find_leaks
from vulnlake.llm.exact_duplicates import find_duplicate_groups
from vulnlake.llm.languages import MAX_TEXTS, LanguageModel
from vulnlake.llm.license_rules import COMMON_NAME_RULES, RULES
from vulnlake.llm.licenses import has_unicode_separators, scan_licenses
from vulnlake.llm.main_text import MainTextModel
from vulnlake.llm.model_store import load_or_fit_model
from vulnlake.llm.near_duplicates import find_near_duplicate_groups
from vulnlake.llm.page_layouts import generate_pages
from vulnlake.llm.personal_data import PersonalDataModel
from vulnlake.llm.personal_examples import generate_sentences
from vulnlake.llm.pieces import resolve_vocabulary_path
from vulnlake.llm.tables import held_out, read_table
from vulnlake.llm.token_counts import token_count
from vulnlake.llm.toxicity import MAX_TEXTS_PER_CLASS, TOXICITY_THRESHOLD, ToxicityModel

BYTE_PAIR_RANKS_FILE = "byte_bpe_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a context window of `limit` tokens."""
    n_tokens = token_count(
        spark, "text", resolve_vocabulary_path(tokenizer, tokenizer_dir)
    ).alias("n_tokens")
    n_bytes = octet_length(sanitise_text("text")).cast("bigint").alias("n_bytes")
    counts_df = _read_documents(spark, data_dir).select("doc_id", n_bytes, n_tokens)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items, and report the item with the highest coverage for each."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    ranked_leaks = transform(
        "leaks",
        lambda leak: struct((-leak["coverage"]).alias("rank"), leak.alias("leak")),
    )
    return leaks_df.select(
        "row.doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        array_min(ranked_leaks)["leak"].alias("main"),
    ).select("doc_id", "contaminated", "n_items", "main.*")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, and count exact mentions of the three most common license names.

    Word and mention counts use ASCII separators only. Text with Unicode separators is rescanned for labels and score.
    """

    def join_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    rescan = when(has_unicode_separators("text"), scan_licenses("text", typeset=True))
    scans_df = _read_documents(spark, data_dir).select(
        "doc_id", scan_licenses("text").alias("scan"), rescan.alias("again")
    )
    final_scan = coalesce("again", "scan")
    base_matches = F.filter(
        "scan.detections",
        lambda match: match["priority"].isin(*map(RULES.index, COMMON_NAME_RULES)),
    )
    return scans_df.select(
        "doc_id",
        "scan.n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        join_labels(base_matches["label"]).alias("base_labels"),
        join_labels(
            concat(base_matches["label"], final_scan["licenses"]["label"])
        ).alias("labels"),
        final_scan["score"].alias("score"),
    )


def page_main_text(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate (menus, notices, ads, comments) and markup."""
    pages_df = read_table(spark, data_dir, "pages", spread=True)
    model = load_or_fit_model(
        spark,
        model_dir,
        MainTextModel,
        lambda: MainTextModel.fit(generate_pages(spark)),
    )
    extracted_df = pages_df.select(
        "page_id", "url", model.extract("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", char_length("text").cast("bigint"))


def personal_data_scan(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Detect PII and secrets in each document, and count the spans that pass format validation."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_validated(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def fit() -> PersonalDataModel:
        return PersonalDataModel.fit(generate_sentences(spark))

    docs_df = _read_documents(spark, data_dir)
    model = load_or_fit_model(spark, model_dir, PersonalDataModel, fit)
    validated_spans = F.filter("found", lambda span: span["proven"])
    return docs_df.select("doc_id", model.find("text").alias("found")).select(
        "doc_id",
        *map(count_validated, ("email", "ip", "card", "phone")),
        sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        size("found").cast("bigint").alias("n_spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose text is identical apart from whitespace, and flag the one to keep in each group."""
    return find_duplicate_groups(_read_documents(spark, data_dir), digest_all=True)


def byte_pair_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: str = BYTE_PAIR_RANKS_FILE,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests to verify a lossless round trip."""
    codec = BytePairCodec(spark, resolve_vocabulary_path(ranks, tokenizer_dir))
    audit_df = _read_documents(spark, data_dir).select(
        "doc_id", codec.audit(codec.encode("text")).alias("audit")
    )
    return audit_df.select("doc_id", "audit.*")


def language_id(
    spark: SparkSession,
    data_dir: str,
    *,
    max_texts: int = MAX_TEXTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a language classifier on a 75% split of the documents, and predict the language of every document."""

    def fit() -> LanguageModel:
        return LanguageModel.fit(
            read_table(spark, data_dir, "documents").filter(~held_out()),
            max_texts=max_texts,
        )

    model = load_or_fit_model(spark, model_dir, LanguageModel, fit)
    pred_df = _read_documents(spark, data_dir).select(
        "doc_id", model.identify("text").alias("found")
    )
    return pred_df.select(
        "doc_id",
        held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, *, words: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Group near-duplicates by Jaccard similarity of word shingles, identifying each group by its first document."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), words=words, similarity=similarity
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = TOXICITY_THRESHOLD,
    max_texts_per_class: int = MAX_TEXTS_PER_CLASS,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a toxicity classifier on a 75% split of the labels, and score the text of every document."""

    def fit() -> ToxicityModel:
        return ToxicityModel.fit(
            docs_df,
            read_table(spark, data_dir, "labels").filter(~held_out()),
            max_texts_per_class,
        )

    docs_df = _read_documents(spark, data_dir)
    model = load_or_fit_model(spark, model_dir, ToxicityModel, fit)
    scores_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scores_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
