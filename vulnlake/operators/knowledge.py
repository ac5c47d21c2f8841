"""Extract per-CWE statistics, keywords and examples from advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    sort_array,
    struct,
    substring,
)

from vulnlake.functions.arrays import find_first, matching_names
from vulnlake.functions.columns import (
    evaluate_once,
    complex_literal,
    create_literal_df,
    map_value,
    fill_null,
    total,
)
from vulnlake.functions.taxonomy import SEVERITY_LEVELS, primary_cwe
from vulnlake.functions.text import contains_any, coalesce_text
from vulnlake.operators.catalog import DEFAULT_SEVERITY, EXCERPT_LENGTH
from vulnlake.operators.counting import count_by
from vulnlake.operators.feeds import CVE_FEED
from vulnlake.operators.ranking import numbered, top_k
from vulnlake.session import checkpoint_to_shared_dir

# Description keywords that indicate a vulnerability's cause. Limited to 64 to fit in a bigint bitmask.
INDICATOR_KEYWORDS = (
    "eval",
    "exec",
    "system",
    "shell",
    "command",
    "query",
    "sql",
    "inject",
    "deserialize",
    "unserialize",
    "pickle",
    "yaml.load",
    "password",
    "secret",
    "api.key",
    "token",
    "credential",
    "md5",
    "sha1",
    "des",
    "rc4",
    "ecb",
    "file.read",
    "file.write",
    "path.join",
    "open(",
    "request.",
    "input",
    "param",
    "user.supplied",
    "concatenat",
    "format.string",
    "template",
    "reflection",
    "dynamic.code",
    "unsafe",
    "xxe",
    "xml.parse",
    "entity",
    "redirect",
    "forward",
    "sendredirect",
)
# CWEs that are always included in the pattern index counts.
FOCUS_CWES = (
    "CWE-89",
    "CWE-78",
    "CWE-79",
    "CWE-22",
    "CWE-798",
    "CWE-327",
    "CWE-502",
    "CWE-352",
    "CWE-611",
    "CWE-94",
)
# Common description words that do not help distinguish CWEs.
STOP_WORDS = (
    "that",
    "this",
    "with",
    "from",
    "have",
    "been",
    "allows",
    "could",
    "would",
    "through",
)
# Keywords and optional example limits for each vulnerability category.
CATEGORY_KEYWORDS = {
    "sql": ("sql", "injection"),
    "exec": ("exec", "command", "eval"),
    "hardcoded": ("password", "credential", "secret"),
    "crypto": ("md5", "sha1", "weak"),
    "file": ("path", "directory", "traversal"),
}
CATEGORY_EXAMPLE_LIMITS = {"sql": 50, "exec": 50, "crypto": 30, "file": 30}
MAX_SAMPLE_DESCRIPTIONS = 10
# Matches every run of letters, digits and underscores, and captures it if it is four or more letters a to z.
WORD_PATTERN = r"([a-z]{4,}+)(?![\p{L}\p{N}_])|[\p{L}\p{N}_]++"


def build_knowledge_base(advisories_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute the advisory count, mean score, sample descriptions and keywords for each referenced catalog CWE.

    Keywords are encoded as a bitmask, so they aggregate to a single integer regardless of group size.
    """
    keywords = sorted(INDICATOR_KEYWORDS)
    description_lower = col("lowered")
    keyword_mask = total(
        shiftleft(description_lower.contains(word).cast("bigint"), bit)
        for bit, word in enumerate(keywords)
    )
    advisory_cwes_df = (
        advisories_df.withColumn("description", coalesce_text("description"))
        .withColumn("lowered", lower("description"))
        .withColumn("keyword_bits", keyword_mask)
        .withColumn("cwe_id", explode(array_distinct("cwes")))
    )
    stats_df = advisory_cwes_df.groupBy("cwe_id").agg(
        count("*").alias("total_cves"),
        avg("cvss_score").alias("avg_score"),
        bit_or("keyword_bits").alias("bits"),
    )
    ordered_descriptions = sort_array(collect_list(struct("doc_id", "description")))[
        "description"
    ]
    examples_df = (
        top_k(
            advisory_cwes_df.select("cwe_id", "doc_id", "description"),
            ["cwe_id"],
            ["doc_id"],
            MAX_SAMPLE_DESCRIPTIONS,
        )
        .groupBy("cwe_id")
        .agg(ordered_descriptions.alias("sample_descriptions"))
    )
    matched_keywords = F.filter(
        complex_literal(keywords, "array<string>"),
        lambda _, bit: bit_get("bits", bit) == 1,
    )
    return (
        catalog_df.join(stats_df, "cwe_id")
        .join(examples_df, "cwe_id")
        .select(
            "cwe_id",
            "name",
            "total_cves",
            "avg_score",
            "sample_descriptions",
            matched_keywords.alias("keywords"),
        )
    )


def build_inverted_index(knowledge_base_df: DataFrame) -> DataFrame:
    """Map each keyword in the output of `build_knowledge_base` to the sorted `names` of its CWEs."""
    by_keyword = knowledge_base_df.select(
        "name", explode("keywords").alias("keyword")
    ).groupBy("keyword")
    return by_keyword.agg(sort_array(collect_set("name")).alias("names"))


def build_pattern_index(cve_files_df: DataFrame) -> DataFrame:
    """Index the latest record of each CVE by primary CWE, dropping those without a CWE or an English description."""
    latest_df = CVE_FEED.newest_fields(
        cve_files_df,
        primary_cwe(col("cwes")).alias("cwe_id"),
        fill_null("v3_severity", DEFAULT_SEVERITY).alias("severity"),
        col("english_description").alias("description"),
    )
    complete_df = latest_df.filter(
        col("cwe_id").isNotNull() & (col("description") != "")
    )
    return complete_df.select("cwe_id", "cve_id", "severity", "description")


def count_patterns(index_df: DataFrame) -> DataFrame:
    """Count `build_pattern_index` records per CWE, in total and by severity, always including `FOCUS_CWES`."""
    focus_cwes_df = create_literal_df(
        index_df.sparkSession,
        [{"cwe_id": cwe_id} for cwe_id in FOCUS_CWES],
        "cwe_id string",
    )
    severity_counts = [
        count_if(col("severity") == level).alias(level.lower())
        for level in SEVERITY_LEVELS
    ]
    return (
        index_df.unionByName(focus_cwes_df, allowMissingColumns=True)
        .groupBy("cwe_id", col("cwe_id").isin(*FOCUS_CWES).alias("in_focus"))
        .agg(count("cve_id").alias("cves"), *severity_counts)
    )


def get_top_words(advisories_df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequent description words per primary CWE, excluding stop words."""
    words_df = (
        advisories_df.select(
            evaluate_once(primary_cwe(col("cwes"))).alias("cwe_id"), "description"
        )
        .dropna()
        .select(
            "cwe_id",
            explode(
                regexp_extract_all(lower("description"), lit(WORD_PATTERN), 1)
            ).alias("word"),
        )
    )
    counts_df = count_by(
        words_df.filter(~col("word").isin("", *STOP_WORDS)),
        "cwe_id",
        "word",
        name="occurrences",
    )
    ranked_df = top_k(counts_df, ["cwe_id"], [desc("occurrences"), "word"], limit)
    return ranked_df.select("cwe_id", "word", "place", "occurrences")


def select_category_examples(advisories_df: DataFrame) -> DataFrame:
    """Return each category's first advisories by `doc_id`, among those that have a CWE and match a category keyword.

    One category has no limit, so ranks come from the distributed row numbering in `numbered` rather than `top_k`.
    """
    text = col("text")
    categories = matching_names(
        {name: contains_any(text, words) for name, words in CATEGORY_KEYWORDS.items()}
    )
    categorized_df = (
        advisories_df.withColumn(
            "cwe_id", find_first(col("cwes"), lambda value: value != "")
        )
        .filter(col("cwe_id").isNotNull())
        .withColumn("text", evaluate_once(lower("description")))
        .withColumn("excerpt", substring(text, 1, EXCERPT_LENGTH))
        .select("doc_id", "cwe_id", "excerpt", explode(categories).alias("category"))
    )
    return (
        numbered(checkpoint_to_shared_dir(categorized_df), ["category"], ["doc_id"])
        .filter(
            col("place")
            <= coalesce(
                map_value(col("category"), CATEGORY_EXAMPLE_LIMITS), "group_rows"
            )
        )
        .select(
            "category",
            "doc_id",
            "place",
            "cwe_id",
            "excerpt",
            col("group_rows").alias("category_rows"),
        )
    )
