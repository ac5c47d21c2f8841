"""Feature tables for the stored advisories.

All of these jobs read `advisory_store`. An advisory's text is its description, with the summary
appended for package advisories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from vulnlake.functions import advisory_features as features
from vulnlake.functions.columns import alias_columns, evaluate_once
from vulnlake.functions.dates import DEFAULT_AS_OF
from vulnlake.ml.scaling import Scaling, feature_array
from vulnlake.ml.tfidf import MAX_TERMS, WORD_NGRAMS, Vocabulary
from vulnlake.operators.advisory_profile import most_common_cwes
from vulnlake.operators.statistics import compute_correlations, median
from vulnlake.session import checkpoint_to_shared_dir
from vulnlake.sources.workspace import Workspace

MAIN_FEATURES = (
    "desc_length",
    "desc_word_count",
    "urgency_score",
    "publish_year",
    "days_since_publication",
    "cvss_score",
    "severity_encoded",
    "cwe_count",
)


def _main_features(median_score: float | None, as_of: str) -> dict[str, Column]:
    all_features = {
        **features.text_features(),
        **features.date_features(as_of),
        **features.risk_features(median_score),
        **features.weakness_features(),
    }
    return {name: all_features[name] for name in MAIN_FEATURES}


def advisory_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive length, keyword and urgency features from each advisory's text.

    Result: one row per advisory, with character and word counts, 16 topic flags, and an urgency score from 0 to 5.
    """
    return (
        Workspace(spark, data_dir)
        .table("advisory_store")
        .select("doc_id", *alias_columns(features.text_features()))
    )


def advisory_risk_features(
    spark: SparkSession, data_dir: str, *, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Derive date, score and severity features, and the high-risk target label for the advisory models.

    Missing scores are imputed with the exact median. An advisory is high-risk
    (`is_vulnerable`) if its severity is HIGH or CRITICAL or its score is at least 7.

    Result: one row per advisory; ages are relative to `as_of`.
    """
    store = Workspace(spark, data_dir).table("advisory_store")
    risk_features = features.risk_features(median(store, "cvss_score"))
    return store.select(
        "doc_id",
        *alias_columns(features.date_features(as_of)),
        *alias_columns(risk_features),
    )


def advisory_cwe_features(
    spark: SparkSession, data_dir: str, *, num_flags: int = 20
) -> DataFrame:
    """Derive CWE features, including a multi-hot encoding of the store's most frequent CWEs.

    Result: one row per advisory; `top_cwe_flags` is ordered by descending CWE frequency.
    """
    store = Workspace(spark, data_dir).table("advisory_store")
    cwe_flags = array(
        *features.weakness_flags(most_common_cwes(store, num_flags)).values()
    ).cast("array<int>")
    return store.select(
        "doc_id",
        *alias_columns(features.weakness_features()),
        cwe_flags.alias("top_cwe_flags"),
    )


def advisory_scaled_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Standardise the eight main numeric features to zero mean and unit variance.

    Missing values are treated as 0, and constant features are scaled to 0.

    Output: `scaling.json` with each feature's mean and standard deviation, for scaling new data.
    Result: one row per advisory.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.table("advisory_store")
    vector = feature_array(_main_features(median(store, "cvss_score"), as_of))
    unscaled = checkpoint_to_shared_dir(store.select("doc_id", vector.alias("values")))
    scaler = Scaling.fit(unscaled, "values", MAIN_FEATURES)
    with workspace.publish("advisory_scaled_features") as folder:
        scaler.save(folder)
    scaled = unscaled.select(
        "doc_id", evaluate_once(scaler.apply(col("values"))).alias("values")
    )
    return scaled.select(
        "doc_id",
        *(col("values")[index].alias(name) for index, name in enumerate(MAIN_FEATURES)),
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the correlation matrix of the eight main numeric features, to identify redundant ones.

    Missing values are not imputed: each pair is correlated over the advisories where both are non-null.

    Result: one row per ordered pair of features; the correlation is null if either feature is constant.
    """
    store = Workspace(spark, data_dir).table("advisory_store")
    return compute_correlations(
        store.select(*alias_columns(_main_features(None, as_of)))
    )


def advisory_word_tfidf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Compute TF-IDF weights for each advisory's word n-grams, from unigrams to trigrams.

    Output: `vocabulary.json` with the terms and their document frequencies, for vectorising new text.
    Result: one row per advisory and vocabulary term in its text.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.table("advisory_store", spread=True)
    text = features.advisory_text()
    vocabulary = Vocabulary.fit(store, text, WORD_NGRAMS, max_terms)
    with workspace.publish("advisory_word_tfidf") as folder:
        vocabulary.save(folder)
    return vocabulary.term_rows(store, "doc_id", text)
