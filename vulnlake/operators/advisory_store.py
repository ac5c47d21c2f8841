"""Upsert feed deliveries into the advisory store with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, max_by, struct, when

from vulnlake.operators.feeds import SOURCE_FEEDS, filter_valid_records
from vulnlake.operators.ranking import newest, shuffled

STORE_KEY = ("source", "advisory_id")
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
SKIPPED = "skipped"

_CONTENT_COLUMNS = (
    "cve_id",
    "summary",
    "description",
    "severity",
    "cvss_score",
    "cwes",
    "published",
    "collected_at",
)


def normalize_deliveries(source_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Normalize each source's input table to the store schema and union them, keeping any error in `problem`.

    `arrival` is the tiebreaker for deliveries with the same collection time.
    """
    source_dfs = []
    for source, raw_df in source_tables.items():
        feed = SOURCE_FEEDS[source]
        timestamp_col, *arrival_cols = feed.recency
        flat_df = (
            feed.unpack(raw_df)
            .withColumns(feed.fields())
            .withColumnRenamed(timestamp_col, "collected_at")
        )
        source_dfs.append(
            flat_df.select(
                lit(source).alias("source"),
                col(feed.key).alias("advisory_id"),
                *(name for name in _CONTENT_COLUMNS if name in flat_df.columns),
                array(*arrival_cols).alias("arrival"),
                "problem",
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)


def get_latest_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of each advisory's latest valid delivery, given `normalize_deliveries` output."""
    order_by = ("collected_at", "arrival")
    return newest(
        filter_valid_records(deliveries).select(*STORE_KEY, *order_by, *columns),
        STORE_KEY,
        order_by,
    ).drop(*order_by)


def resolve_upserts(store: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per key with its latest content and the merge `action`.

    Stored and delivered rows are combined in a single shuffle with partial aggregation, which avoids join skew.
    On equal timestamps, a delivery takes precedence over the stored row. Invalid deliveries are aggregated
    into one row per source, which only holds their count in `skipped`.
    """
    is_stored = col("doc_id").isNotNull()
    is_skipped = col("problem").isNotNull()
    order_key = struct("collected_at", ~is_stored, "arrival")
    action = (
        when(col("advisory_id").isNull(), SKIPPED)
        .when(col("doc_id").isNull(), INSERTED)
        .when(col("row.is_stored"), KEPT)
        .otherwise(UPDATED)
    )
    return (
        store.withColumn("arrival", array("doc_id"))
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy("source", when(~is_skipped, col("advisory_id")).alias("advisory_id"))
        .agg(
            max_by(
                struct(*_CONTENT_COLUMNS, is_stored.alias("is_stored")), order_key
            ).alias("row"),
            max_by("doc_id", when(is_stored, order_key)).alias("doc_id"),
            count_if(is_skipped).alias("skipped"),
        )
        .select(
            "doc_id",
            *STORE_KEY,
            *(f"row.{name}" for name in _CONTENT_COLUMNS),
            action.alias("action"),
            "skipped",
        )
    )


def apply_upserts(upserts: DataFrame, last_id: int) -> DataFrame:
    """Build the new store from `resolve_upserts` output. Inserts get deterministic sequential IDs after `last_id`."""
    df = upserts.drop("skipped")
    action = col("action")
    inserts = shuffled(df.filter(action == INSERTED), [], STORE_KEY, seed=0)
    inserts_with_ids = inserts.withColumn("doc_id", col("place") + last_id).select(
        *df.columns
    )
    return inserts_with_ids.union(df.filter(action.isin(UPDATED, KEPT)))


def count_merge_actions(upserts: DataFrame) -> DataFrame:
    """Count inserted, updated and kept advisories and skipped deliveries per source in `resolve_upserts` output."""
    action_counts = [
        count_if(col("action") == action).alias(action)
        for action in (INSERTED, UPDATED, KEPT)
    ]
    return upserts.groupBy("source").agg(
        *action_counts, F.sum("skipped").alias(SKIPPED)
    )


def require_unique_keys(store: DataFrame) -> None:
    """Raise `RuntimeError` if the store contains a duplicate (source, advisory_id) key."""
    duplicate = store.groupBy(*STORE_KEY).count().filter(col("count") > 1).first()
    if duplicate:
        raise RuntimeError(
            f"The merged store holds {duplicate.source} {duplicate.advisory_id} more than once."
        )
