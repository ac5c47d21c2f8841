"""Parse the three advisory feeds: CVE record files, NVD pages and GitHub package advisories (GHSA).

Feeds contain duplicate, late-arriving and malformed records. `FeedSpec.unpack` returns one row per
ingested record with its key and `raw` payload. Invalid records carry a rejection reason in
`problem`, so callers can quarantine them and continue.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    upper,
    when,
)

from vulnlake.functions.arrays import find_first, flat_map, coalesce_array
from vulnlake.functions.columns import (
    evaluate_once,
    case_when,
    grade_by_thresholds,
    nan_to_null,
    fill_null,
    record,
)
from vulnlake.functions.dates import parse_time
from vulnlake.functions.documents import parse_json_object, json_parse_error
from vulnlake.functions.patterns import matches
from vulnlake.functions.taxonomy import UNKNOWN_LEVEL, is_cwe
from vulnlake.functions.text import coalesce_text
from vulnlake.operators.ranking import newest
from vulnlake.sources.schemas import CVE_RECORD_SCHEMA, LEGACY_CVE_RECORD_SCHEMA

CVE_RECORD_PATH_PATTERN = r"^\d{4}/(.*/)?CVE-[^/]*\.json$"
PATCH_LINK_PATTERN = r"github\.com|commit|patch"
# CVSS v2 has no severity field, so severity is derived from these minimum scores.
V2_SEVERITY_THRESHOLDS = {"HIGH": 7.0, "MEDIUM": 4.0}
# Corrupt-record column on tables read from page files; holds the text of each page that failed to parse.
UNPARSED = "unparsed"


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for reading one feed.

    Attributes:
        table: Name of the feed's landing table.
        key: Column that identifies an advisory.
        recency: Ordering columns used to pick the latest record, starting with the ingestion timestamp.
        unpack: Parses the landing table into one row per ingested record.
        fields: Returns the flattened columns as expressions over a record.
        date_texts: Names of the fields that hold date strings.
    """

    table: str
    key: str
    recency: tuple[str, ...]
    unpack: Callable[[DataFrame], DataFrame]
    fields: Callable[[], dict[str, Column]]
    date_texts: tuple[str, ...] = ()

    def flatten(self, records_df: DataFrame) -> DataFrame:
        """Add the flattened columns, parsing date strings to timestamps."""
        fields = self.fields()
        timestamp_cols = {name: parse_time(fields[name]) for name in self.date_texts}
        return records_df.withColumns({**fields, **timestamp_cols}).drop("record")

    def newest_records(self, records_df: DataFrame) -> DataFrame:
        """Return each advisory's latest valid record, raw and flattened. Deduplicates before flattening."""
        return self.flatten(
            newest(filter_valid_records(records_df), [self.key], self.recency)
        )

    def newest_fields(self, landing_df: DataFrame, *columns: str | Column) -> DataFrame:
        """Select flattened `columns` from each advisory's latest valid record, projecting before the shuffle."""
        flattened_df = self.flatten(filter_valid_records(self.unpack(landing_df)))
        return newest(
            flattened_df.select(self.key, *self.recency, *columns),
            [self.key],
            self.recency,
        )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records_df.filter(col("problem").isNull()).drop("problem", UNPARSED)


def rejected(records_df: DataFrame) -> DataFrame:
    """Return the invalid records with their source metadata, raw payload and `problem`."""
    return records_df.filter(col("problem").isNotNull()).drop("record")


def count_ingested_records(records_df: DataFrame) -> DataFrame:
    """Return one row with the `processed` and `skipped` record counts."""
    return records_df.agg(
        count_if(col("problem").isNull()).alias("processed"),
        count("problem").alias("skipped"),
    )


def _drop_empty_strings(values: Column) -> Column:
    return F.filter(coalesce_array(values), lambda value: value != "")


def _extract_urls(links: Column) -> Column:
    return transform(coalesce_array(links), lambda link: coalesce_text(link["url"]))


def _extract_english_text(texts: Column) -> Column:
    return coalesce_text(find_first(texts, lambda text: text["lang"] == "en")["value"])


def _cvss_rating_columns(
    score: Column, severity: Column, is_v2: Column
) -> dict[str, Column]:
    """Build the severity and score columns, defaulting to UNKNOWN and 0 when there is no CVSS rating."""
    score = fill_null(nan_to_null(score), 0.0)
    level = when(
        is_v2, grade_by_thresholds(score, V2_SEVERITY_THRESHOLDS, "LOW")
    ).otherwise(fill_null(severity, UNKNOWN_LEVEL))
    return {"severity": level, "cvss_score": score}


def _parse_json_files(files: DataFrame, schema: str) -> DataFrame:
    """Parse each file's JSON body into `record` and derive `cve_id` from the file name."""
    body = col("body")
    return files.withColumn(
        "record", evaluate_once(parse_json_object(body, schema))
    ).select(
        regexp_extract("file_path", r"([^/]*)\.json\z", 1).alias("cve_id"),
        "file_id",
        "file_path",
        "collected_at",
        body.alias("raw"),
        "record",
        json_parse_error(body, col("record")).alias("problem"),
    )


def _unparsed_columns(df: DataFrame) -> list[str]:
    return [UNPARSED] if UNPARSED in df.columns else []


def _flag_invalid_records(records_df: DataFrame, key_col: str) -> DataFrame:
    error_cases = [
        (isnotnull(name), "malformed page") for name in _unparsed_columns(records_df)
    ]
    return records_df.withColumn(
        "problem",
        case_when([*error_cases, (coalesce_text(key_col) == "", "missing id")]),
    )


def _parse_cve_records(files: DataFrame) -> DataFrame:
    parsed_df = _parse_json_files(
        files.filter(matches(col("file_path"), CVE_RECORD_PATH_PATTERN)),
        CVE_RECORD_SCHEMA,
    )
    return parsed_df.withColumn(
        "cve_id", coalesce("record.cveMetadata.cveId", "cve_id")
    )


def _cve_fields() -> dict[str, Column]:
    """Build the flattened CVE columns, taking the rating from the first metric with any CVSS version."""

    def get_cvss_v3(metric: Column) -> Column:
        return coalesce(metric["cvssV3_1"], metric["cvssV3_0"])

    def get_cvss(metric: Column) -> Column:
        return coalesce(get_cvss_v3(metric), metric["cvssV2_0"])

    def parse_product(entry: Column) -> Column:
        return record(
            vendor=fill_null(entry["vendor"], "Unknown"),
            product=fill_null(entry["product"], "Unknown"),
            versions=transform(
                coalesce_array(entry["versions"]),
                lambda item: fill_null(item["version"], "Unknown"),
            ),
        )

    metadata = col("record.cveMetadata")
    cna = col("record.containers.cna")
    cvss_metric = find_first(
        cna["metrics"], lambda metric: get_cvss(metric).isNotNull()
    )
    cvss = get_cvss(cvss_metric)
    return {
        "description": coalesce_text(get(cna["descriptions"], 0)["value"]),
        "english_description": _extract_english_text(cna["descriptions"]),
        **_cvss_rating_columns(
            cvss["baseScore"],
            cvss["baseSeverity"],
            is_v2=cvss_metric.isNotNull() & get_cvss_v3(cvss_metric).isNull(),
        ),
        "v3_severity": get_cvss_v3(
            find_first(cna["metrics"], lambda metric: get_cvss_v3(metric).isNotNull())
        )["baseSeverity"],
        "cwes": _drop_empty_strings(
            flat_map(
                cna["problemTypes"],
                lambda problem_type: problem_type["descriptions"]["cweId"],
            )
        ),
        "products": transform(coalesce_array(cna["affected"]), parse_product),
        "ref_urls": _extract_urls(cna["references"]),
        "published": metadata["datePublished"],
        "updated": metadata["dateUpdated"],
    }


def _parse_legacy_records(files: DataFrame) -> DataFrame:
    path = col("file_path")
    return _parse_json_files(
        files.filter(path.startswith("legacy/") & path.endswith(".json")),
        LEGACY_CVE_RECORD_SCHEMA,
    )


def _legacy_fields() -> dict[str, Column]:
    cve = col("record.cve")
    weaknesses = flat_map(
        cve["problemtype"]["problemtype_data"],
        lambda problem_type: problem_type["description"]["value"],
    )
    return {
        "cwes": F.filter(weaknesses, is_cwe),
        "description": _extract_english_text(cve["description"]["description_data"]),
        "patch_urls": F.filter(
            _extract_urls(cve["references"]["reference_data"]),
            lambda url: matches(url, PATCH_LINK_PATTERN),
        ),
    }


def _parse_nvd_records(pages: DataFrame) -> DataFrame:
    """A malformed page counts as one delivery without an item."""
    page_cols = ["page_id", "fetched_at", *_unparsed_columns(pages)]
    page_items = coalesce(
        "vulnerabilities",
        *(when(isnotnull(name), array(lit(None))) for name in page_cols[2:]),
    )
    items_df = pages.select(
        *page_cols, posexplode(page_items).alias("page_place", "item")
    )
    cve = col("item.cve")
    return _flag_invalid_records(
        items_df.select(
            cve["id"].alias("cve_id"), *page_cols, "page_place", cve.alias("raw")
        ),
        "cve_id",
    )


def _nvd_fields() -> dict[str, Column]:
    """Build the flattened NVD columns, taking the rating from the highest CVSS version regardless of order."""
    cve = col("raw")
    v31, v30, v2 = (
        cve["metrics"][f"cvss_metric_{version}"] for version in ("v31", "v30", "v2")
    )
    cvss = case_when(
        (size(metrics) > 0, get(metrics, 0)["cvss_data"]) for metrics in (v31, v30, v2)
    )
    is_v2 = case_when(
        [(size(v31) > 0, False), (size(v30) > 0, False), (size(v2) > 0, True)], False
    )
    weaknesses = flat_map(cve["weaknesses"], lambda weakness: weakness["description"])
    nodes = flat_map(
        cve["configurations"], lambda configuration: configuration["nodes"]
    )
    cpe_matches = flat_map(nodes, lambda node: node["cpe_match"])
    return {
        "description": _extract_english_text(cve["descriptions"]),
        **_cvss_rating_columns(cvss["base_score"], cvss["base_severity"], is_v2),
        "vector_string": coalesce_text(cvss["vector_string"]),
        "cwes": F.filter(
            weaknesses, lambda text: (text["lang"] == "en") & is_cwe(text["value"])
        )["value"],
        "cpes": _drop_empty_strings(
            F.filter(cpe_matches, lambda cpe_match: cpe_match["vulnerable"])["criteria"]
        ),
        "ref_urls": _extract_urls(cve["refs"]),
        "published": cve["published"],
        "last_modified": cve["last_modified"],
        "vuln_status": fill_null(cve["vuln_status"], "Unknown"),
    }


def _parse_ghsa_records(feed: DataFrame) -> DataFrame:
    fetch_cols = ["fetch_id", "fetched_at", *_unparsed_columns(feed)]
    return _flag_invalid_records(
        feed.select(
            "ghsa_id", *fetch_cols, struct(*feed.drop(*fetch_cols).columns).alias("raw")
        ),
        "ghsa_id",
    )


def _ghsa_fields() -> dict[str, Column]:
    """Build the flattened GHSA columns. Advisories without a CVSS rating are kept with a null score."""

    def parse_package(entry: Column) -> Column:
        return record(
            ecosystem=coalesce_text(entry["package"]["ecosystem"]),
            name=coalesce_text(entry["package"]["name"]),
            vulnerable_versions=coalesce_text(entry["vulnerable_version_range"]),
            patched_versions=coalesce_text(entry["patched_versions"]),
            first_patched=coalesce_text(entry["first_patched_version"]),
        )

    advisory = col("raw")
    return {
        "cve_id": advisory["cve_id"],
        "summary": advisory["summary"],
        "description": advisory["description"],
        "severity": fill_null(upper(advisory["severity"]), UNKNOWN_LEVEL),
        "cvss_score": nan_to_null(advisory["cvss"]["score"]),
        "cvss_vector": advisory["cvss"]["vector_string"],
        "cwes": _drop_empty_strings(advisory["cwes"]["cwe_id"]),
        "packages": transform(
            coalesce_array(advisory["vulnerabilities"]), parse_package
        ),
        "ref_urls": _extract_urls(advisory["refs"]),
        "published": advisory["published_at"],
        "updated": advisory["updated_at"],
        "withdrawn": advisory["withdrawn_at"],
    }


CVE_FEED = FeedSpec(
    table="cve_files",
    key="cve_id",
    recency=("collected_at", "file_id"),
    unpack=_parse_cve_records,
    fields=_cve_fields,
    date_texts=("published", "updated"),
)
LEGACY_CVE_FEED = FeedSpec(
    table="cve_files",
    key="cve_id",
    recency=("collected_at", "file_id"),
    unpack=_parse_legacy_records,
    fields=_legacy_fields,
)
NVD_FEED = FeedSpec(
    table="nvd_pages",
    key="cve_id",
    recency=("fetched_at", "page_id", "page_place"),
    unpack=_parse_nvd_records,
    fields=_nvd_fields,
    date_texts=("published", "last_modified"),
)
GHSA_FEED = FeedSpec(
    table="ghsa_feed",
    key="ghsa_id",
    recency=("fetched_at", "fetch_id"),
    unpack=_parse_ghsa_records,
    fields=_ghsa_fields,
    date_texts=("published", "updated", "withdrawn"),
)
# Maps each `source` value in the advisory store to its feed.
SOURCE_FEEDS = {"CVE": CVE_FEED, "NVD": NVD_FEED, "GitHub": GHSA_FEED}
