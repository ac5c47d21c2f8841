"""Rule-based license detection, implemented as a single shuffle-free column expression of built-in functions.

A one-pass keyword prefilter selects the rules whose keyword occurs in the text. Only those rules are then run,
against a copy of the text in which each word is prefixed with its index, so every match includes its position.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from vulnlake.functions.columns import complex_literal, let, record
from vulnlake.llm.license_rules import RULES, LicenseRule

_ASCII_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Unicode spaces, quotes, dashes and symbols from Latin-1, General Punctuation, and CJK and fullwidth forms.
_UNICODE_SEPARATORS = r"\xA0-\xA9\xAB\xAE\xB7\xBB\xBF\u2000-\u206F\u2122\u3000-\u3011\uFEFF\uFF01-\uFF0F\uFF1A-\uFF1F"
_RULES_SCHEMA = "array<struct<priority: int, label: string, keyword: string, confidence: double, regex: string>>"


def has_unicode_separators(text: Column | str) -> Column:
    """Return whether the text contains separators such as curly quotes, dashes or no-break spaces; null if null."""
    return rlike(text, lit(f"[{_UNICODE_SEPARATORS}]"))


def _words(text: Column, separators: str) -> Column:
    return array_remove(split(text, f"[{separators}]++"), "")


def _index_words(text: Column, separators: str) -> Column:
    """Prefix each word with its index, e.g. " 0:the 1:mit 2:license ". Only ASCII letters are lowercased."""
    words = _words(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), separators
    )
    indexed_words = transform(words, lambda word, index: concat_ws(":", index, word))
    return concat(lit(" "), array_join(indexed_words, " "), lit(" "))


def _rules_literal(rules: Sequence[LicenseRule]) -> Column:
    def to_indexed_regex(pattern: str) -> str:
        return f" (?:{pattern})".replace("~", r"\S++").replace(" ", r" \d++:") + "(?= )"

    rows = [
        dict(rule._asdict(), priority=i, regex=to_indexed_regex(rule.pattern))
        for i, rule in enumerate(rules)
    ]
    return complex_literal(rows, _RULES_SCHEMA)


def _find_rule_matches(indexed_text: Column, rule: Column) -> Column:
    def parse_index(word: Column) -> Column:
        return substring_index(word, ":", 1).cast("bigint")

    return transform(
        regexp_extract_all(indexed_text, rule["regex"], 0),
        lambda match: record(
            start=parse_index(match),
            end=parse_index(substring_index(match, " ", -1)) + 1,
            priority=rule["priority"],
            label=rule["label"],
            confidence=rule["confidence"],
        ),
    )


def _contains(outer: Column, inner: Column) -> Column:
    is_longer = outer["end"] - outer["start"] > inner["end"] - inner["start"]
    return (
        (outer["start"] <= inner["start"]) & (outer["end"] >= inner["end"]) & is_longer
    )


def _overlaps_with_higher_priority(first: Column, other: Column) -> Column:
    return (
        (first["start"] < other["end"])
        & (other["start"] < first["end"])
        & (first["priority"] < other["priority"])
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Drop detections contained in a longer one, then those that overlap a higher-priority detection.

    Matches of the same rule never overlap, so when sorted by start, overlapping detections are at most
    (matched rules) x (longest match) positions apart. Searching only that radius keeps the runtime linear in the
    number of detections.
    """
    n_matched_rules = size(array_distinct(detections["priority"]))
    max_length = array_max(
        transform(detections, lambda match: match["end"] - match["start"])
    )

    def drop_suppressed(matches: Column, radius: Column, suppresses) -> Column:
        def get_neighbours(i: Column) -> Column:
            return F.slice(matches, greatest(i + 1 - radius, lit(1)), 2 * radius + 1)

        return F.filter(
            matches,
            lambda match, i: ~exists(
                get_neighbours(i), lambda other: suppresses(other, match)
            ),
        )

    return let(
        (n_matched_rules * max_length).cast("int"),
        lambda radius: let(
            drop_suppressed(detections, radius, _contains),
            lambda outer: drop_suppressed(
                outer, radius, _overlaps_with_higher_priority
            ),
        ),
    )


def scan_licenses(
    text: Column | str, rules: Sequence[LicenseRule] = RULES, typeset: bool = False
) -> Column:
    """Scan the full text, regardless of length, and return a struct of (n_words, detections, licenses, score).

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. `detections` lists every match
    of every rule as (start, end, priority, label, confidence), sorted by start; `priority` is the rule's index in
    `rules`. `licenses` holds the detections left after overlap resolution, and `score` is their highest confidence.
    Null or empty text has no words, no detections and score 0. The result depends only on the text.
    If `typeset` is set, Unicode separators (see `has_unicode_separators`) also split words, so that a license name
    in curly quotes is detected.
    """
    text, separators = coalesce(text, lit("")), _ASCII_SEPARATORS + (
        _UNICODE_SEPARATORS if typeset else ""
    )
    keywords = complex_literal(
        sorted({rule.keyword for rule in rules}), "array<string>"
    )

    def find_detections(keyword_hits: Column) -> Column:
        candidate_rules = F.filter(
            _rules_literal(rules),
            lambda rule: array_contains(keyword_hits, rule["keyword"]),
        )
        indexed_text = _index_words(text, separators)
        matches = let(
            indexed_text,
            lambda indexed: transform(
                candidate_rules, lambda rule: _find_rule_matches(indexed, rule)
            ),
        )
        return when(size(keyword_hits) > 0, sort_array(flatten(matches))).otherwise(
            array()
        )

    def build_result(words: Column, detections: Column, licenses: Column) -> Column:
        score = coalesce(array_max(licenses["confidence"]), lit(0.0))
        return record(
            n_words=size(words).cast("bigint"),
            detections=detections,
            licenses=licenses,
            score=score,
        )

    return let(
        _words(lower(text), separators),
        lambda words: let(
            let(array_intersect(words, keywords), find_detections),
            lambda detections: let(
                _resolve_overlaps(detections),
                lambda licenses: build_result(words, detections, licenses),
            ),
        ),
    )
