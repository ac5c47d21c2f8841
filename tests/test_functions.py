"""Test text, regex, date and JSON column expressions against their Python equivalents."""

import json
import random
import re
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from tests.support import collect_rows
from vulnlake.functions import dates, text, weakness_rules, window_rules
from vulnlake.functions.documents import parse_json_object
from vulnlake.functions.patterns import prepare_searchable_text

FRAGMENTS = (
    "select",
    "SELECT ",
    "Query",
    "execute",
    "exec",
    "eval",
    "system",
    "os.",
    "File",
    "path",
    "request",
    "request.",
    "getParameter",
    "Statement",
    "create",
    "secret",
    "(",
    ")",
    "+",
    "=",
    '"',
    "'",
    " ",
    "\n",
    "\r",
    "\v",
    "\u2028",
    "}",
    "x",
    "k",
    "\N{KELVIN SIGN}",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}nsert",
    "é",
    "_",
    "../",
    "f",
    "{",
)


def evaluate_expression(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(expression(col("value")).alias("result")))
    ]


def test_wildcard_patterns_avoid_catastrophic_backtracking_on_long_line(spark):
    """The line contains the patterns' required literals out of order, so the prefilter cannot skip the regex."""
    line_df = spark.range(1).select(
        concat(lit("request."), repeat(lit("query = path + "), 100_000)).alias("code")
    )
    df, code = prepare_searchable_text(line_df.repartition(1))
    is_match = code.has(
        r"query.*=.*\+.*(getParameter|request\.)", r"(File|Path).*\+.*request"
    )
    assert df.select(is_match).first()[0] is False


@pytest.mark.parametrize(
    ("unit", "ending", "rule", "verdicts"),
    [
        (
            "printf(a % b, ",
            ")",
            weakness_rules.c_weaknesses,
            [["CWE-Unknown"], ["CWE-134"]],
        ),
        (
            "malloc(n, ",
            "*",
            weakness_rules.c_weaknesses,
            [["CWE-Unknown"], ["CWE-190"]],
        ),
        ('a="b";', "+", window_rules.context_verdict, ["undecided", "sql"]),
        ('a="b";', "+", window_rules.balanced_verdict, ["undecided", "sql"]),
        ("select a, ", "+b", window_rules.balanced_verdict, ["undecided", "sql"]),
        ("exec (a, ", "+", window_rules.balanced_verdict, ["undecided", "command"]),
        ('execute(s"', "select", weakness_rules.web_weaknesses, [[], ["CWE-89"]]),
        ("open(a, ", "+", weakness_rules.web_weaknesses, [[], ["CWE-22"]]),
    ],
)
def test_rules_scan_entire_megabyte_line_within_time_limit(
    spark, unit, ending, rule, verdicts
):
    line = unit * (1_000_000 // len(unit))
    df, code = prepare_searchable_text(
        spark.createDataFrame([(line,), (line + ending,)], "code string")
    )
    start_time = time.monotonic()
    assert [row[0] for row in df.select(rule(code)).collect()] == verdicts
    assert time.monotonic() - start_time < 60


def test_decode_drops_invalid_utf8_like_python(spark):
    rng = random.Random(2)
    # Synthetic byte sequences, both valid and deliberately malformed.
    fragments = [b"a", b"\x00", "é\ufffd\U0001f600".encode()]
    fragments += [b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90", b"\xe2\x82", b"\x80"]
    blobs = [
        b"".join(rng.choices(fragments, k=6)) + rng.randbytes(rng.randrange(20))
        for _ in range(2000)
    ]
    expected = [blob.decode(errors="ignore") for blob in blobs]
    assert (
        evaluate_expression(spark, blobs, "binary", text.decode_dropping_invalid)
        == expected
    )


def test_term_word_and_line_counts(spark):
    texts = ["", "aaaaa", "é é\u00a0é", " \v\fa\tb\r\n", "\n\n"]
    term_counts = evaluate_expression(
        spark,
        texts,
        "string",
        lambda t: text.occurrences(t, "aa") + text.occurrences(t, "é"),
    )
    assert term_counts == [0, 2, 3, 0, 0]
    assert evaluate_expression(spark, texts, "string", text.word_count) == [
        0,
        1,
        2,
        2,
        0,
    ]
    assert evaluate_expression(spark, texts, "string", text.line_count) == [
        1,
        1,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("length", [1, 2, 5])
def test_has_content_checks_trimmed_length(spark, length):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(" \t\n\r\f\va\xa0\U0001f600", k=rng.randrange(9)))
        for _ in range(2000)
    ]
    expected = [len(value.strip(text.WHITE_SPACE)) >= length for value in texts]
    assert (
        evaluate_expression(
            spark, texts, "string", lambda t: text.has_content(t, length)
        )
        == expected
    )


def test_parse_time_accepts_only_iso_8601_and_normalizes_to_utc(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29T23:00:01.25": datetime(2024, 2, 29, 23, 0, 1, 250_000),
        "2024-02-29T23:00:00-05:00": datetime(2024, 3, 1, 4),
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024",
        "2024-1-1",
        "2024-01-01 10:00:00",
        "2024-01-01T10:00",
    ]
    invalid += [" 2024-01-01", "2024-01-01\n"]
    expected = [timestamp.replace(tzinfo=timezone.utc) for timestamp in valid.values()]
    assert evaluate_expression(
        spark, [*valid, *invalid], "string", dates.parse_time
    ) == expected + [None] * len(invalid)
    utc_dates = evaluate_expression(
        spark, valid, "string", lambda t: dates.utc_date(dates.parse_time(t))
    )
    assert utc_dates == [timestamp.date() for timestamp in expected]


def test_age_in_days_rounds_down(spark):
    timestamps = ["2025-12-31T00:00:01Z", "2025-12-31", "2026-01-01T00:00:01Z"]
    ages = evaluate_expression(
        spark,
        timestamps,
        "string",
        lambda t: dates.age_in_days(dates.parse_time(t), dates.DEFAULT_AS_OF),
    )
    assert ages == [0, 1, -1]


def test_parse_json_object_accepts_only_single_complete_object(spark):
    valid = json.dumps({"a": {"b": [1.5, None]}, "extra": [{"c": "}"}]}, indent=1)
    # Synthetic documents that are deliberately malformed.
    malformed = [
        None,
        "null",
        "[]",
        f"[{valid}]",
        valid + "}",
        valid + " x",
        valid + valid,
    ]
    malformed += ["{'a': {}}", '{"a": 1}', '{}, "x": 1']
    truncated = [valid[:length] for length in range(len(valid))]
    schema = "struct<a: struct<b: array<double>>>"
    parsed = evaluate_expression(
        spark,
        [valid, " {} ", *malformed, *truncated],
        "string",
        lambda t: parse_json_object(t, schema),
    )
    assert parsed == [{"a": {"b": [1.5, None]}}, {"a": None}] + [None] * (
        len(malformed) + len(truncated)
    )
