"""Tests for PII detection on hand-written sentences, and for rule-validated spans against reference regexes."""

import hashlib
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    random_fragment_texts,
    random_text,
)
from vulnlake.llm import jobs
from vulnlake.llm.personal_data import PersonalDataModel
from vulnlake.llm.personal_examples import generate_sentences

# All addresses, numbers and credentials in this file are fake test data.
REDACTION_CASES = {
    "😀 Write to ann.lee@example.org or bob [at] example [dot] com.": "😀 Write to [EMAIL] or [EMAIL].",
    "Call (202) 555-0143 from 192.0.2.7 today": "Call [PHONE] from [IP] today",
    "my mobile is 2025550143": "my mobile is [PHONE]",
    "then +1 (202) 555-0143 4111111111111111 came": "then [PHONE] [CARD] came",
    "SSN 219-09-9999, born 1984-03-12, of 12 Maple Street": "SSN [SSN], born [BIRTH_DATE], of [ADDRESS]",
    "use password=9f8d3be313175c3ae3 here": "use password=[SECRET] here",
    'token = "0641917ea4e9feb9cda83477b57ac265"': 'token = "[SECRET]"',
    "pay to DE89 3704 0044 0532 0130 00 soon": "pay to [IBAN] soon",
}
NON_PII_TEXTS = [
    "Order 2025550143 was published 1984-03-12 at 10:45:30.",
    "Fixed in commit 0641917ea4e9feb9cda83477b57ac2654884f485, see ISBN 9780306406158.",
    "Set password=$PASSWORD and compare 999.300.400.500 with 0.1234567891",
    random_text(0, 300),
]
FRAGMENTS = "a|_|@|@b.c|.|.1|255|256|007|+|+1 (|) |-| |é|4111|1111|٣".split("|")


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def plain_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return PersonalDataModel.fit(generate_sentences(spark))


def test_redacts_pii_without_false_positives(spark, model):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    assert evaluate_on_texts(spark, texts, model.redact) == [
        REDACTION_CASES.get(text, text or "") for text in texts
    ]


def test_validated_spans_match_reference_regexes(spark, model):
    texts = [
        *random_fragment_texts(FRAGMENTS, 4000, 30),
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+4222222222222",
    ]
    actual = [
        [tuple(s.values())[:3] for s in spans if s["proven"]]
        for spans in evaluate_on_texts(spark, texts, model.find)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {pii_type for spans in actual for pii_type, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redacts_pii_after_long_repetitive_prefix(spark, model):
    texts = [
        f"{filler * 200_000} 192.0.2.7 x@example.org"
        for filler in ("a", "z.", "7", "no ")
    ]
    assert all(
        text.endswith(" [IP] [EMAIL]")
        for text in evaluate_on_texts(spark, texts, model.redact)
    )


def test_job_reports_validated_spans_and_secrets(supplied):
    rows_by_doc_id = {
        row["doc_id"]: row for row in supplied.rows(jobs.personal_data_scan)
    }
    for doc in supplied.table("documents"):
        row, spans = rows_by_doc_id[doc["doc_id"]], [
            ":".join(map(str, span)) for span in plain_spans(doc["text"])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )
        assert set(spans) <= set(row["spans"].split(","))
        assert row["spans"].count("secret") == len(
            re.findall("AKIA|password=|token = ", doc["text"])
        )
        assert row["n_spans"] == 0 or re.search("[0-9]|AKIA", doc["text"])
