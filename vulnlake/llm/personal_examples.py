"""Synthetic annotated sentences with fake PII and hard negatives, for training when no labelled data is available."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vulnlake.llm.personal_spans import CUE_WORDS, iban_remainder, luhn_sum

# In a template, {d4} expands to four random characters from alphabet "d", and {o} to a random octet (0-255).
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase,
    "U": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "b": string.ascii_letters + string.digits,
}
# Templates that are PII in any context. If present, « and » delimit the span.
_PII_TEMPLATES = {
    "email": [
        "{a5}.{a6}@{a6}.com",
        "{a3}é{a2}@{a5}ü.de",
        "{a6} [at] {a5} [dot] org",
        "{a4}(at){a7}.net",
        "{a5} at {a6} dot com",
        "{a6}.{d2} [at] {a4}{d1} [dot] {a7} [dot] com",
    ],
    "ip": [
        "{o}.{o}.{o}.{o}",
        "2001:{h3}:{h4}::{h4}:{h3}",
        "2{h3}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}",
    ],
    "card": [
        "4{d15}",
        "5{d15}",
        "4{d3} {d4} {d4} {d4}",
        "5{d3}-{d4}-{d4}-{d4}",
        "37{d2} {d6} {d5}",
        "{d3}-{d4} «4{d15}»",
        "«4{d15}» {d2}.{d1}",
    ],
    "phone": [
        "+1 ({n1}{d2}) {d3}-{d4}",
        "«+1 ({n1}{d2}) {d3}-{d4}» {d23}",
        "+{n2} {d2} {d4} {d4}",
        "+{n2}{d10}",
        "({n1}{d2}) {d3}-{d4}",
        "{n1}{d2}-{d3}-{d4}",
        "{n1}{d2}.{d3}.{d4}",
        "0{n1} {d2} {d2} {d2} {d2}",
    ],
    "secret": [
        "AKIA{U16}",
        "ghp_{b36}",
        "AIza{b35}",
        "sk-{b40}",
        "xoxb-{d11}-{b24}",
        "eyJ{b20}.eyJ{b40}.{b43}",
        "password=«{h18}»",
        "password: «{a6}{d3}!»",
        'token = "«{h40}»"',
        "api_key='«{b32}»'",
        "pwd=«{b9}»",
    ],
    "ssn": ["{n1}{d2}-{d2}-{d4}"],
    "iban": [
        "DE00{d18}",
        "FR00 {d4} {d4} {d4} {d4} {d4} {d3}",
        "GB00 WEST {d4} {d4} {d4} {d2}",
    ],
    "address": ["{n1}{d2} M{a5} Street", "{n2} O{a3} H{a4} Road", "{n4} P{a6} Ave"],
}
# Templates that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["{n1}{d9}", "{n1}{d2} {d3} {d4}", "0{n2} {d7}", "0{n3}/{d6}"],
    "secret": ["{h32}", "{h40}", "{h64}", "{b28}"],
    "ssn": ["{d9}", "{d3} {d2} {d4}"],
    "birth_date": [
        "19{d2}-0{n1}-1{d1}",
        "1{d1}.0{n1}.20{d2}",
        "{n1}/2{d1}/19{d2}",
        "March {n1}, 19{d2}",
        "{n1} May 20{d2}",
    ],
}
_NON_PII_TEMPLATES = [
    "{d13}",
    "{d16}",
    "4{d15}",
    "{d19}",
    "978{d10}",
    "{d4} {d4} {d4} {d4} {d4}",
    "19{d2} 19{d2} 20{d2}",
    "0.{d10}",
    "0{d1}.{d2}",
    "{h8}-{d4}-{d4}-{d4}-{h12}",
    "{n3}{d1}.{n3}.{d3}.{n3}",
    "{d1}.{d1}.{d2}.{d1}.{d3}.{d1}",
    "9{d2}.{d3}.{d3}.{d3}",
    "1{d1}:{d2}:{d2}",
    "{a5}@{a6}",
    "{a4}@{n1}x",
    "{a6} at {a5}.{a4}",
    "{a22}{d1}",
    "{a9}/{a6}/{a7}{d2}",
    "AB{d2}{U12}",
    "password=$PASSWORD",
    "token = None",
    "password: <your-password>",
    "secret = {a6}({a3})",
    "token: {a7}",
    "pwd=xxxxxx",
    "sk-{a6}-{a5}-{a7}",
    "{a3}{d10}{a2}",
    "{d3}-{d3}-{d4}-{d5}",
    "+{n1} {d3} {d3}",
    "+{n2}{d5}",
    "20{d2}-0{n1}-2{d1} 1{d1}:{d2}",
]
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def _fill_template(template: str, rng: random.Random) -> tuple[str, str, str]:
    """Fill a template's placeholders with random values and return (prefix, span text, suffix)."""

    def fill_placeholder(match: re.Match) -> str:
        return (
            "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))
            if match[2]
            else str(rng.randrange(256))
        )

    parts = re.split("[«»]", re.sub(r"\{(\w)(\d*)\}", fill_placeholder, template))
    return tuple(parts) if len(parts) == 3 else ("", parts[0], "")


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(
            -luhn_sum([int(char) for char in value[:-1] + "0" if char.isdigit()]) % 10
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )


def _generate_sentence(seed: int) -> dict:
    rng = random.Random(seed)

    def generate_filler(max_words: int) -> str:
        words = (
            rng.choices("aeinrstuhl", k=rng.randint(2, 8))
            for _ in range(rng.randint(0, max_words))
        )
        return "".join("".join(word) + " " for word in words)

    def generate_cue(kind: str) -> str:
        return (
            rng.choice(CUE_WORDS[kind].split())
            + rng.choice([": ", " ", " "])
            + generate_filler(2)
        )

    templates_by_kind = rng.choices(
        [_PII_TEMPLATES, _AMBIGUOUS_TEMPLATES, {"harmless": _NON_PII_TEMPLATES}],
        [4, 3, 3],
    )[0]
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in templates_by_kind.items()
            for template in templates
        ]
    )
    has_cue = rng.random() < 0.45
    is_pii = (
        templates_by_kind is _PII_TEMPLATES
        or templates_by_kind is _AMBIGUOUS_TEMPLATES
        and has_cue
    )
    prefix, value, suffix = _fill_template(template, rng)
    cue_text = (
        generate_cue(kind)
        if has_cue
        else generate_cue("harmless") * (not is_pii and rng.random() < 0.5)
    )
    prefix = generate_filler(8) + cue_text + prefix
    value = _with_check_digits(kind, value)
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    suffix += rng.choice([" ", " ", ", ", ". ", "\n"]) + generate_filler(6)
    return {"text": prefix + value + suffix, "spans": [span] * is_pii}


def generate_sentences(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate `count` deterministic rows of (text, spans)."""
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = list(map(_generate_sentence, batch["id"].to_pylist()))
            yield pa.RecordBatch.from_pylist(
                sentences,
                pa.schema({"text": pa.string(), "spans": pa.list_(span_type)}),
            )

    return spark.range(count, numPartitions=count // 2500 + 1).mapInArrow(
        render_batches, f"text string, spans {_SPANS_SCHEMA}"
    )
