"""PII span detection: rule-validated spans, candidate spans, and feature extraction for the candidates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from vulnlake.llm.batches import to_python_objects

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "secret",
    "ssn",
    "iban",
    "birth_date",
    "address",
)
CONTEXT_CHARS = 48

# Context keywords for each PII kind, in English, German, French and Spanish. "harmless" keywords indicate false positives.
CUE_WORDS = {
    "email": "email mail mailto contact write courriel correo kontakt",
    "ip": "ip host server client address login",
    "card": "card visa mastercard amex credit debit payment karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax whatsapp telefon handy téléphone portable teléfono móvil",
    "secret": "key token secret password bearer credential auth passwort clave contraseña",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
    "address": "address lives live resides home ship deliver",
    "harmless": "order invoice isbn sku serial part version release build commit sha checksum hash digest tracking "
    "ticket ref reference total price amount population section chapter published updated timestamp model",
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class CandidateGenerator(NamedTuple):
    """A candidate rule: spans come from `pattern` or its "value" group, on texts that pass the cheap `hint` prefilter."""

    kind: str
    hint: str
    pattern: regex.Pattern


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )


def iban_remainder(text: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    numbers = (
        str(int(char, 36))
        for char in text[4:] + text[:4]
        if char.isascii() and char.isalnum()
    )
    return int("0" + "".join(numbers)) % 97


def _is_well_formed(kind: str, text: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in text.split(".")]
        return len(octets) == 4 and all(
            len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
        )
    if kind == "card":
        return (
            13 <= len(_extract_digits(text)) <= 19
            and luhn_sum(_extract_digits(text)) % 10 == 0
        )
    if kind == "phone":
        return 9 <= len(_extract_digits(text)) <= 15
    return iban_remainder(text) == 1 if kind == "iban" else True


def _compile_generators(*specs: tuple[str, str, str]) -> tuple[CandidateGenerator, ...]:
    return tuple(
        CandidateGenerator(kind, hint, regex.compile(pattern))
        for kind, hint, pattern in specs
    )


# Lookbehinds and possessive quantifiers keep matching linear-time on long runs; they do not change what matches.
_STRICT_GENERATORS = _compile_generators(
    (
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    ("ip", r"\d\.\d+\.\d+\.\d", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    ("card", r"\d([ -]?\d){12}", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+\d", r"\+[0-9][ ().0-9-]+[0-9]"),
)
_SECRET_NAME_PATTERN = (
    "(?:password|passwd|passwort|pwd|secret|token|api[_-]?key|access[_-]?key)"
)
_AT = r"(?: ?[\[({<](?i:at)[\])}>] ?| @ | AT | at )"
_DOT = r"(?: ?[\[({<](?i:dot)[\])}>] ?| (?i:dot) |\.)"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET_PATTERN = (
    "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way)"
)
CANDIDATE_GENERATORS = _compile_generators(
    ("email", "@", r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]++(?:\.[\w-]++)*+"),
    (
        "email",
        r"(?i)[\[({<]at[\])}>]| @ | dot ",
        rf"(?<![\w.-])[\w.-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,4}}",
    ),
    (
        "ip",
        r"\d\.\d+\.\d+\.\d",
        r"(?<![0-9])(?=(?P<value>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))[0-9]",
    ),
    (
        "ip",
        r":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    ),
    (
        "card",
        r"\d([ .-]?\d){12}",
        r"(?<![0-9])(?=(?P<value>[0-9]{4}([ .-])[0-9]{4,6}(?:\2[0-9]{4,5}){1,2}|[0-9]{13,19})\b)[0-9]",
    ),
    (
        "phone",
        r"\+\d",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
    (
        "phone",
        r"\d{3}[ .-]?\d{4}",
        r"(?<![0-9])(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    (
        "phone",
        r"0\d+[ ./-]\d\d",
        r"0(?<![0-9]0)[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])",
    ),
    (
        "secret",
        "AKIA|ASIA|AIza|gh[opsu]_|xox[abp]-|sk[-_]|eyJ",
        r"(?:A[KS]IA[0-9A-Z]{16}|AIza[\w-]{35}|(?:gh[opsu]_|xox[abp]-|\bsk[-_])[\w-]{16,}+|eyJ[\w.-]{30,}+)",
    ),
    (
        "secret",
        f"(?i){_SECRET_NAME_PATTERN}",
        rf"""(?i){_SECRET_NAME_PATTERN}["']? ?[:=] ?["']?(?P<value>[^\s"',;]{{4,}}+)""",
    ),
    (
        "secret",
        r"\d[A-Za-z]|[A-Za-z]\d",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{20,}+={0,2}",
    ),
    (
        "ssn",
        r"\d{3}[ -]?\d\d[ -]?\d{4}",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
    ),
    (
        "iban",
        r"[A-Z]{2}\d\d",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    (
        "birth_date",
        r"(19|20)\d\d",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?![0-9])",
    ),
    (
        "birth_date",
        r" (19|20)\d\d",
        rf"\b(?:[0-9]{{1,2}} {_MONTH_PATTERN}|{_MONTH_PATTERN} [0-9]{{1,2}},) [0-9]{{4}}\b",
    ),
    (
        "address",
        rf"\d [A-Z].{{1,40}} {_STREET_PATTERN}\b",
        rf"\b[0-9]{{1,5}}(?: [A-Z][a-z]{{1,20}}){{1,3}} {_STREET_PATTERN}\b",
    ),
)
_PREFILTER_PATTERN = "|".join(
    f"(?:{hint})"
    for hint in (
        r"[0-9@:=]",
        *(g.hint for g in CANDIDATE_GENERATORS if r"\d" not in g.hint),
    )
)
_WORD = regex.compile(r"\p{L}+")
_PLACEHOLDER = regex.compile(r"(?i)^[$<{%*]|[(\[]|^(?:none|null|true|false|x+)$|your")
_CUE_SETS = {kind: frozenset(words.split()) for kind, words in CUE_WORDS.items()}


class SpanFinder:
    """Finds PII spans in a block of texts. A vectorized prefilter on the hints selects the patterns to run on each text."""

    def __init__(self, texts: pa.Array):
        self.rows = np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
        self.hinted = texts.take(self.rows)
        self.texts = dict(zip(self.rows.tolist(), to_python_objects(self.hinted)))

    def _matches(
        self, generators: tuple[CandidateGenerator, ...]
    ) -> Iterator[tuple[int, int, Span]]:
        for generator_index, (kind, hint, pattern) in enumerate(generators):
            group = pattern.groupindex.get("value", 0)
            for row in self.rows[
                np.flatnonzero(pc.match_substring_regex(self.hinted, hint))
            ].tolist():
                for match in pattern.finditer(self.texts[row]):
                    yield row, generator_index, Span(kind, *match.span(group))

    def proven(self) -> Iterator[tuple[int, Span]]:
        """Yield (row, span) for each kind's leftmost strict matches that pass format validation."""
        for row, _, span in self._matches(_STRICT_GENERATORS):
            if _is_well_formed(span.kind, self.texts[row][span.start : span.end]):
                yield row, span

    def candidates(self) -> Iterator[tuple[int, Span, list[float]]]:
        """Yield (row, span, features) for every candidate generator match. Spans may overlap."""
        for row, generator_index, span in self._matches(CANDIDATE_GENERATORS):
            yield row, span, _extract_features(self.texts[row], span, generator_index)


def _cue_proximity(words: list[str], kind: str) -> float:
    return next(
        (
            1 / distance
            for distance, word in enumerate(words, 1)
            if word in _CUE_SETS[kind]
        ),
        0.0,
    )


def _extract_features(text: str, span: Span, generator_index: int) -> list[float]:
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    preceding_words = _WORD.findall(before.lower())[::-1]
    digits = _extract_digits(value)
    length = len(value)
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    pii_cue = _cue_proximity(preceding_words, span.kind)
    harmless_cue = _cue_proximity(preceding_words, "harmless")
    return [
        *(generator_index == index for index in range(len(CANDIDATE_GENERATORS))),
        *(
            length,
            len(digits),
            len(digits) / length,
            sum(map(str.isupper, value)) / length,
            entropy,
        ),
        *(value.count(separator) for separator in " -.(:"),
        *(
            digits[0] if digits else -1,
            _is_well_formed(span.kind, value),
            bool(_PLACEHOLDER.search(value)),
        ),
        *(pii_cue, harmless_cue, pii_cue - harmless_cue),
        before[-1:].isalnum() + after[:1].isalnum(),
        (before[-2:-1].isdigit() and before[-1] != " ")
        + (after[1:2].isdigit() and after[0] != " "),
        before[-2:-1].isdigit() + after[1:2].isdigit(),
    ]
