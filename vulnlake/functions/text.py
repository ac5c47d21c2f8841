"""String column helpers. Whitespace means space, tab, LF, CR, FF and VT; lengths are in code points."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    decode,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

from vulnlake.functions.columns import any_of, to_flag, fill_null, total

WHITE_SPACE = " \t\n\r\f\v"

# Well-formed UTF-8 multi-byte sequences (RFC 3629).
UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
# The only non-ASCII letters whose lowercase form contains an ASCII letter.
_NON_ASCII_WITH_ASCII_LOWERCASE = (
    "[\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}]"
)


def coalesce_text(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return fill_null(text, "")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: Column, min_length: int = 1) -> Column:
    """Check whether the trimmed text has at least `min_length` characters."""
    return text.rlike(rf"(?s)\A\s*+.{{{min_length - 1}}}\s*+\S")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(r"\S+"))


def occurrences(text: Column, term: str) -> Column:
    """Count non-overlapping occurrences of the term in the text."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(term)))
    return (removed_bytes / len(term.encode())).cast("int")


def count_terms_present(text: Column, terms: Iterable[str]) -> Column:
    """Count how many of the terms occur at least once in the text."""
    return total(to_flag(text.contains(term)) for term in terms)


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms."""
    return any_of(text.contains(term) for term in terms)


def ends_with_any(text: Column, suffixes: Iterable[str]) -> Column:
    """Check whether the text ends with any of the suffixes."""
    return any_of(text.endswith(suffix) for suffix in suffixes)


def split_lines(text: Column) -> Column:
    """Split the text on LF. A trailing empty line is kept, so an empty string has one line."""
    return split(text, "\n")


def line_count(text: Column) -> Column:
    """Count the lines that `split_lines` would return."""
    return occurrences(text, "\n") + 1


def fold_case(text: Column) -> Column:
    """Lowercase the text for searches that are case-insensitive for ASCII letters only."""
    is_ascii = length(text) == octet_length(text)
    masked = regexp_replace(
        text, _NON_ASCII_WITH_ASCII_LOWERCASE, "\N{REPLACEMENT CHARACTER}"
    )
    return lower(when(is_ascii, text).otherwise(masked))


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate the text to `max_length` characters for display, appending '...' if it was longer."""
    return when(
        length(text) > max_length, concat(substring(text, 1, max_length), lit("..."))
    ).otherwise(text)


def decode_dropping_invalid(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping any byte that is not part of a well-formed sequence."""
    latin1_text = decode(raw, "ISO-8859-1")
    cleaned_text = regexp_replace(
        latin1_text, rf"(?=[\x80-\xFF])(?:({UTF8_SEQUENCE})|[\x80-\xFF])", "$1"
    )
    return encode(cleaned_text, "ISO-8859-1").cast("string")


def normalise_newlines(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return when(text.contains("\r"), regexp_replace(text, "\r\n?", "\n")).otherwise(
        text
    )
