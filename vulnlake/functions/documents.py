"""Strict parsing of JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, size, when

from vulnlake.functions.columns import let
from vulnlake.functions.text import has_content


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the text into a struct, or return null unless it is exactly one JSON object matching the schema.

    `from_json` stops after the first value and ignores trailing content. To detect that case, the
    text is wrapped in an envelope whose last field is parsed only if there is no trailing content.
    """
    envelope = from_json(
        concat(lit('{"documents":['), text, lit('],"complete":true}')),
        f"documents array<{schema}>, complete boolean, rejected string",
        {"columnNameOfCorruptRecord": "rejected", "allowSingleQuotes": "false"},
    )

    def extract_single_document(parsed: Column) -> Column:
        is_valid = (
            parsed["complete"]
            & parsed["rejected"].isNull()
            & (size(parsed["documents"]) == 1)
        )
        return when(is_valid, get(parsed["documents"], 0))

    return let(envelope, extract_single_document)


def json_parse_error(text: Column, parsed: Column) -> Column:
    """Return the reason `parse_json_object` rejected the text, or null if parsing succeeded."""
    return (
        when(parsed.isNotNull(), lit(None))
        .when(text.isNull(), "unreadable")
        .when(~has_content(text), "empty")
        .when(~text.rlike(r"\A\s*\{"), "not a JSON object")
        .otherwise("malformed JSON")
    )
