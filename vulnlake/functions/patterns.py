r"""Regex matching for rule patterns.

In a rule, `.` matches any character except LF, `^` and `$` anchor to the start and end of the text, and
`\b`, `\w`, `\s` and `\d` are ASCII-only. `SearchPattern.of` prepares a plain rule for Spark in three ways:

- It translates `$` and `\b` so that they have these semantics on the JVM.
- It extracts *hints*: literal substrings, at least one of which occurs in every match. Most code
  contains none, and a substring prefilter is many times faster than running the regex.
- It limits backtracking, so that a pattern like `a.*b.*c` or `a[^)]*b` does not rescan the same span
  for every `a`, which takes minutes on a minified file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vulnlake.functions.columns import any_of, evaluate_once
from vulnlake.functions.text import contains_any, fold_case

# Hints of at least this length are selective enough; among those, prefer fewer alternatives.
SELECTIVE_HINT_LENGTH = 4

_CHARACTER_CLASS = r"\[\^?\]?(?:\\.|[^\]\\])*\]"
_TOKEN = re.compile(
    rf"\\Q.*?(?:\\E|\Z)|\\x\w\w|\\.|{_CHARACTER_CLASS}|\.\*\??(?!\+)|\{{[\d,]+\}}|.",
    re.DOTALL,
)
_LITERAL_CHARACTER = r"(?:\\[^A-Za-z0-9\n]|[^\\.^$|?*+()\[\]{}\n])"
_FIXED_LENGTH_SEQUENCE = re.compile(rf"(?:{_LITERAL_CHARACTER}|\[[\w\"']+\])+")
_LITERAL_ALTERNATION = re.compile(
    rf"\({_LITERAL_CHARACTER}+(?:\|{_LITERAL_CHARACTER}+)+\)"
)
# Patterns with inline flags, lookarounds, backreferences, nested character classes or rare escapes are not optimised.
_ADVANCED_SYNTAX = re.compile(
    r"\(\?(?!:)|\\(?![bBdDsSwWnrt]|x\w\w)[A-Za-z0-9]|(?<!\\)\[[^\]]*\[|[^\x00-\x7f]"
)
_JVM_TRANSLATIONS = {
    "$": r"\z",
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}
_RE2_CLASSES = {r"\s": "[:space:]", r"\S": "[:^space:]"}


def _split_atoms(pattern: str) -> list[str]:
    """Tokenise a pattern, treating each top-level group as a single atom."""
    atoms, depth = [], 0
    for token in _TOKEN.findall(pattern):
        if depth:
            atoms[-1] += token
        else:
            atoms.append(token)
        depth += (token == "(") - (token == ")")
    return atoms


def _split_top_level(pattern: str, *separators: str) -> list[str]:
    """Split a pattern on the given separator tokens, ignoring those inside groups."""
    segments = [""]
    for atom in _split_atoms(pattern):
        if atom in separators:
            segments.append("")
        else:
            segments[-1] += atom
    return segments


def _leftmost_match_ends_first(segment: str) -> bool:
    """Check whether the segment matches within a single line and its leftmost match is also the first to end."""
    if _LITERAL_ALTERNATION.fullmatch(segment):
        return not any(
            short in long
            for short, long in permutations(
                _split_top_level(segment[1:-1].lower(), "|"), 2
            )
        )
    return bool(_FIXED_LENGTH_SEQUENCE.fullmatch(segment))


def _split_at_gaps(branch: str) -> tuple[list[str], list[str]]:
    """Split a branch into segments and gaps (`.*` and `[^...]*`). Gaps are returned without their quantifier."""
    atoms = _split_atoms(branch)
    segments = [""]
    gaps = []
    while atoms:
        atom = atoms.pop(0)
        is_negated_class_gap = (
            atom.startswith("[^") and atoms[:1] == ["*"] and atoms[1:2] != ["+"]
        )
        if is_negated_class_gap:
            del atoms[: 1 + (atoms[1:2] == ["?"])]
        if is_negated_class_gap or atom in (".*", ".*?"):
            gaps.append(atom if is_negated_class_gap else ".")
            segments.append("")
        else:
            segments[-1] += atom
    return segments, gaps


def _prefix_excluding(prefix: str, segment: str) -> str:
    """Build a pattern for matches of `prefix` in which no match of `segment` starts. Its repetitions do not recurse."""
    tokens = _TOKEN.findall(prefix)
    parts: list[str] = []
    for prev_token, token, next_token in zip(["", *tokens], tokens, [*tokens[1:], ""]):
        if (
            token in ("*", "+")
            and prev_token not in ("*", "+", "?")
            and next_token not in ("?", "+")
        ):
            parts.append(token if prev_token.startswith("{") else f"{token}?")
        elif (
            token in "()|^$?*+"
            or token in _JVM_TRANSLATIONS
            or token.startswith("{")
            or parts[-2:] == ["(", "?"]
        ):
            parts.append(token)
        else:
            character, quantifier = (
                (".", "*?") if token.startswith(".*") else (token, "")
            )
            is_start = (
                not parts and not quantifier and next_token[:1] not in ("*", "+", "{")
            )
            parts.append(
                character
                if is_start
                else f"(?:(?={character})(?!{segment}){character}){quantifier}"
            )
    return "".join(parts)


def _limit_backtracking(branch: str) -> str:
    """Rewrite a branch so that it matches the same texts but scans each part of a gap only a few times.

    An atomic group commits to a segment's first match wherever a later match cannot do better. If the branch can start
    at many positions, a gap stops at the next match of its prefix, since the search from there covers the rest.
    """
    (prefix, *segments), gaps = _split_at_gaps(branch)
    can_anchor = set(gaps) == {"."} and _leftmost_match_ends_first(prefix)
    rewritten = f"(?m:^)(?>.*?{prefix})" if can_anchor else prefix
    for gap, segment, next_gap in zip(gaps, segments, [*gaps[1:], None]):
        needs_lookahead = (
            not can_anchor and segment and "" not in _extract_literal_hints(prefix)
        )
        gap_char = (
            f"(?:(?!{_prefix_excluding(prefix, segment)}){gap})"
            if needs_lookahead
            else gap
        )
        gap_matches_segment = (
            gap == "."
            or re.fullmatch(_LITERAL_CHARACTER, segment)
            and re.fullmatch(gap, segment[-1], re.IGNORECASE)
        )
        if _leftmost_match_ends_first(segment) and (
            next_gap is None or next_gap == gap and gap_matches_segment
        ):
            rewritten += f"(?>{gap_char}*?{segment})"
        elif _leftmost_match_ends_first(segment) and next_gap == ".":
            rewritten += rf"(?:{gap_char}*?(?=\n){gap_char})??(?>(?:(?!\n){gap_char})*?{segment})"
        else:
            rewritten += f"{gap_char}*?{segment}"
        prefix += f"{gap}*?{segment}"
    return rewritten


def has_repeated_group(pattern: str) -> bool:
    """Check for a repeated group, which the JVM may match recursively, causing a stack overflow on long lines."""
    return any(
        token == ")" and next_token[0] in "*+{"
        for token, next_token in pairwise(_TOKEN.findall(pattern))
    )


def to_re2_pattern(pattern: str) -> str | None:
    """Translate a rule pattern to RE2, whose `\\s` excludes VT. Return None if the semantics could differ."""

    def translate_token(token: str) -> str:
        translated = re.sub(
            r"\\.", lambda escape: _RE2_CLASSES.get(escape[0], escape[0]), token
        )
        return f"[{translated}]" if token in _RE2_CLASSES else translated

    return (
        None
        if _ADVANCED_SYNTAX.search(pattern)
        else "".join(map(translate_token, _TOKEN.findall(pattern)))
    )


def _extract_literal_hints(pattern: str) -> list[str]:
    """Return literals such that every match contains at least one. A branch with no required literal contributes ''."""
    hints = []
    for branch in _split_top_level(pattern, "|"):
        candidates = [[""]]
        for atom, next_atom in pairwise([*_split_atoms(branch), " "]):
            is_required = next_atom[0] not in "?*{"
            if is_required and re.fullmatch(_LITERAL_CHARACTER, atom):
                candidates[-1][0] += atom[-1]
                continue
            if is_required and atom.startswith("("):
                candidates.append(_extract_literal_hints(atom[1:-1].removeprefix("?:")))
            candidates.append([""])
        candidates.sort(
            key=lambda literals: (
                min(SELECTIVE_HINT_LENGTH, *map(len, literals)),
                -len(literals),
            )
        )
        hints += candidates[-1]
    return hints


def to_jvm_pattern(pattern: str, ignore_case: bool = False) -> str:
    """Translate a rule pattern to an equivalent JVM regex."""
    flags = "(?di)" if ignore_case else "(?d)"
    return flags + "".join(
        _JVM_TRANSLATIONS.get(token, token) for token in _TOKEN.findall(pattern)
    )


@dataclass(frozen=True)
class SearchPattern:
    """A valid rule pattern prepared for Spark. `regex` only needs to run on text containing one of the `hints`."""

    regex: str
    hints: list[str]

    @classmethod
    def of(cls, pattern: str, ignore_case: bool) -> SearchPattern:
        if _ADVANCED_SYNTAX.search(pattern):
            return cls(to_jvm_pattern(pattern, ignore_case), [""])
        regex = "|".join(
            _limit_backtracking(branch) for branch in _split_top_level(pattern, "|")
        )
        return cls(to_jvm_pattern(regex, ignore_case), _extract_literal_hints(pattern))

    def lower_case_hints(self) -> list[str]:
        return [hint.lower() for hint in self.hints]


def _found(pattern: str, text: Column, folded: Column | None = None) -> Column:
    """Match each top-level alternative separately. The match is case-insensitive if `folded` is provided."""
    conditions = []
    for branch in (
        [pattern]
        if _ADVANCED_SYNTAX.search(pattern)
        else _split_top_level(pattern, "|")
    ):
        search_pattern = SearchPattern.of(branch, ignore_case=folded is not None)
        has_hint = (
            contains_any(text, search_pattern.hints)
            if folded is None
            else contains_any(folded, search_pattern.lower_case_hints())
        )
        is_literal = re.fullmatch(
            f"{_LITERAL_CHARACTER}*", branch
        ) and not _ADVANCED_SYNTAX.search(branch)
        conditions.append(
            has_hint if is_literal else has_hint & text.rlike(search_pattern.regex)
        )
    return any_of(conditions)


def matches(text: Column, *patterns: str) -> Column:
    """Check whether any pattern matches anywhere in the text (case-sensitive)."""
    return any_of(_found(pattern, text) for pattern in patterns)


@dataclass(frozen=True)
class SearchableText:
    """A text column paired with a case-folded copy that all case-insensitive searches reuse."""

    text: Column
    folded: Column

    def exact(self, *patterns: str) -> Column:
        """Check whether any pattern matches (case-sensitive)."""
        return matches(self.text, *patterns)

    def has(self, *patterns: str) -> Column:
        """Check whether any pattern matches (case-insensitive for ASCII letters only)."""
        return any_of(_found(pattern, self.text, self.folded) for pattern in patterns)


def prepare_searchable_text(
    df: DataFrame, column: str = "code"
) -> tuple[DataFrame, SearchableText]:
    """Add a case-folded copy of the column if it is missing, evaluated once per row.

    Use the returned `SearchableText` with the returned DataFrame.
    """
    folded_column = f"_{column}_folded"
    if folded_column not in df.columns:
        df = df.withColumn(folded_column, evaluate_once(fold_case(col(column))))
    return df, SearchableText(col(column), col(folded_column))
