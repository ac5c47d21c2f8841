"""Token-based syntax validation and construct counts for Java source files.

Comments and literals are masked first so that their contents are not counted. No AST is built: each
counted construct can be identified from its surrounding tokens. A file is considered parsed if its
literals and comments are terminated, its brackets are balanced, its top level contains only package,
import and type declarations, its class bodies contain members, its statements are terminated, and it
has no adjacent tokens that the grammar forbids. Errors that require more context are not detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    substring,
    when,
)

from vulnlake.functions.arrays import coalesce_array
from vulnlake.functions.columns import (
    any_of,
    case_when,
    let,
    map_value,
    fill_null,
    record,
)
from vulnlake.functions.text import contains_any, occurrences

# Method name substrings that flag a call as risky.
RISKY_CALLS = (
    "executeQuery",
    "execute",
    "createStatement",
    "ProcessBuilder",
    "eval",
    "innerHTML",
    "readObject",
)

# Outside comments and literals, any non-ASCII character is treated as part of an identifier.
_NAME_CHARACTER = r"[\w$\x{80}-\x{10FFFF}]"
_NAME_START = rf"(?<!{_NAME_CHARACTER})"
_NAME_END = rf"(?!{_NAME_CHARACTER})"
_NAME = rf"{_NAME_CHARACTER}++"
_DOTTED_NAME = rf"{_NAME}(?:\s*+\.\s*+{_NAME})*+"
_TYPE_ARGUMENTS = r"<[\w$\x{80}-\x{10FFFF}\s,.?&<>\[\]]*>"

# Patterns that `_normalise_source` removes or replaces.
_COMMENT = r"//[^\n]*+|/\*(?s:.*?)\*/|\A\uFEFF"
_LITERAL = (
    r'"""(?:[^"\\]++|\\(?s:.)|"(?!""))*+"""'
    r"""|"(?:[^"\\\n]++|\\.)*+"|'(?:[^'\\\n]++|\\.)++'"""
)
_ANNOTATION = rf"@(?!interface{_NAME_END})\s*+{_DOTTED_NAME}"
_OBJECT_CREATION = rf"new(?<!{_NAME_CHARACTER}new)\s++{_DOTTED_NAME}"
_RECORD_HEADER = rf"record(?<!{_NAME_CHARACTER}record)\s++{_NAME}(?=\s*+[(<])"

# An identifier followed by `(` is a method declaration if a return type precedes it, and a call otherwise.
_NON_METHOD_KEYWORDS = "if|for|while|switch|catch|try|synchronized|return|throw|assert|else|do|case|yield|new|this|super"
_CALL_PREFIX_KEYWORDS = "return|throw|assert|else|do|case|yield"
_CONSTRUCTOR_MODIFIERS = "public|protected|private"
_PARAMETERS = r"\((?:[^()]++|\([^()]*+\))*+\)"
_BODY_OR_THROWS = rf"\s*+(?:\{{|throws{_NAME_END})"
_RETURN_TYPE = (
    rf"{_NAME_START}(?={_NAME}[\s<\[])(?!(?:{_CALL_PREFIX_KEYWORDS}|{_CONSTRUCTOR_MODIFIERS}){_NAME_END}){_NAME}"
    rf"(?:\s*+{_TYPE_ARGUMENTS})?(?:\s*+\[\s*+\])*+"
)
_METHOD_NAME = (
    rf"{_NAME_START}(?={_NAME}\s*+\()(?!(?:{_NON_METHOD_KEYWORDS}){_NAME_END}){_NAME}"
)
_METHOD_HEADER = rf"{_RETURN_TYPE}\s*+{_METHOD_NAME}(?=\s*+{_PARAMETERS}(?:{_BODY_OR_THROWS}|\s*+(?:;|default{_NAME_END})))"
_CALL = rf"{_METHOD_NAME}(?!\s*+{_PARAMETERS}{_BODY_OR_THROWS})"

# Top-level grammar of a file, matched after all bracket contents have been removed.
_PREAMBLE = r"\s*+(?:;\s*+|(?:package|import)\s[^;{}()]++;\s*+|@\s*+(?:\(\s*+)?+)*+"
_TYPE_MODIFIERS = (
    "public|protected|private|abstract|static|final|strictfp|sealed|non-sealed"
)
_TYPE_HEADER = (
    rf"(?:(?:{_TYPE_MODIFIERS})\s++|@\s*+(?:\(\s*+)?+)*+"
    r"(?:(?:class|interface|enum)\s|record#)[^;{]*+\{"
)
_COMPILATION_UNIT = rf"\A{_PREAMBLE}(?:{_TYPE_HEADER}[\s;]*+)*+\z"
# Valid start of a Java file. Most non-Java code fails on its first token, which short-circuits all other checks.
_FILE_START = rf"\A\s*+(?:[;@]|(?:package|import|{_TYPE_MODIFIERS}|class|interface|enum)\s|record#|\z)"

# Java keywords: modifiers, other reserved words (excluding types and values), and contextual keywords.
_MODIFIERS = "public|protected|private|abstract|static|final|strictfp|native|synchronized|transient|volatile|default"
_RESERVED_KEYWORDS = (
    "assert|break|case|catch|class|continue|do|else|enum|extends|finally|for|if|implements|import|instanceof"
    "|interface|new|package|return|super|switch|throw|throws|try|while"
)
_CONTEXTUAL_KEYWORDS = "sealed|non|permits|yield|when|record"
_PRIMITIVES = "boolean|byte|char|short|int|long|float|double|void"
_NON_KEYWORD_NAME = rf"{_NAME_START}(?={_NAME_CHARACTER})(?!(?:{_MODIFIERS}|{_RESERVED_KEYWORDS}|{_CONTEXTUAL_KEYWORDS}){_NAME_END}){_NAME}"

# Token sequences that are invalid in any context.
_INVALID_SEQUENCES = (
    r"""["'`\x02\x03]|/\*|#(?<!record#)|\\(?!u)""",
    rf"{_NAME_START}(?:(?:if|for|while|switch|catch){_NAME_END}(?!\s*+\()|try{_NAME_END}(?!\s*+[({{])|finally{_NAME_END}(?!\s*+\{{))",
    rf"[^;}}\s]\s*+{_NAME_START}else{_NAME_END}|[^}}\s]\s*+{_NAME_START}(?:catch|finally){_NAME_END}",
    r"(?:[=/%&|^!~]|\*(?<![.\s]\*)|\+(?<!\+\+)|-(?<!--)|\.(?<!\d\.))\s*+[;,)\]}]|,\s*+[,)\]]",
    r"[;{(\[,]\s*+[=*/%&|^]|=\s++=|[(\[;]\s*+,",
    rf"{_NAME_START}(?:(?:{_MODIFIERS}|{_RESERVED_KEYWORDS})\s*+=(?!=)|(?:{_PRIMITIVES})\s*+[=;])",
    rf"{_NAME_START}(?={_NAME}\s++{_NAME})(?:{_NON_KEYWORD_NAME}\s++(?:\d|{_NON_KEYWORD_NAME}\s++{_NON_KEYWORD_NAME})|(?:this|\d\w*+)\s++{_NON_KEYWORD_NAME})",
)

# Each bracket kind has a one-character tag: C = class body, E = enum constants, L = value list, N = enum constant
# arguments, K = constructor parameters, M = method parameters or call arguments. Any other bracket is its own tag.
# The patterns below match a piece (the text up to and including the next bracket) prefixed with two tags: that of the
# enclosing bracket, then that of the bracket closed just before the piece, or `<` at the start of a scope.
_CLOSING_BRACKETS = {
    **dict.fromkeys("{CEL", "}"),
    **dict.fromkeys("(NKM", ")"),
    "[": "]",
}
_MEMBER_START = r"(?s)\A(?:C[<{CE]|[CE].*;)\s*+"
_BRACE_KINDS = {
    "C": rf"(?:class|interface)(?<![.{_NAME_CHARACTER}]class)(?<!{_NAME_CHARACTER}interface)\s++{_NAME}[^;]*+\z",
    "E": rf"{_NAME_START}enum\s[^;]*+\z",
    "L": r"(?:[=,]|default|\A[(LM]<|\A.\[)\s*+\{\z",
}
_PARENTHESIS_KINDS = {
    "N": rf"\AE.[^;]*{_NAME_CHARACTER}\s*+\(\z",
    "K": rf"{_MEMBER_START}(?:@\s*+|(?:{_MODIFIERS})\s++)*+{_NON_KEYWORD_NAME}\s*+\(\z",
    "M": rf"(?s)\A...*{_NAME_START}(?={_NAME}\s*+\(\z){_NON_KEYWORD_NAME}",
}
_MEMBER = (
    rf"(?:{_MODIFIERS}|{_CONTEXTUAL_KEYWORDS}|class|interface|enum|instanceof){_NAME_END}"
    rf"|(?={_NON_KEYWORD_NAME})(?:{_NAME}\s*+\(|{_DOTTED_NAME}\s*+(?:[<\[@.]|{_NAME}))"
)
_MISPLACED_SYNTAX = "|".join(
    (
        rf"\A.K(?!{_BODY_OR_THROWS})",
        rf"\A.M\s*+(?!(?:throws|default|instanceof|when){_NAME_END}){_NAME}",
        r"(?s:\A[{C](?:[(M\[]|..*[^;:\s])\s*+\}\z)",
        rf"{_MEMBER_START}(?={_NAME})(?!{_MEMBER})",
    )
)

_DECLARATION_MARKER = "\x01"


def _normalise_source(text: Column) -> Column:
    """Strip comments, replace string and character literals with 0, and remove names that only look like calls."""
    normalised = regexp_replace(
        text, rf"""{_COMMENT}|(?=(["']))(?:{_LITERAL})""", "\x02$1\x03"
    )
    replacements = {
        "\x02\x03": " ",
        "\x02.\x03": " 0 ",
        _ANNOTATION: "@ ",
        _OBJECT_CREATION: "new",
        _RECORD_HEADER: "record#",
    }
    for pattern, replacement in replacements.items():
        normalised = regexp_replace(normalised, pattern, replacement)
    return normalised


def _after_piece(state: Column, piece: Column, tagged_piece: Column) -> Column:
    """Advance the `_parse_structure` state by one piece. `tagged_piece` is the piece prefixed with its two tags."""

    def classify_bracket(kind_patterns: dict[str, str]) -> Column:
        return case_when(
            (
                (tagged_piece.rlike(pattern), kind)
                for kind, pattern in kind_patterns.items()
            ),
            bracket,
        )

    bracket = substring(piece, -1, 1)
    enclosing_kind = substring(tagged_piece, 1, 1)
    outer_stack = substr(state["open"], lit(2))
    kinds_by_bracket = {
        "{": classify_bracket(_BRACE_KINDS),
        "(": classify_bracket(_PARENTHESIS_KINDS),
        "[": bracket,
    }
    opened_kind = case_when(
        (bracket == opener, kind) for opener, kind in kinds_by_bracket.items()
    )
    stack_top = when((enclosing_kind == "E") & piece.contains(";"), "C").otherwise(
        enclosing_kind
    )
    # An enum constant with a body is never counted as a call, so it does not need to be tracked.
    has_body = (state["last"] == "N") & piece.rlike(r"\A\s*+\{")
    constants = when(
        has_body, F.filter(state["constants"], lambda _, index: index > 0)
    ).otherwise(state["constants"])
    name = regexp_extract(piece, rf"{_NAME_START}({_NAME})\s*+\(\z", 1)

    def build_next_state(kind: Column) -> Column:
        transitions = [
            (tagged_piece.rlike(_MISPLACED_SYNTAX), None),
            (kind.isNotNull(), concat(kind, stack_top, outer_stack)),
            (~bracket.isin(*")]}"), state["open"]),
            (map_value(enclosing_kind, _CLOSING_BRACKETS) == bracket, outer_stack),
        ]
        return record(
            open=case_when(transitions),
            last=when(kind.isNull(), enclosing_kind).otherwise("<"),
            top=when(enclosing_kind == "T", concat(state["top"], piece)).otherwise(
                state["top"]
            ),
            constants=when(kind == "N", concat(array(name), constants)).otherwise(
                constants
            ),
        )

    return let(opened_kind, build_next_state)


def _parse_structure(tokens: Column) -> Column:
    """Return the names of enum constants with arguments and no body, or null if the Java structure is invalid.

    Folds over the bracket-terminated pieces of the source. The state holds the stack of open
    brackets, which becomes null at the first error, and the top-level text outside all brackets.
    """

    def consume_piece(state: Column, piece: Column) -> Column:
        tagged_piece = concat(
            substring(state["open"], 1, 1), state["last"], lit(" "), piece
        )
        return when(
            state["open"].isNotNull(),
            let(tagged_piece, lambda tagged: _after_piece(state, piece, tagged)),
        )

    enum_constants = aggregate(
        regexp_extract_all(tokens, lit(r"[^(){}\[\]]*+[(){}\[\]]?"), 0),
        record(
            open=lit("T"),
            last=lit("<"),
            top=lit(""),
            constants=array().cast("array<string>"),
        ),
        consume_piece,
        lambda state: when(
            (state["open"] == "T") & state["top"].rlike(_COMPILATION_UNIT),
            state["constants"],
        ),
    )
    return when(
        tokens.rlike(_FILE_START) & ~any_of(map(tokens.rlike, _INVALID_SEQUENCES)),
        enum_constants,
    )


def _counts(
    marked_source: Column, calls: Column, constants: Column
) -> dict[str, Column]:
    """Count syntax constructs.

    In `marked_source`, a marker replaces each method's return type and name, so only calls remain as `name(`.
    """

    def count_keyword(keyword: str, followed_by: str = _NAME_END) -> Column:
        return regexp_count(
            marked_source,
            lit(rf"{keyword}(?<![.{_NAME_CHARACTER}]{keyword}){followed_by}"),
        )

    def count_risky_calls(names: Column) -> Column:
        return size(
            F.filter(
                names, lambda name: contains_any(name, RISKY_CALLS) | (name == "exec")
            )
        )

    return {
        "method_declarations": occurrences(marked_source, _DECLARATION_MARKER),
        "class_declarations": count_keyword("class", rf"\s++{_NAME}"),
        "if_statements": count_keyword("if"),
        "for_loops": count_keyword("for"),
        "while_loops": greatest(count_keyword("while") - count_keyword("do"), lit(0)),
        "try_blocks": count_keyword("try"),
        "method_calls": size(calls) - fill_null(array_size(constants), 0),
        "risky_calls": count_risky_calls(calls)
        - count_risky_calls(coalesce_array(constants)),
        "concatenations": occurrences(marked_source, "+")
        - 2 * occurrences(marked_source, "++"),
    }


def parse_java_syntax(text: Column) -> Column:
    """Return a struct with a `parsed` flag and nine syntax counts, which are 0 if the text does not parse as Java."""

    def build_syntax_struct(tokens: Column, constants: Column) -> Column:
        is_parsed = constants.isNotNull()
        return let(
            when(
                is_parsed, regexp_replace(tokens, _METHOD_HEADER, _DECLARATION_MARKER)
            ).otherwise(""),
            lambda marked_source: let(
                regexp_extract_all(marked_source, lit(_CALL), 0),
                lambda calls: record(
                    parsed=is_parsed, **_counts(marked_source, calls, constants)
                ),
            ),
        )

    return let(
        _normalise_source(text),
        lambda tokens: let(
            _parse_structure(tokens),
            lambda constants: build_syntax_struct(tokens, constants),
        ),
    )
