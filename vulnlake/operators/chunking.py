"""Split source files into chunks.

A chunker maps a file's text and lines to an array of chunks, each with `line_start`, `line_end` and
`code`. Chunkers use array expressions within a single row, so chunking needs no shuffle or Python
UDF, and lines are never exploded into rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from vulnlake.functions.arrays import find_positions, prefix_sums
from vulnlake.functions.columns import let, fill_null, record
from vulnlake.functions.patterns import to_jvm_pattern, matches
from vulnlake.functions.text import (
    truncate_text,
    contains_any,
    fold_case,
    has_content,
    occurrences,
    split_lines,
)

Chunker = Callable[[Column, Column], Column]

# Patterns for functions, blocks and declarations. Function patterns are (signature before the first `)`, body) pairs.
C_FUNCTION_PATTERNS = (
    r"(?:void|int|char|float|double|struct|static|extern)\s+\*?\w+\s*\([^)]*+",
    r"\)\s*\{[^}]*\}",
)
C_CODE_START_MARKERS = ("int main", "void ", "struct ", "#include")
DEF_FUNCTION_PATTERNS = (r"def\s+\w+\([^)]*+", r"\):(?s:.*?)(?=\n(?:def|class)\s|\z)")
FUNCTION_MARKERS = (
    "def ",
    "function ",
    "public ",
    "private ",
    "protected ",
    "@app.",
    "@GetMapping",
    "@PostMapping",
    "app.get(",
    "app.post(",
)
DECLARATION_PATTERN = (
    r"""^\s*((def|function|public|private|protected|class)\s|const\s+\w+\s*=\s*\(|(get|post)\s+['"]"""
    r"|app\.(get|post|put))"
)
JAVA_DECLARATION_PATTERN = r"(public|private|protected|static|void|class|interface)\s"
PYTHON_DEFINITION_PATTERN = r"^(def|class)\s"
# Report snippets skip leading C preamble lines and start just before the first statement.
C_PREAMBLE_LINE_PATTERN = r"\A\s*(//|/\*|\*|#include|\z)"
C_STATEMENT_PATTERN = r"[=({]|malloc|free|memcpy|strcpy|printf|scanf|if|for|while"

# Line numbers searched for the start of code in a C file; anything before it is treated as a licence header.
C_HEADER_END_RANGE = range(7, 31)
# Minimum number of lines before a class can start a new segment or a brace block can end.
MIN_BLOCK_LINES = 5
SNIPPET_LINES, SNIPPET_LENGTH = 15, 300


def cut(files_df: DataFrame, chunker: Chunker) -> DataFrame:
    """Explode files into one row per chunk, replacing `text` with the chunk's fields."""
    passthrough_cols = [name for name in files_df.columns if name != "text"]
    with_lines_df = files_df.withColumn("_lines", split_lines(col("text")))
    return with_lines_df.select(
        *passthrough_cols, inline(chunker(col("text"), col("_lines")))
    )


def _make_chunk(lines: Column, start: Column, end: Column) -> Column:
    return record(
        line_start=start,
        line_end=end,
        code=array_join(F.slice(lines, start, end - start + 1), "\n"),
    )


def _segment_starts(lines: Column, is_start: Callable[[Column], Column]) -> Column:
    """Return the start line of each segment: line 1 and every line that satisfies `is_start`."""
    return array_union(array(lit(1)), find_positions(lines, is_start))


def _segment_ends(starts: Column, lines: Column) -> Column:
    """Return the end line of each segment, given the sorted start lines of contiguous segments."""
    return transform(
        starts, lambda _, index: coalesce(get(starts, index + 1) - 1, F.size(lines))
    )


def _split_into_segments(lines: Column, starts: Column) -> Column:
    return zip_with(
        starts,
        _segment_ends(starts, lines),
        lambda start, end: _make_chunk(lines, start, end),
    )


def _filter_by_min_length(chunks: Column, characters: int) -> Column:
    return F.filter(chunks, lambda chunk: has_content(chunk["code"], characters))


def _sliding_windows(
    lines: Column,
    size: int,
    step: int,
    first_line: Column | int = 1,
    min_length: int = 1,
) -> Column:
    starts = sequence(lit(first_line), F.size(lines), lit(step))
    windows = transform(
        starts,
        lambda start: _make_chunk(
            lines, start, least(start + (size - 1), F.size(lines))
        ),
    )
    return _filter_by_min_length(windows, min_length)


def _with_index_and_kind(chunks: Column, kind: str) -> Column:
    """Add a zero-based `chunk_index` and a `kind` field to each chunk."""
    return transform(
        chunks,
        lambda chunk, index: chunk.withField("chunk_index", index).withField(
            "kind", lit(kind)
        ),
    )


def _matches_to_chunks(text: Column, pattern: str, matched: Column) -> Column:
    """Convert regex matches to chunks, counting newlines so that identical matches get their own line numbers."""

    def to_chunk(code: Column, newline_total: Column) -> Column:
        return record(
            line_start=newline_total + 1 - occurrences(code, "\n"),
            line_end=newline_total + 1,
            code=code,
        )

    gaps = F.slice(split(text, pattern), 1, F.size(matched))
    newline_counts = zip_with(
        gaps,
        matched,
        lambda gap, code: occurrences(gap, "\n") + occurrences(code, "\n"),
    )
    return zip_with(matched, prefix_sums(newline_counts), to_chunk)


def _function_chunks_or_fallback(
    fallback: Column, text: Column, patterns: tuple[str, str], min_functions: int
) -> Column:
    """Return chunks of kind 'function', or `fallback` if there are fewer than `min_functions`.

    A signature without a body is also matched, then filtered out. Any signatures nested in it end at the same `)`
    and would fail the same way, so consuming them keeps the search linear.
    """
    signature, body = patterns
    pattern = f"{signature}(?:{body})?"
    candidates = let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matched: _matches_to_chunks(text, pattern, matched),
    )
    return let(
        F.filter(candidates, lambda chunk: chunk["code"].contains(")")),
        lambda chunks: when(
            F.size(chunks) >= min_functions, _with_index_and_kind(chunks, "function")
        ).otherwise(fallback),
    )


def line_windows(size: int, step: int) -> Chunker:
    """Return a chunker that emits a window of `size` lines every `step` lines, dropping blank windows."""
    if size < 1 or step < 1:
        raise ValueError("A window needs a size and a step of at least one line.")
    return lambda text, lines: _sliding_windows(lines, size, step)


def c_functions(text: Column, lines: Column) -> Column:
    """Extract C functions up to their first `}`; with fewer than four, use overlapping windows that skip the header."""
    search_lines = F.slice(lines, C_HEADER_END_RANGE.start, len(C_HEADER_END_RANGE))
    marker_pos = get(
        find_positions(
            search_lines,
            lambda line: contains_any(fold_case(line), C_CODE_START_MARKERS),
        ),
        0,
    )
    first_code_line = marker_pos + (C_HEADER_END_RANGE.start - 1)
    windows = _sliding_windows(
        lines,
        size=70,
        step=50,
        first_line=fill_null(first_code_line - 2, 1),
        min_length=101,
    )
    up_to_last_brace = regexp_extract(text, r"(?s)\A.*\}", 0)
    chunks = let(
        up_to_last_brace,
        lambda code: _function_chunks_or_fallback(
            _with_index_and_kind(windows, "window"), code, C_FUNCTION_PATTERNS, 4
        ),
    )
    return _filter_by_min_length(chunks, characters=50)


def _chunk_non_blank_lines(lines: Column, size: int) -> Column:
    """Group non-blank lines into chunks of up to `size` lines, omitting blank lines."""

    def to_chunk(numbers: Column) -> Column:
        code = array_join(
            transform(numbers, lambda line_no: element_at(lines, line_no)), "\n"
        )
        return record(
            line_start=array_min(numbers), line_end=array_max(numbers), code=code
        )

    def group_into_chunks(numbers: Column) -> Column:
        groups = transform(
            numbers,
            lambda _, index: when(index % size == 0, F.slice(numbers, index + 1, size)),
        )
        return transform(array_compact(groups), to_chunk)

    return let(find_positions(lines, has_content), group_into_chunks)


def def_functions(text: Column, lines: Column) -> Column:
    """Extract `def` functions up to the next top-level definition; with none, use groups of five non-blank lines."""
    groups = _with_index_and_kind(_chunk_non_blank_lines(lines, size=5), "lines")
    return _filter_by_min_length(
        _function_chunks_or_fallback(
            groups, text, DEF_FUNCTION_PATTERNS, min_functions=1
        ),
        characters=20,
    )


def marker_segments(text: Column, lines: Column, at_classes: bool = True) -> Column:
    """Split at function and route markers and, if `at_classes`, at classes five or more lines into a segment.

    If no segment is longer than ten characters, the whole file is returned as a single segment.
    """

    def append_if_min_gap(acc: Column, line_no: Column) -> Column:
        has_min_gap = line_no - element_at(acc, -1) >= MIN_BLOCK_LINES
        return when(has_min_gap, array_append(acc, line_no)).otherwise(acc)

    def split_at_classes(start: Column, end: Column) -> Column:
        class_starts = F.filter(
            sequence(start, end),
            lambda line_no: element_at(lines, line_no).contains("class "),
        )
        return aggregate(
            class_starts, array(start).cast("array<int>"), append_if_min_gap
        )

    marker_starts = _segment_starts(
        lines, lambda line: contains_any(line, FUNCTION_MARKERS)
    )
    all_starts = let(
        marker_starts,
        lambda starts: flatten(
            zip_with(starts, _segment_ends(starts, lines), split_at_classes)
        ),
    )
    segments = _filter_by_min_length(
        let(
            all_starts if at_classes else marker_starts,
            lambda starts: _split_into_segments(lines, starts),
        ),
        11,
    )
    whole_file = array(record(line_start=lit(1), line_end=F.size(lines), code=text))
    return let(
        segments, lambda chunks: when(F.size(chunks) > 0, chunks).otherwise(whole_file)
    )


def declaration_segments(text: Column, lines: Column) -> Column:
    """Split at declarations; use eight-line windows if there are fewer than three segments or any exceeds 20 lines."""

    def choose_chunks(starts: Column) -> Column:
        max_lines = array_max(
            zip_with(
                starts, _segment_ends(starts, lines), lambda start, end: end - start + 1
            )
        )
        segments = _with_index_and_kind(_split_into_segments(lines, starts), "segment")
        windows = _with_index_and_kind(
            _sliding_windows(lines, size=8, step=8), "window"
        )
        return when((F.size(starts) >= 3) & (max_lines <= 20), segments).otherwise(
            windows
        )

    return let(
        _segment_starts(
            lines, lambda line: line.rlike(to_jvm_pattern(DECLARATION_PATTERN))
        ),
        choose_chunks,
    )


def brace_blocks(text: Column, lines: Column) -> Column:
    """Extract blocks of more than five lines that contain a declaration and end where the braces balance.

    A fold over the lines tracks the brace depth, whether the current block contains a declaration, and
    the start line of every block so far. Lines after the last closed block are dropped.
    """

    def new_block_state(starts: Column) -> Column:
        return record(depth=lit(0), declared=lit(False), starts=starts)

    def update_state(state: Column, line_no: Column) -> Column:
        line = element_at(lines, line_no)
        starts = state["starts"]
        depth = state["depth"] + occurrences(line, "{") - occurrences(line, "}")
        has_declaration = state["declared"] | matches(line, JAVA_DECLARATION_PATTERN)

        def close_if_complete(block: Column) -> Column:
            is_long_enough = line_no - element_at(starts, -1) >= MIN_BLOCK_LINES
            is_complete = (block["depth"] == 0) & block["declared"] & is_long_enough
            return when(
                is_complete, new_block_state(array_append(starts, line_no + 1))
            ).otherwise(block)

        return let(
            record(depth=depth, declared=has_declaration, starts=starts),
            close_if_complete,
        )

    def build_chunks(state: Column) -> Column:
        next_starts = F.slice(state["starts"], 2, F.size(lines))
        return transform(
            next_starts,
            lambda start, index: _make_chunk(
                lines, get(state["starts"], index), start - 1
            ),
        )

    initial_state = new_block_state(array(lit(1))).cast(
        "struct<depth: int, declared: boolean, starts: array<int>>"
    )
    return aggregate(
        sequence(lit(1), F.size(lines)), initial_state, update_state, build_chunks
    )


def _every_other_in_runs(numbers: Column) -> Column:
    """Return every other element of each run of consecutive numbers, starting with the first."""
    run_starts = array_except(numbers, transform(numbers, lambda number: number + 1))
    run_ends = array_except(numbers, transform(numbers, lambda number: number - 1))
    return flatten(
        zip_with(run_starts, run_ends, lambda start, end: sequence(start, end, lit(2)))
    )


def indented_blocks(text: Column, lines: Column) -> Column:
    """Extract top-level Python definitions, using indentation to find where each ends.

    After the first definition, an unindented statement closes the current block and is dropped, or
    starts a new block if none is open. Every other statement in a consecutive run is therefore dropped,
    and definitions and dropped lines form the block boundaries.
    """

    def find_dropped_lines(definitions: Column) -> Column:
        statements = array_except(
            find_positions(lines, lambda line: line.rlike(r"\A\S")), definitions
        )
        return let(
            F.filter(statements, lambda line_no: line_no > get(definitions, 0)),
            _every_other_in_runs,
        )

    def build_blocks(definitions: Column, dropped: Column) -> Column:
        def to_chunks(starts: Column) -> Column:
            block_starts = array_except(starts, dropped)
            block_ends = array_except(_segment_ends(starts, lines), dropped)
            return zip_with(
                block_starts,
                block_ends,
                lambda start, end: _make_chunk(lines, start, end),
            )

        boundaries = concat(
            array(lit(1)),
            definitions,
            dropped,
            transform(dropped, lambda line_no: line_no + 1),
        )
        return let(
            array_remove(sort_array(array_distinct(boundaries)), F.size(lines) + 1),
            to_chunks,
        )

    return let(
        find_positions(
            lines, lambda line: line.rlike(to_jvm_pattern(PYTHON_DEFINITION_PATTERN))
        ),
        lambda definitions: let(
            find_dropped_lines(definitions),
            lambda dropped: build_blocks(definitions, dropped),
        ),
    )


def with_snippets(chunks_df: DataFrame) -> DataFrame:
    """Add a report `snippet` starting just before each C chunk's first statement, and its `snippet_line`."""

    def extract_snippet(lines: Column) -> Column:
        def find_snippet_start(code_start: Column) -> Column:
            code_lines = F.slice(lines, code_start, F.size(lines))
            statement_line = (
                code_start
                - 1
                + get(
                    find_positions(
                        code_lines, lambda line: matches(line, C_STATEMENT_PATTERN)
                    ),
                    0,
                )
            )
            return greatest(coalesce(statement_line - 1, code_start), lit(1))

        def build_snippet(start: Column) -> Column:
            snippet_text = array_join(F.slice(lines, start, SNIPPET_LINES), "\n")
            return record(
                snippet_line=col("line_start") + start - 1,
                snippet=truncate_text(snippet_text, SNIPPET_LENGTH),
            )

        first_code_line = fill_null(
            get(
                find_positions(
                    lines, lambda line: ~line.rlike(C_PREAMBLE_LINE_PATTERN)
                ),
                0,
            ),
            1,
        )
        return let(let(first_code_line, find_snippet_start), build_snippet)

    return chunks_df.select(
        "*", inline(array(let(split_lines(col("code")), extract_snippet)))
    )
