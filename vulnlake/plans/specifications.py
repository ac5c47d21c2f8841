"""Independent reference queries, in DuckDB SQL, that specify the results of the exact (non-approximate) jobs.

Each `.sql` file next to a job is a single SELECT over the input tables. A `-- uses: a, b` line makes
the queries in those files available as CTEs of the same names. `iso_time(column)` and
`trimmed(column)` are macros that expand to the expressions in `SQL_MACROS`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_MACROS = {
    "trimmed": "trim($1, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))",
    "iso_time": r"""try_cast(CASE
        WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') THEN $1 || 'T00:00:00Z'
        WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?') THEN $1 || 'Z'
        WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)') THEN $1
    END AS TIMESTAMPTZ)""",
}


def _expand_macros(sql: str) -> str:
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern, lambda match: SQL_MACROS[match[1]].replace("$1", match[2]), sql
    )


@cache
def _load_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parents[1].rglob("*.sql"))
    return {
        path.stem: _expand_macros(path.read_text(encoding="utf-8")) for path in paths
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of the named query in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def list_specifications() -> list[str]:
    """Return the names of all queries, including helpers used only as dependencies."""
    return list(_load_sql_files())


def build_specification(name: str) -> str:
    """Return the named query with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )
