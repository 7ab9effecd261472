"""Load the DuckDB reference implementations stored as `.sql` files alongside the queries.

The SQL favors readability over performance, and the tests compare each query against its reference.
A file may begin with `-- uses: a, b` to declare dependencies on other files. `instant(column)` and
`age_label(column)` are macros that expand to the expressions in the files of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_MACRO_PATTERN = re.compile(r"\b(instant|age_label)\(([^()]+)\)")


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file. Estimates and models have none."""
    return name in _SQL_FILES


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"-- uses: (.*)", _read_sql_file(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, reading views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_file(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    statement = f"WITH {ctes}\nSELECT * FROM {name}"
    return _MACRO_PATTERN.sub(
        lambda match: f"(\n{_read_sql_file(match[1]).replace('$value', match[2])})",
        statement,
    )
