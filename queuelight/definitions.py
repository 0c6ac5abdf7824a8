"""Reference SQL queries for the job outputs, in the DuckDB dialect.

Each ``sql`` directory contains one file per output, written for clarity rather than scale. A query can
reference the input tables and other queries by name, and can use the macros in ``functions/macros.sql``.
The tests compare each job with its reference query; the jobs themselves never run these queries.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_MAX_MACRO_DEPTH = 12


def sql_definition(name: str) -> str | None:
    """Return a self-contained SELECT over the input tables, or None if the job has no SQL equivalent."""
    paths = {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
    if name not in paths:
        return None
    statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = paths[query_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in paths and dependency not in statements:
                add_with_dependencies(dependency)
        statements[query_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in statements.items()
    )
    return expand_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def expand_macros(sql: str) -> str:
    """Inline all macro calls so that the query runs without creating the macros first."""
    macros_sql = (_PACKAGE_DIR / "functions" / "macros.sql").read_text(encoding="utf-8")
    arg_pattern = r"[^()]*"
    for _ in range(_MAX_MACRO_DEPTH):
        arg_pattern = rf"(?:[^()]|\({arg_pattern}\))*"
    # A macro only calls macros defined before it, so a single pass in reverse order expands them all.
    for name, body in reversed(
        re.findall(r"CREATE MACRO (\w+)\(arg\) AS\s+(.*?);\n", macros_sql, re.DOTALL)
    ):
        template = body.replace("\\", r"\\").replace("arg", r"(\1)")
        sql = re.sub(rf"\b{name}\(({arg_pattern})\)", f"({template})", sql)
    return sql
