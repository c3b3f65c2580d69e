"""Reference SQL queries for validating job results on a second engine.

Each ``<name>.sql`` file is stored next to the job it reimplements. The queries use DuckDB's
dialect, are not optimized for scale, and reference the extracts by name. A ``-- uses: a, b``
line declares dependencies on other SQL files, whose results can then be referenced by name.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return name in _FILES


def sql_for(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies inlined as CTEs."""
    statements: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        sql = _FILES[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_query(dependency)
        statements.setdefault(query_name, sql)

    add_query(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
