"""DuckDB SQL reference implementations for testing the Spark plans, written for clarity rather than speed.

Each file in ``sql/`` holds one statement and is named after its result. Its ``-- uses:`` line lists
the files it depends on, which are included as CTEs. A ``{{name}}`` placeholder expands to that query's
full statement, so it can run against tables defined in the enclosing file.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_plain_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_plain_sql(name: str) -> str:
    """Return a self-contained SQL statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_sql_dependencies(dependency)
    return ctes | {
        name: re.sub(r"\{\{(\w+)\}\}", lambda match: load_plain_sql(match[1]), sql)
    }
