"""Reference SQL definitions of the queries.

A ``.sql`` file next to a query's code defines its expected result over the input tables in DuckDB
SQL, without optimizing for scale. Tests compare each query with its definition. A ``{{name}}``
placeholder expands to another definition as a subquery. If a result is only partly specified, as
with estimates, a differently named file defines the exact part.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a definition as a single SQL statement, expanding placeholders recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
