"""Load the reference queries, in DuckDB SQL, that define each job's expected output.

The queries live in the ``sql`` directory next to the jobs, and the tests compare each job with its query.
A ``${name}`` placeholder expands to the query of that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIRS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)


def read_sql(name: str, *extra_dirs: Path) -> str:
    """Read the named query and recursively inline the queries that it references."""
    for sql_dir in (*extra_dirs, *SQL_DIRS):
        path = sql_dir / f"{name}.sql"
        if path.exists():
            template = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{read_sql(match[1], *extra_dirs)})",
                template,
            )
    raise FileNotFoundError(f"no SQL statement is called {name}")
