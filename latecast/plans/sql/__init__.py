"""DuckDB SQL reference implementations of the jobs, run against views named after the input tables.

Tests compare each `<job>.sql` with the job of the same name. In any file, `${name}` includes
another file from this directory or `parts/` as a subquery, and `${name:argument}` includes an
expression from `parts/` with the argument substituted for its `@` placeholder.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::([^{}]*))?\}")


def load_statement(name: str, argument: str | None = None) -> str:
    """Read a SQL file and recursively expand its includes."""
    path = SQL_DIR / f"{name}.sql"
    sql = (
        (path if path.exists() else SQL_DIR / "parts" / path.name)
        .read_text(encoding="utf-8")
        .strip()
    )
    if argument is not None:
        sql = sql.replace("@", f"({argument})")
    return INCLUDE_PATTERN.sub(
        lambda match: f"({load_statement(*match.groups())})", sql
    )


def load_job_statements() -> dict[str, str]:
    """Return the expanded SQL for every job that has a SQL file, keyed by job name."""
    return {
        path.stem: load_statement(path.stem) for path in sorted(SQL_DIR.glob("*.sql"))
    }
