"""DuckDB SQL reference implementations of selected corpus jobs, run against views named after the tables."""

from pathlib import Path


def load_sql(job: str) -> str:
    return (Path(__file__).parent / f"{job}.sql").read_text(encoding="utf-8")
