"""SQL statements (DuckDB dialect) of what some jobs return, over the raw
tables registered as views under their own names.  Tests compare the jobs with
these statements."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """Every ``sql/<query>.sql`` file, keyed by query name."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
