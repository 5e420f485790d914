"""Independent SQL statements of what the jobs compute, for cross-checking in DuckDB.

Each ``<job>.sql`` file in this folder states one job's result in plain SQL
over the raw tables (registered as views under their file names). They are
written from the job definitions, not derived from the Spark plans, so a test
comparing both catches a misreading on either side.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"


def all_sql() -> dict[str, str]:
    """Job name → SQL text, for every job that has a statement."""
    if not HERE.exists():
        return {}
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
