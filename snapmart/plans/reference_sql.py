"""Reference SQL for DuckDB, stating the result of jobs that plain SQL can express.

Each ``sql/<job>.sql`` file runs over views named after the input tables. The tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
