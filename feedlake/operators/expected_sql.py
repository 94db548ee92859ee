"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file in ``sql/`` computes one query straight from the landed
tables, registered as views under their table names. The test suite runs
them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
