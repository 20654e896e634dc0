"""Reference SQL (DuckDB dialect) stating what each checkable query returns.

One file per query in `sql/`, named after the query; tables are referenced by their stored names.  Tests
run these over the same tables and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


REFERENCE_SQL: dict[str, str] = load_reference_sql()
