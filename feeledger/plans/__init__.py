"""Named jobs: each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

Some jobs have a DuckDB statement of the same result in ``sql/<job>.sql``,
written independently of the Spark code and used to test it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Jobs that have a DuckDB reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The DuckDB statement computing the same rows as job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
