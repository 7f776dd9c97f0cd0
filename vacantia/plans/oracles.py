"""Reference SQL for queries whose result plain SQL can state, one `<query>.sql` file each in the `sql` folder
beside this module. The SQL is written for DuckDB over the tables registered as views under their names; the tests
run it next to the Spark job and compare the two results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
