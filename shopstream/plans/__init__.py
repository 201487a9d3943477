"""End-to-end queries over a folder of feed tables, and their reference SQL.

Each query is a function ``(spark, tables_dir) -> DataFrame``. Where a query's result
can be stated in plain SQL, ``sql/<name>.sql`` states it for DuckDB over views named
like the feeds; the tests compare the two.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
