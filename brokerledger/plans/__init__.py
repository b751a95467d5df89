"""End-to-end jobs and named queries.

Each query is a function of ``(spark, tables_dir)`` returning a DataFrame.
Some queries also have reference SQL (in ``sql/``) stating the same result
for DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL file ``sql/<name>.sql``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
