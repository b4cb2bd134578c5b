"""DuckDB reference SQL that defines the expected results of the built-in queries.

The statements use direct value comparisons and naive joins, so they are independent of the Spark implementation.
They return every column except ``load_timestamp`` and expect each table as a view of the same name.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("snapdiff.plans") / "sql"
_SHARED_SUBQUERIES = "shared_subqueries"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}
        - {_SHARED_SUBQUERIES}
    )


def load_sql_statement(query_name: str) -> str:
    """Load a query's SQL and prepend the shared subqueries to form an executable statement."""
    ctes, body = (
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for name in (_SHARED_SUBQUERIES, query_name)
    )
    return f"{ctes}SELECT * FROM (\n{body})"
