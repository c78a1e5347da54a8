"""Reference SQL (DuckDB dialect) defining each job's output, used as documentation and in tests.

A job's definition is stored in `sql/<job name>.sql` in its package. Definitions can reference the
stored feeds and the shared views in `sources/sql/` as tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's self-contained SQL query over the feeds, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return with_shared_views(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_views(statement: str) -> str:
    """Prepend CTEs for the shared views that `statement` references, directly or transitively."""
    available_views = {
        sql_file.name.removesuffix(".sql"): sql_file.read_text()
        for sql_file in (files("reeltally.sources") / "sql").iterdir()
    }
    ctes = []

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in available_views:
                view_sql = available_views.pop(name)
                collect_ctes(view_sql)
                ctes.append(f"{name} AS (\n{view_sql})")

    collect_ctes(statement)
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
