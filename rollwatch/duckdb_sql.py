"""Equivalent DuckDB SQL for validating query results independently.

Each query's SQL is stored in ``<function name>.sql`` next to its module. If a statement references
any common table expression (CTE) in ``plans/shared_tables.sql``, all of them are prepended.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_TABLES = Path(__file__).parent / "plans" / "shared_tables.sql"


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the DuckDB statement for ``query``, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to ``statement`` if it references any of them."""
    shared_ctes = _SHARED_TABLES.read_text(encoding="utf-8")
    cte_names = re.findall(
        r"(\w+)(?: ?\([\w, ]+\))? AS (?:MATERIALIZED )?\(", shared_ctes
    )
    if set(cte_names).isdisjoint(re.findall(r"\w+", statement)):
        return statement
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
