"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each ``<name>.sql`` is stored next to its Spark implementation. It reads the input tables and can reference other
definitions by name. The definitions favor clear correctness over performance; the tests compare the Spark jobs
against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_definitions())


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the definitions a query transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _load_sql_definitions()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_definitions()[name]), name)
        )
    )


def expand_query(sql: str) -> str:
    """Inline referenced definitions as CTEs so the query depends only on the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_definitions()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_definition_sql(name: str) -> str:
    """Return the named definition as a self-contained query over the input tables."""
    return expand_query(_load_sql_definitions()[name])
