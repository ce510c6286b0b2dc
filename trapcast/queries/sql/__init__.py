"""Reference implementations of the queries in plain, unoptimised DuckDB SQL.

Each ``.sql`` file is one SELECT over the input tables. A ``-- uses:`` line declares the other files
it references as tables. The tests compare every query against its reference SQL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all of its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in dict.fromkeys(_steps(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _steps(name: str) -> Iterator[str]:
    for line in _USES_PATTERN.findall(_read_sql_file(name)):
        for dependency in line.split(", "):
            yield from _steps(dependency)
    yield name
