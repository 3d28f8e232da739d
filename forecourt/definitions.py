"""Reference SQL definitions of the query results, written for DuckDB.

Each package keeps them in its ``sql`` directory, one file per result. They express the same logic
as the Spark code as simply as possible, ignoring scalability, and the tests compare the two. A
first line of the form ``-- uses: a, b`` declares other definitions that a file reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.*)")


def get_sql_definition(name: str) -> str:
    """Return a self-contained query for the named result, with its dependencies as CTEs."""
    *dependencies, target = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in (*dependencies, target)
    )
    return f"WITH {ctes}\nSELECT * FROM {target}"


def get_defined_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    match = _USES_PATTERN.match(_load_statements()[name])
    direct_deps = match[1].split(", ") if match else []
    all_deps = [
        dep for definition in direct_deps for dep in _resolve_dependencies(definition)
    ]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
