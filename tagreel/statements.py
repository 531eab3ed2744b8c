"""Reference SQL that defines the expected output of each exact job.

Each ``.sql`` file in the library is a single DuckDB query over the input tables, written for readability
rather than scale. The tests validate the Spark jobs against these queries. A file can declare dependencies
on other files with a ``-- uses: one, other`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including shared dependencies."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH\n{ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = _USES_PATTERN.search(_load_sql_files()[name])
    deps = [
        dep
        for direct_dep in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
