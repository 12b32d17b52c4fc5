"""DuckDB SQL reference implementations of the built-in queries, not designed to scale.

The tests compare each query with its SQL statement. A statement reads tables by name and declares dependencies
on other statements in a ``-- uses:`` line, where ``AS`` aliases a dependency as the input of a shared CTE.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            dependency_name, _, alias = dependency.partition(" AS ")
            ctes |= _steps(dependency_name) | (
                {alias: f"FROM {dependency_name}\n"} if alias else {}
            )
    return ctes | {name: sql}
