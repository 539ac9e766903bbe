"""Reference implementations of the queries in plain DuckDB SQL.

Each ``sql/<name>.sql`` file next to a query defines its result as simply as possible, without
regard for scalability. Tests compare the two implementations, and analysts can read the SQL as
the specification. A file can select from other files by declaring them in a ``-- uses:`` line.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    lines = _load_sql_files()[name].splitlines()
    deps = [
        dep
        for line in lines
        if line.startswith(_DEPENDENCY_PREFIX)
        for dep in line.split()[2:]
    ]
    return list(
        dict.fromkeys(
            [cte for dep in deps for cte in _resolve_dependencies(dep)] + [name]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (
        package / "sql" for package in files("carelane").iterdir() if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
