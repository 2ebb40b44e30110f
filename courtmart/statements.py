"""Reference SQL statements for validating query results locally with DuckDB.

Each package keeps its statements in `sql/<name>.sql`. They reference landing tables by name and declare dependencies
on other statements with a `-- uses: a, b` line. Surrogate ids are omitted because their values are unspecified.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


def _read_statement(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement named {name}")


def _get_dependencies(name: str) -> list[str]:
    return re.findall(
        r"\w+",
        " ".join(re.findall(r"^-- uses:(.*)$", _read_statement(name), re.MULTILINE)),
    )


def statement(name: str) -> str:
    """Build a single query for the statement `name`, with its transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _get_dependencies(current)
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_statement(cte)})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
