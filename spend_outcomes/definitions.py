"""Reference SQL that defines each query's expected result, in DuckDB's dialect.

The statements are stored in ``sql`` directories next to the queries, and tests validate the Spark
jobs against them. A statement reads source tables and other statements, and declares its
dependencies in a "-- uses: a, b" line.
"""

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the names of all statements."""
    return sorted(_load_sql_statements())


def sql(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, so it reads only source tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependency_order(name: str) -> list[str]:
    """Return the names of a statement and its transitive dependencies in topological order."""
    uses_match = re.search(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependency_order(dep)), name]
        )
    )
