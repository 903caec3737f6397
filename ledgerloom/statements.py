"""Reference SQL statements for the job outputs, in DuckDB's dialect.

The statements live in the ``sql`` directory next to each job. They are written for clarity, not
speed, and serve as an independent check of the Spark code. A statement references input tables by
name and declares its dependencies on other statements with a ``-- uses: a, b`` line.
"""

import re
from functools import cache
from pathlib import Path


def list_statement_names() -> set[str]:
    """Return the names of all statements."""
    return set(_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement."""
    return with_dependencies(_files()[name].read_text())


def with_dependencies(sql: str) -> str:
    """Prepend a query's transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for name in line.split(", "):
                body = _files()[name].read_text()
                collect_dependencies(body)
                dependencies.setdefault(name, body)

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
