"""Reference implementations of the jobs in plain DuckDB SQL.

The queries live in the `sql` directory next to each job. They read the source tables `raw_<feed>`
and `landing_lines`, and reference each other by file name. No job runs them: they are written for
readability rather than scale, and the tests compare job output against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_specification(name: str) -> str:
    """Load the query in `<name>.sql` with its dependencies, ready to run against the source tables."""
    return with_dependencies(_SQL_FILES[name].read_text())


def with_dependencies(query: str) -> str:
    """Prepend the specifications that the query references as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _dependencies(query: str) -> dict[str, str]:
    resolved = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        if name in _SQL_FILES and name not in resolved:
            sql = _SQL_FILES[name].read_text()
            resolved |= {**_dependencies(sql), name: sql}
    return resolved
