"""Reference SQL definitions of the tables and reports, in DuckDB's dialect.

Each definition is in a ``sql`` folder next to its Spark implementation. The definitions favour
clarity over performance and share no code with the Spark jobs. The tests compare the two outputs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def inline_dependencies(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as CTEs, so that it reads only source tables."""
    definitions = _load_sql_statements()
    dependencies = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in definitions and name not in dependencies:
                collect_dependencies(definitions[name])
                dependencies[name] = definitions[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def get_sql_definition(name: str) -> str:
    """Return a single query that computes the table or report ``name`` from the source tables."""
    return inline_dependencies(_load_sql_statements()[name])
