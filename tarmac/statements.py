"""Reference DuckDB SQL that defines the expected result of each query.

Statements are stored in the ``sql`` directory of the package whose queries they describe. They are
written for clarity and share no code with the Spark plans that are tested against them. A statement
starting with ``-- uses: a, b`` can read the results of statements ``a`` and ``b`` as tables.
"""

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including shared dependencies."""
    return list(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a statement with its dependencies as CTEs, ready to run against views of the tables."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    cte_definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]}\n)" for cte in cte_names
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_sql_files()[name].partition("\n")[0]
    dependencies = (
        first_line.removeprefix(USES_DIRECTIVE).split(",")
        if first_line.startswith(USES_DIRECTIVE)
        else []
    )
    return [
        cte for dep in dependencies for cte in _resolve_dependencies(dep.strip())
    ] + [name]
