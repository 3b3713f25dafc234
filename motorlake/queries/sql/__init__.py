"""Reference implementations of the queries in plain DuckDB SQL over views of the input tables.

Each file is named after its result. It may select from other files by declaring them as dependencies on a first line
starting with ``-- uses:``. The statements favour the simplest formulation and share no code with the Spark plans.
"""

from collections.abc import Iterator, Mapping
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies prepended as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.glob("*.sql")
    }

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(_resolve_dependencies(name, sql_by_name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}


def _resolve_dependencies(name: str, sql_by_name: Mapping[str, str]) -> Iterator[str]:
    first_line = sql_by_name[name].partition("\n")[0]
    if first_line.startswith(DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(DEPENDENCY_PREFIX).split(","):
            yield from _resolve_dependencies(dependency.strip(), sql_by_name)
    yield name
