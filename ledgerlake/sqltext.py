"""Load the reference SQL (DuckDB dialect) that defines each job's expected output in tests.

Each statement is a file in the ``sql`` directory next to its job. A ``-- uses: a, b`` directive declares
dependencies on other statements, which can then be queried as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str, *extra_roots: Path) -> str:
    """Return statement ``name`` as self-contained SQL, with its dependencies included as CTEs."""
    paths = {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.rglob("*.sql")
    }
    sql_by_name: dict[str, str] = {}

    def add_statement(statement_name: str) -> None:
        sql = paths[statement_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_statement(dependency.strip())
        sql_by_name.setdefault(statement_name, sql)

    add_statement(name)
    ctes = ",\n".join(
        f"{statement_name} AS (\n{sql})" for statement_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
