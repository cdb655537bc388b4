"""Reference DuckDB SQL defining each query's expected output over the same input tables.

The statements in ``sql/`` use unpartitioned windows, cross joins and brute force. They never run
on Spark and share no code with the Spark jobs, so they provide an independent check on the
distributed plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_sql_definition(name: str, **sources: str) -> str:
    """Load the named SQL definition with its dependencies included as CTEs.

    ``sources`` overrides one definition with another, e.g. ``bronze_rows="accepted_rows"``.
    """
    return add_dependency_ctes(f"SELECT * FROM {name}", **sources)


def add_dependency_ctes(statement: str, **sources: str) -> str:
    """Prepend a CTE for each definition that the statement depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if table not in ctes and (_SQL_DIR / f"{table}.sql").exists():
                table_sql = (_SQL_DIR / f"{sources.get(table, table)}.sql").read_text(
                    encoding="utf-8"
                )
                collect_dependencies(table_sql)
                ctes[table] = f"{table} AS MATERIALIZED (\n{table_sql})"

    collect_dependencies(statement)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM ({statement})"
