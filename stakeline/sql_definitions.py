"""Reference DuckDB SQL for each query, used as documentation and to verify results in tests.

Each package stores its definitions in its ``sql`` folder, one file per result. They favour
readability over performance, select from the landed tables by name, and may depend on each other.
"""

import re
from functools import cache
from pathlib import Path


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement for a definition, with all its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_definitions()[cte_name]
        for relation in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if relation in _load_definitions() and relation not in ctes:
                add_cte(relation)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
