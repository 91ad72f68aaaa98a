"""Reference queries in DuckDB SQL, loaded from the ``.sql`` files next to the jobs.

Each file is named after its result and can reference other SQL files by name as if they were tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text()
        for file in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def names() -> list[str]:
    return list(_load_sql_files())


def sql(name: str) -> str:
    """Return query ``name`` with its dependencies inlined as CTEs, so it reads only base tables."""
    query = _load_sql_files()[name]
    table_refs = dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query))
    ctes = [
        f"{table} AS (\n{sql(table)})"
        for table in table_refs
        if table in _load_sql_files()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
