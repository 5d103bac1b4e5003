"""Reference DuckDB SQL that defines the expected output of each layer and report.

Every ``sql`` folder holds one SELECT per file, which may reference other files in FROM or JOIN clauses. The queries
favour clarity over performance. Tests compare the Spark jobs against them; the jobs themselves never run them.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_definition_sql(name: str, **overrides: str) -> str:
    """Build the named query as a complete statement over the raw tables, with its dependencies as CTEs.

    ``overrides`` replace the queries or raw tables of the same name, for example to change the as-of date.
    """
    queries: dict[str, str] = {}
    sorter: TopologicalSorter[str] = TopologicalSorter()
    pending = [name]
    while pending:
        cte_name = pending.pop()
        queries[cte_name] = overrides.get(cte_name) or _SQL_FILES[cte_name].read_text()
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[cte_name])
        local_names = {
            cte_name,
            *re.findall(r"(\w+) AS MATERIALIZED", queries[cte_name]),
        }
        dependencies = [
            ref
            for ref in table_refs
            if ref not in local_names and (ref in _SQL_FILES or ref in overrides)
        ]
        sorter.add(cte_name, *dependencies)
        pending += [ref for ref in dependencies if ref not in queries]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]}\n)"
        for cte_name in sorter.static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
