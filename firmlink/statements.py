"""Reference SQL queries that define each job's expected output in the tests.

Each is stored next to its job as ``<name>.sql``, in the DuckDB dialect. They favor obvious
correctness over speed, using cross joins where that is simplest, and only suit small tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_query(name: str) -> str:
    """Build one query over the source tables, with statement ``name`` and its dependencies as CTEs."""
    sql_by_name = {
        stem: path.read_text(encoding="utf-8")
        for stem, path in statement_files().items()
    }
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = sorted(
            sql_by_name.keys()
            & re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[cte_name])
        )
        pending += dependencies[cte_name]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
