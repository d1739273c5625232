"""DuckDB SQL reference implementations of each query, used to verify the Spark code.

Statements are stored one per file in the `sql` folder next to the code they describe. They favour
obvious correctness over performance. A statement references input tables and other statements by
name. `${name}` inlines a statement as a subquery, which lets an enclosing WITH clause override the
tables that it reads.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Build the full SQL for query `name` over the input tables, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"(?:FROM|JOIN)\s+(\w+)", _SQL_FILES[current].read_text())
        dependencies[current] = [table for table in tables if table in _SQL_FILES]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{_render_sql_body(cte)})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _render_sql_body(name: str) -> str:
    template = _SQL_FILES[name].read_text()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"({sql_definition(match[1])})", template
    )
