"""Reference SQL definitions that the tests use to validate Spark query results.

Each definition is a DuckDB `.sql` file next to its query. It specifies the expected result and is
not optimized for scale. A `-- uses: a, b` line exposes other definitions as tables, and `a as b`
substitutes definition `a` for input table `b` in all subsequent definitions.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _parse_dependencies(sql: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    return [name for line in lines for name in line.split(", ")]


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists. Estimates, models and full messages have none."""
    return name in _SQL_FILES


def build_definition_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a single SQL statement for a definition. `overrides` maps names to replacement SQL."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        cte_name, _, alias = reference.partition(" as ")
        sql = (overrides or {}).get(cte_name) or _SQL_FILES[cte_name].read_text(
            encoding="utf-8"
        )
        for dependency in _parse_dependencies(sql):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)
        if alias:
            ctes[alias] = f"SELECT * FROM {cte_name}"

    add_cte(name)
    # Materialize CTEs: inlining could run a time zone conversion before invalid zones are dropped.
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
