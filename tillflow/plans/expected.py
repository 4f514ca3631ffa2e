"""DuckDB reference queries for expected plan results, written independently of the Spark code.

`sql/<plan>.sql` is a single query over views named after the shop's tables. A leading
`-- uses: a, b` directive prepends `sql/common/a.sql` and `sql/common/b.sql` as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("tillflow.plans") / "sql"


def list_plans_with_sql() -> list[str]:
    """Return the names of the plans that have a reference SQL query."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def load_expected_sql(plan_name: str) -> str:
    """Load a plan's reference query as a self-contained SQL statement."""
    return with_ctes((_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8"))


def with_ctes(query: str) -> str:
    """Prepend the CTEs that `query` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        directive = re.match(r"\s*-- uses: (.+)", sql)
        for name in directive.group(1).split(", ") if directive else []:
            body = (_SQL_DIR / "common" / f"{name}.sql").read_text(encoding="utf-8")
            collect_ctes(body)
            ctes.setdefault(name, body)

    collect_ctes(query)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"
