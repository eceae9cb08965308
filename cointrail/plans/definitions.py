"""Reference SQL definitions of the queries, in DuckDB's dialect.

They favour clarity over speed, and serve as documentation and as a check on the Spark plans.
Each can reference the stored tables by name, the cleaned views in `ledger_views.sql`, and another
query's result as `$name`.
"""

import re
from importlib.resources import files

_PLANS_DIR = files("cointrail.plans")


def with_ledger_views(query: str) -> str:
    """Prepend the definitions of the cleaned ledger views to a query."""
    views = _PLANS_DIR.joinpath("ledger_views.sql").read_text("utf-8")
    return f"{views}SELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Load each SQL definition as a fully expanded statement, keyed by query name."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for package_dir in _PLANS_DIR.iterdir()
        if package_dir.is_dir()
        for file in package_dir.iterdir()
        if file.name.endswith(".sql")
    }

    def expand_query(name: str) -> str:
        return re.sub(
            r"\$(\w+)", lambda match: f"({expand_query(match[1])})", sql_by_name[name]
        )

    return {name: with_ledger_views(expand_query(name)) for name in sql_by_name}
