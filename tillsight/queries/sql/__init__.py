"""Reference implementations of the named queries in DuckDB SQL, used by the tests to verify results.

Each file is named after its query and reads either the tables by name or the shared views in
``views``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a query's SQL with the views it depends on prepended as CTEs."""
    return with_views((_SQL_DIR / f"{name}.sql").read_text())


def with_views(sql: str) -> str:
    """Prepend a CTE for each view that the SQL references, directly or transitively."""
    views = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in (_SQL_DIR / "views").iterdir()
    }
    ctes: dict[str, str] = {}

    def collect_ctes(query: str) -> None:
        for token in re.findall(r"\w+", query):
            if token in views and token not in ctes:
                collect_ctes(views[token])
                ctes[token] = f"{token} AS (\n{views[token]})"

    collect_ctes(sql)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})" if ctes else sql
