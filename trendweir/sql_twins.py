"""Reference SQL, in DuckDB's dialect, that the tests compare query results against.

A query's SQL equivalent is `sql/NAME.sql` in its package. These files favor the most direct
formulation over scalability. They may reference the archive tables and the views in `sql/shared`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_DIR = Path(__file__).parent / "sql" / "shared"


def has_sql_equivalent(query: Callable) -> bool:
    """Return whether the query has a reference SQL file."""
    return _get_sql_path(query).exists()


def build_equivalent_sql(query: Callable) -> str:
    """Build a query's reference SQL as one statement, with the shared views it needs as CTEs."""
    body = _get_sql_path(query).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_view_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Recursively collect the shared views that `sql` references, in dependency order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if (path := _SHARED_VIEWS_DIR / f"{name}.sql").exists():
            definition = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(definition) | {name: definition}
    return views
