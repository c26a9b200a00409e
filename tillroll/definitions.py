"""Reference SQL definitions of job results.

Jobs are optimized for scale with pre-aggregation, salting and batching. The file
``sql/<function name>.sql`` in a job's package defines the same result as a straightforward DuckDB
query over the source tables. The tests validate every job against its definition.
"""

import re
from collections.abc import Callable
from importlib import resources

# Views in ``sources/sql`` available to any query. Each may depend on those listed before it.
SHARED_VIEWS = (
    "priced_sales",
    "priced_pizzas",
    "parsed_lines",
    "parsed_recipes",
    "parsed_dispatches",
    "delivered_lines",
    "delivered_orders",
    "order_charges",
    "line_portions",
    "latest_updates",
    "current_dispatches",
)


def load_sql_definition(job: Callable) -> str | None:
    """Return the self-contained SQL for ``job`` with default arguments, or None if it has none."""
    package, _, _ = job.__module__.rpartition(".")
    statement = _read_resource(package, job.__name__) if package else None
    return statement and prepend_shared_views(statement)


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared views that a ``SELECT`` statement depends on, as CTEs."""
    ctes: list[str] = []
    for view in reversed(SHARED_VIEWS):
        if re.search(rf"\b{view}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{view} AS (\n{_read_resource('tillroll.sources', view)})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _read_resource(package: str, name: str) -> str | None:
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
