"""Discover plans by name and load the reference SQL for their expected results.

Where SQL can express a plan's result, a DuckDB query file named after the plan sits next to its
module. The query is a simple, unoptimized reference that the tests compare the plan against.
A first line of ``-- uses: a, b`` includes the files ``a.sql`` and ``b.sql`` as CTEs.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan subpackages, keyed by name."""
    module_infos = pkgutil.walk_packages(
        import_module(__package__).__path__, f"{__package__}."
    )
    modules = [
        import_module(info.name) for info in module_infos if info.name != __name__
    ]
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def get_expected_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, if any. It reads views named after the datasets."""
    sql = _read_sql(plan.__name__)
    return sql and with_subqueries(sql)


def with_subqueries(sql: str) -> str:
    """Return the query with the dependencies from its ``-- uses:`` header prepended as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in _resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def _read_sql(name: str) -> str | None:
    return next(
        (path.read_text(encoding="utf-8") for path in _PLANS_DIR.glob(f"*/{name}.sql")),
        None,
    )


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of a query's direct and transitive dependencies in topological order."""
    header_match = re.match(r"-- uses: (.+)", sql)
    direct_deps = header_match[1].split(", ") if header_match else []
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in [*_resolve_dependencies(_read_sql(dep)), dep]
        )
    )
