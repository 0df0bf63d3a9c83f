"""Discovery of named queries and their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from tidelog import plans

Query = Callable[[SparkSession, str], DataFrame]

_USES_DIRECTIVE = "-- uses:"


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's `queries` module, keyed by name."""
    modules = [
        import_module(f"{package}.queries") for package in _list_query_packages()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_files()


def build_duckdb_sql(name: str) -> str:
    """Build a DuckDB statement that runs `<name>.sql` against the data directory's tables.

    The SQL files are simple reference implementations for checking results on small datasets. A
    file declares its dependencies in a `-- uses: a, b` line, and they are prepended as CTEs.
    """
    sql_files = _load_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in sql_files[cte_name].splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql_files[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_query_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }


def _list_query_packages() -> list[str]:
    modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    return [module.name for module in modules if module.ispkg]
