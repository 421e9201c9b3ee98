"""Query entry points for every job, each a function of a Spark session and a data directory.

A data directory holds the tables in ``tillroll.schemas.INPUT_SCHEMAS``, each as ``<name>.parquet``.
A query reads only the tables it needs and writes any output to a new scratch directory. To keep the
output, call the underlying job directly or use the command line.

The ``sql`` directory holds reference implementations in DuckDB SQL, written independently of the
Spark code. The tests compare the results of the two.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and "_" not in (
                name[0],
                module_info.name[0],
            ):
                queries[name] = function
    return queries


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB statement equivalent to a query, or None if it has no SQL equivalent.

    A ``-- uses: a, b`` line in a SQL file lists the files it depends on, which become its CTEs.
    """
    if not _sql_file(name).is_file():
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _sql_file(cte_name).read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"(?m)^-- uses:(.*)", sql))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _sql_file(name: str):
    return resources.files(__name__) / "sql" / f"{name}.sql"
