"""Named query discovery and reference SQL in the DuckDB dialect.

Each package defines its named queries in ``queries`` and their reference SQL in its ``sql``
directory. The SQL specifies the expected result and is not optimized for scale. It serves as
documentation and as an independent check of the Spark jobs.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

# A named query takes a SparkSession and the directory containing the input tables.
Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "warehouse",
    "reports",
    "baskets",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name and ordered by package."""
    modules = (import_module(f"tillstar.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_ctes(statement: str) -> str:
    """Prefix a statement with the CTEs shared by all reference queries, such as ``facts``."""
    cte_path = files("tillstar.warehouse") / "sql" / "shared_terms.sql"
    return f"{cte_path.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"


def read_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None for sampled, approximate or model-based queries."""
    sql_path = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )
