"""Catalog of the library's named queries and their reference SQL definitions.

A query is a public function in a `queries` module. It takes a Spark session and a directory of input tables and
returns a DataFrame. If the result can be expressed in SQL, `sql/<name>.sql` next to that module defines it in the
DuckDB dialect, written for clarity rather than scalability.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "journeys",
    "attribution",
    "scoring",
    "reporting",
    "quality",
    "audience",
    "learning",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    module = import_module(f"touchledger.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL statement, if any. It reads from views named after the input tables."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs in `shared_relations.sql`, such as `journey` and `reply`, to a SELECT statement."""
    shared_ctes = (
        Path(__file__).with_name("shared_relations.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"
