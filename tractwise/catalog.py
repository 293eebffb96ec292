"""Discover the named queries and the reference SQL that defines their expected results.

The SQL targets DuckDB and favours simplicity over scalability, so that it serves as an
independent check on the Spark code. Two comment directives declare dependencies between files::

    -- uses: tract_denials, metros
    -- with: ingest_applications as applications

``uses`` exposes the listed files' results as CTEs. ``with`` substitutes one file's result for a
table, both in the declaring file and in the files it uses.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERY_SUBPACKAGES = ("plans", "streaming")


def all_queries() -> dict[str, Query]:
    """Return the public functions of the mortgage ``queries`` modules, keyed by name."""
    queries = {}
    for subpackage in _QUERY_SUBPACKAGES:
        for module_info in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / subpackage)], f"{__package__}.{subpackage}."
        ):
            if module_info.name.endswith(".queries"):
                module = importlib.import_module(module_info.name)
                for name, function in inspect.getmembers(module, inspect.isfunction):
                    if function.__module__ == module_info.name and not name.startswith(
                        "_"
                    ):
                        queries[name] = function
    return queries


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL that defines its exact result."""
    return name in _load_sql_statements()


def get_standalone_sql(name: str) -> str:
    """Return the query's reference SQL as one self-contained statement over the input tables."""
    return resolve_sql_dependencies(_load_sql_statements()[name])


def resolve_sql_dependencies(statement: str) -> str:
    """Return the statement with its ``uses`` and ``with`` dependencies inlined as CTEs."""
    ctes = {}
    for replacement in _parse_directive(statement, "with"):
        source, table = replacement.split(" as ")
        ctes[table] = get_standalone_sql(source)
    _collect_dependencies(statement, ctes)
    ctes["result"] = statement
    clauses = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM result"


def _collect_dependencies(statement: str, ctes: dict[str, str]) -> None:
    for name in _parse_directive(statement, "uses"):
        dependency_sql = _load_sql_statements()[name]
        if _parse_directive(dependency_sql, "with"):
            dependency_sql = resolve_sql_dependencies(dependency_sql)
        else:
            _collect_dependencies(dependency_sql, ctes)
        ctes.setdefault(name, dependency_sql)


def _parse_directive(statement: str, directive: str) -> list[str]:
    matches = re.findall(rf"^-- {directive}: (.+)$", statement, re.MULTILINE)
    return [item for match in matches for item in match.split(", ")]


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in _PACKAGE_DIR.rglob("*.sql")
    }
