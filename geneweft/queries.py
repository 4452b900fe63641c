"""Discover queries by name and load their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from geneweft import plans
from geneweft.sources import files
from geneweft.sources.jsonl import write_dataset

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}


@cache
def all_queries() -> dict[str, Query]:
    """Discover all public ``(spark, data_dir) -> DataFrame`` functions in ``geneweft.plans``."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                not name.startswith("_")
                and function.__annotations__ == _QUERY_SIGNATURE
            ):
                queries[name] = function
    return dict(sorted(queries.items()))


def write_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Run a named query on a release directory and write the result as JSON Lines."""
    if name not in all_queries():
        raise ValueError(f"no query {name}; there are: {', '.join(all_queries())}")
    files.require_absent(spark, output)
    return write_dataset(all_queries()[name](spark, data_dir), output)


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the ``.sql`` files under ``geneweft.plans``, keyed by file stem."""
    return {
        path.stem: path for path in sorted(Path(plans.__file__).parent.rglob("*.sql"))
    }


def load_query_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL, which expects views named after the input tables.

    Dependencies declared in ``-- uses:`` lines are prepended as CTEs.
    """
    sql = sql_files()[name].read_text(encoding="utf-8")
    uses_lines = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    dependencies = [dep for line in uses_lines for dep in line.split(", ")]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{load_query_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
