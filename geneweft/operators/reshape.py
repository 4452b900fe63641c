"""Schema-driven reshaping. Each operator is a single projection and preserves the row count."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

PATH_SEPARATOR = "__"
JSON_SUFFIX = "_j"


def quoted(*path: str) -> str:
    """Quote a column path for SQL, handling names that contain dots, hyphens or backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def sanitize_name(name: str, replacement: str = "_") -> str:
    """Replace spaces and hyphens in ``name``, since databases reject them."""
    return re.sub("[ -]", lambda _: replacement, name)


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise if any names collide under Spark's case-insensitive column resolution."""
    duplicates = sorted(
        n for n, count in Counter(name.lower() for name in names).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")


def _iter_leaf_paths(
    path: tuple[str, ...], data_type: DataType, array_depth: int = 0
) -> Iterator[tuple[tuple[str, ...], int]]:
    """Yield the path and array nesting depth of each output column."""
    if isinstance(data_type, ArrayType):
        yield from _iter_leaf_paths(path, data_type.elementType, array_depth + 1)
    elif isinstance(data_type, StructType) and array_depth < 2:
        for field in data_type:
            yield from _iter_leaf_paths(
                (*path, field.name), field.dataType, array_depth
            )
    else:
        yield path, array_depth


def flatten(df: DataFrame, separator: str = PATH_SEPARATOR) -> DataFrame:
    """Flatten structs into one column per leaf field, named by joining its path with ``separator``.

    A leaf inside one array becomes an array aligned with its siblings. If a nested path reaches a
    second array, the value is serialized as JSON and the name gets a ``_j`` suffix. Top-level
    columns with no fields to flatten are unchanged. Raises ``ValueError`` on a name collision.
    """
    names, exprs = [], []
    for path, array_depth in _iter_leaf_paths((), df.schema):
        as_json = array_depth > 1 and len(path) > 1
        names.append(separator.join(path) + (JSON_SUFFIX if as_json else ""))
        exprs.append(f"to_json({quoted(*path)})" if as_json else quoted(*path))
    require_distinct_names(names)
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in zip(names, exprs))
    )


def sanitize_names(
    df: DataFrame, replacement: str = "_", lower: bool = False
) -> DataFrame:
    """Replace spaces and hyphens in column names, optionally lowercasing the names."""
    names = [
        sanitize_name(name.lower() if lower else name, replacement)
        for name in df.columns
    ]
    require_distinct_names(names)
    return df.toDF(*names)


def flatten_and_sanitize(df: DataFrame, separator: str = PATH_SEPARATOR) -> DataFrame:
    """Flatten ``df`` and sanitize its column names for loading into a column store."""
    return sanitize_names(flatten(df, separator))


def promote_struct_fields(df: DataFrame, *paths: str) -> DataFrame:
    """Move the fields of the structs at ``paths`` to the top level, dropping the parent columns."""
    parent_cols = {path.split(".")[0] for path in paths}
    other_cols = [quoted(name) for name in df.columns if name not in parent_cols]
    return df.selectExpr(*other_cols, *(f"{path}.*" for path in paths))


def replace_newlines(df: DataFrame) -> DataFrame:
    """Replace every line feed in string columns with a space."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {n: F.replace(F.col(quoted(n)), F.lit("\n"), F.lit(" ")) for n in string_cols}
    )
