"""Pivot categories to columns or unpivot aggregates to rows, each in a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.operators.reshape import sanitize_name, require_distinct_names

MAX_CATEGORIES = 10_000


def find_categories(df: DataFrame, column: str) -> list[str]:
    """Return the distinct non-null values of ``column``, raising if there are too many to pivot."""
    distinct_rows = df.select(column).dropna().distinct().head(MAX_CATEGORIES + 1)
    if len(distinct_rows) > MAX_CATEGORIES:
        raise ValueError(
            f"{column} has over {MAX_CATEGORIES} values; list the wanted ones"
        )
    return sorted(row[0] for row in distinct_rows)


def build_category_columns(
    category_col: str, score_col: str, categories: Sequence[str], prefix: str
) -> dict[str, Column]:
    """Map each pivot column name to the row's score if its category matches, or null otherwise."""
    names = [sanitize_name(prefix + value) for value in categories]
    require_distinct_names(names)
    return {
        n: F.when(F.col(category_col) == v, F.col(score_col))
        for n, v in zip(names, categories)
    }


def build_summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregates over ``df``, even if it is empty."""
    structs = (
        F.struct(*(value.alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
