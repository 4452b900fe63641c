"""Conversions between array columns and rows.

Jobs work on one row per element and build arrays last, only where the output format needs them.
Duplicates are removed or counted in a shuffle on group and element, so the task that builds an
array receives no more data than the array itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.operators.joins import as_list


def unnest(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per non-null element and rename it to ``output_col``.

    Intended for arrays that are expensive to compute: with a plain ``explode``, Spark infers a
    filter on the array's size and evaluates the array expression again for that filter.
    """
    exploded = df.withColumn(array_col, F.explode_outer(array_col)).withColumnRenamed(
        array_col, output_col
    )
    return exploded.filter(F.col(output_col).isNotNull())


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the column's expression at every reference.
    It cannot push such a filter below a generator, even one that produces a single row.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def collect_sorted_list(value: Column | str) -> Column:
    """Aggregate a group's non-null values into an ascending array."""
    return F.sort_array(F.collect_list(value))


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate distinct non-null values into an ascending array; use when duplicates are rare."""
    return F.sort_array(F.collect_set(value))


def run_length_decode(runs: Column) -> Column:
    """Expand an array of ``(value, times)`` structs by repeating each value that many times."""
    expanded = F.transform(
        runs, lambda run: F.array_repeat(run["value"], run["times"].cast("int"))
    )
    return F.flatten(expanded)


def collect_distinct_by_group(
    df: DataFrame, by: str | Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each group's distinct non-null values into the ascending array ``output_col``."""
    keys = as_list(by)
    return (
        df.select(*keys, value_col)
        .distinct()
        .groupBy(*keys)
        .agg(collect_sorted_list(value_col).alias(output_col))
    )


def collect_structs_by_group(
    df: DataFrame,
    by: str | Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
    only: DataFrame | None = None,
) -> DataFrame:
    """Collect each group's rows into ``output_col``, an ascending array of ``value_cols`` structs.

    Nulls are preserved and sort first, so the struct fields form parallel arrays. If ``only`` is
    given, groups whose key is missing from it are dropped before their arrays are built.
    """
    keys = as_list(by)
    runs = df.groupBy(*keys, *value_cols).agg(F.count("*").alias("times"))
    if only is not None:
        runs = runs.join(only.select(*keys).distinct(), keys, "left_semi")
    run = F.struct(F.struct(*value_cols).alias("value"), "times")
    return runs.groupBy(*keys).agg(
        run_length_decode(collect_sorted_list(run)).alias(output_col)
    )
