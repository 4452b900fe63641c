"""Duplicate key detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geneweft.operators.joins import as_list, join_lookup
from geneweft.sources.scratch import materialize


def find_duplicate_keys(
    df: DataFrame, by: str | Sequence[str], *aggregates: Column, name: str = "copies"
) -> DataFrame:
    """Return one row per duplicated key, with its row count and any additional aggregates."""
    key_counts = df.groupBy(*as_list(by)).agg(F.count("*").alias(name), *aggregates)
    return key_counts.filter(F.col(name) > 1)


def with_duplicate_count(df: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Add ``copies``: the number of rows with the same non-null key, or null if the key is unique.

    A window would send all rows for a key to one task. This instead counts the keys and joins back
    only the duplicated ones, which avoids shuffling the records when few keys are duplicated.
    """
    return join_lookup(df, materialize(find_duplicate_keys(df, by)), by, "left")
