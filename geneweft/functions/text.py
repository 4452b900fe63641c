"""Expressions on string columns. None raises on malformed input, regardless of ANSI mode."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_segment(uri: Column | str) -> Column:
    """Return the last ``/``-separated segment of a URI or path, ignoring trailing slashes."""
    return F.substring_index(F.rtrim(uri, F.lit("/")), "/", -1)


def starts_with_any(col_name: str, prefixes: Sequence[str]) -> Column:
    """Check if a column starts with any of ``prefixes``; return null for null input."""
    return reduce(
        operator.or_, (F.col(col_name).startswith(prefix) for prefix in prefixes)
    )


def parse_unsigned_int(col_name: str) -> Column:
    """Parse one to nine ASCII digits as an int; return null for anything else."""
    return F.when(
        F.col(col_name).rlike(r"\A[0-9]{1,9}\z"), F.col(col_name).try_cast("int")
    )


def parse_compact_date(col_name: str) -> Column:
    """Parse a ``yyyyMMdd`` column; return null unless the value is a valid eight-digit date."""
    iso_date = F.regexp_replace(col_name, "(.{4})(.{2})(.{2})", "$1-$2-$3")
    return F.when(
        F.col(col_name).rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date")
    )
