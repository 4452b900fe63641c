"""Row provenance expressions. Apply them to a file scan, before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_file_path() -> Column:
    """Return the URI of the row's source file."""
    return F.col("_metadata.file_path")


def source_file_name() -> Column:
    """Return the name of the row's source file, undoing Spark's URL encoding."""
    return F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")


def scan_row_id() -> Column:
    """Return a row id that is unique even among exact duplicates.

    Ids are stable across task retries, because a retry reads the same rows in the same order.
    """
    return F.monotonically_increasing_id()
