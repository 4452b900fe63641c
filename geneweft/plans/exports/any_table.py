"""Generic, schema-driven exports that work for any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.pivot import build_summary_rows
from geneweft.operators.reshape import (
    PATH_SEPARATOR,
    flatten_and_sanitize,
    quoted,
    sanitize_names,
    replace_newlines,
)
from geneweft.sources import files
from geneweft.sources.jsonl import read_jsonl, write_dataset


def write_flat_dump(
    spark: SparkSession,
    dump: str,
    output: str,
    separator: str = PATH_SEPARATOR,
    drop_malformed: bool = False,
) -> DataFrame:
    """Flatten any JSON Lines dump, inferring its schema so that new fields are included."""
    files.require_absent(spark, output)
    records = read_jsonl(spark, dump, drop_malformed=drop_malformed)
    if not records.columns:
        raise ValueError(f"{dump} holds no record to find a schema from")
    return write_dataset(flatten_and_sanitize(records, separator), output)


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in a single pass, returning ``(column, data_type, n_rows, n_filled)``."""
    column_stats = (
        {
            "column": F.lit(field.name),
            "data_type": F.lit(field.dataType.simpleString()),
            "n_rows": F.count("*"),
            "n_filled": F.count(quoted(field.name)),
        }
        for field in df.schema
    )
    return build_summary_rows(df, column_stats)


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Sanitize and lowercase a manually edited sheet's headers, and replace newlines in its strings."""
    return replace_newlines(sanitize_names(sheet, lower=True))


def publish_sheet(sheet: DataFrame, output: str) -> DataFrame:
    """Clean a sheet and write it as JSON Lines."""
    return write_dataset(clean_sheet(sheet), output)


def write_clean_sheet(
    spark: SparkSession, sheet: str, output: str, sep: str = ","
) -> DataFrame:
    """Read a sheet from CSV with a header row, clean it and write it as JSON Lines."""
    rows = spark.read.csv(
        sheet, sep=sep, header=True, multiLine=True, escape='"', inferSchema=True
    )
    return publish_sheet(rows, output)
