"""Plain-text sources and sinks: term lists, delimited lines, ontology stanzas and sorted TSV."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geneweft.functions.origin import scan_row_id, source_file_name, source_file_path
from geneweft.operators.lists import with_column_no_pushdown, collect_sorted_list
from geneweft.sources import files

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_term_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a one-column text file without a header, one row per line."""
    return spark.read.text(path).toDF(column)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, line)``."""
    return spark.read.text(path).select(
        scan_row_id().alias("line_id"),
        source_file_name().alias("file_name"),
        F.col("value").alias("line"),
    )


def split_fields(lines_df: DataFrame, sep: str, columns: Sequence[str]) -> DataFrame:
    """Replace the column ``line`` with its delimited fields, mapped to ``columns`` by position.

    There is no quoting or trimming. Empty fields become null, and lines with the wrong number
    of fields are dropped as malformed.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    return (
        with_column_no_pushdown(lines_df, "_fields", F.split("line", re.escape(sep)))
        .filter(F.size("_fields") == len(columns))
        .selectExpr(
            *passthrough_cols,
            *(f"nullif(_fields[{i}], '') AS `{n}`" for i, n in enumerate(columns)),
        )
    )


def read_delimited(
    spark: SparkSession, path: str, sep: str, columns: Sequence[str]
) -> DataFrame:
    """Read delimited text with columns named by position, dropping malformed lines."""
    return split_fields(spark.read.text(path).toDF("line"), sep, columns)


def read_stanzas(spark: SparkSession, path: str) -> DataFrame:
    """Read OBO text as ``(stanza_id, stanza)``, one row per block between blank lines."""
    # Restore the header's opening bracket, which the line separator consumes.
    restored_text = F.regexp_replace("value", r"^(\w+\])", "[$1")
    stanza = F.regexp_replace("stanza", r"\A\r?(\n|\z)|\r?\n\r?\z", "")
    # Normalize CRLF only if the first line ends with it; otherwise carriage returns are data.
    has_crlf = stanza.rlike(r"\A[^\n]*\r\n")
    stanza = F.when(has_crlf, F.replace(stanza, F.lit("\r\n"), F.lit("\n"))).otherwise(
        stanza
    )
    return (
        _read_stanza_chunks(spark, path)
        .select(F.explode(F.split(restored_text, r"\r?\n[\r\n]*\n")).alias("stanza"))
        .select(stanza.alias("stanza"))
        .filter("stanza != ''")
        .select(scan_row_id().alias("stanza_id"), "stanza")
    )


def _read_stanza_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as chunks, split at each opening bracket that follows a blank line.

    Splitting a file across tasks is safe only with a delimiter that is the same for every line
    ending and cannot overlap itself. The reader therefore splits at each line that starts with a
    bracket, and fragments that were not separated by a blank line are then reassembled.
    """
    fragments_df = spark.read.text(path, lineSep="\n[").select(
        source_file_path().alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        scan_row_id().alias("place"),
        "value",
        F.col("value").rlike(r"\n\r?\z").cast("int").alias("closes"),
    )
    chunk_offset = F.sum("closes").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("closes")
    block_counts_df = fragments_df.groupBy("file", "block").agg(
        F.sum("closes").alias("closes")
    )
    running_chunk_count = F.sum("closes").over(
        Window.partitionBy("file", "block").orderBy("place")
    )
    sorted_fragments = collect_sorted_list(F.struct("block", "place", "value"))["value"]
    return (
        fragments_df.join(
            block_counts_df.select("file", "block", chunk_offset.alias("before")),
            ["file", "block"],
        )
        .withColumn("number", F.col("before") + running_chunk_count - F.col("closes"))
        .groupBy("file", "number")
        .agg(F.array_join(sorted_fragments, "\n[").alias("value"))
    )


def write_sorted_tsv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    single_file: bool = False,
    tie_breaker: Column | None = None,
) -> None:
    """Publish gzipped TSV files with headers, globally sorted when read in file name order.

    ``tie_breaker``, by default a hash of the row, lets the rows of a skewed sort key span
    several files. ``single_file`` writes everything in one task, so it suits small exports.
    """
    if single_file:
        sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
    else:
        tie_breaker_col = (
            F.xxhash64(*df.columns) if tie_breaker is None else tie_breaker
        )
        sorted_df = df.orderBy(*order_by, tie_breaker_col)
    with files.publishing(df.sparkSession, path) as staging_path:
        sorted_df.write.csv(staging_path, compression="gzip", **_TSV_OPTIONS)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read TSV files written by ``write_sorted_tsv``."""
    # With the default nullValue, a quoted empty string would also be read as null.
    return spark.read.csv(
        path,
        schema=schema,
        nullValue="\0",
        multiLine=True,
        mode="FAILFAST",
        **_TSV_OPTIONS,
    )
