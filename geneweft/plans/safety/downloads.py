"""Ingest report downloads: extract, flatten and deduplicate reports to their latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.functions.text import parse_unsigned_int
from geneweft.operators.reshape import flatten
from geneweft.plans.safety.reports import REPORT_ID
from geneweft.sources import files, schemas
from geneweft.sources.documents import read_documents
from geneweft.sources.jsonl import read_dataset, write_dataset
from geneweft.sources.merge_table import MergeTable, IngestResult
from geneweft.sources.tables import REPORTS


def write_report_lines(
    spark: SparkSession, downloads: str, output: str, compress: bool = False
) -> DataFrame:
    """Recursively read whole-file JSON downloads and write one JSON line per report.

    ``compress`` gzips the output.
    """
    files.require_absent(spark, output)
    write_dataset(
        read_documents(spark, downloads, schemas.REPORTS), output, compress=compress
    )
    return read_dataset(spark, output)


def with_summary_fields(reports: DataFrame) -> DataFrame:
    """Add columns for the report version, reporter qualification, and drug and reaction counts."""
    return reports.withColumns(
        {
            "version": parse_unsigned_int("safetyreportversion"),
            "qualification": F.col("primarysource.qualification"),
            "n_drugs": F.array_size("patient.drug"),
            "n_reactions": F.array_size("patient.reaction"),
        }
    )


def newest_versions(reports: DataFrame) -> DataFrame:
    """Return the latest row per report id, ranked by version, then file name and receive date.

    Remaining ties are broken by row content, so the result is independent of ingestion order.
    """
    sort_key = F.struct(
        *("version", "file_name", "receivedate"),
        *("n_drugs", "n_reactions", "serious", F.xxhash64(*reports.columns)),
    )
    return (
        with_summary_fields(reports)
        .groupBy(REPORT_ID)
        .agg(F.max_by(F.struct(*reports.columns), sort_key).alias("newest"))
        .select("newest.*")
    )


def latest_reports_table(spark: SparkSession, table: str) -> MergeTable:
    """Return the merge table that stores the latest version of each report."""
    return MergeTable(spark, table, newest_versions)


def merge_reports(reports: DataFrame, table: str) -> IngestResult:
    """Upsert complete files' rows into ``latest_reports_table``, skipping files already merged."""
    target_table = latest_reports_table(reports.sparkSession, table)
    return target_table.apply_files(reports, lambda df: df.dropna(subset=REPORT_ID))


def merge_report_delivery(
    spark: SparkSession, delivery: str, table: str
) -> IngestResult:
    """Idempotently upsert a batch of report files into the latest reports table."""
    return merge_reports(REPORTS.with_paths().read(spark, delivery), table)


def read_latest_reports(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of each merged report, with all of its nested fields."""
    return latest_reports_table(spark, table).read()


def flatten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each report into one row, with parallel arrays for its drugs and reactions."""
    return flatten(REPORTS.load(spark, data_dir))
