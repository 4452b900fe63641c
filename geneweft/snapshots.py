"""Export snapshots of tables maintained by streaming and merge jobs for non-Spark consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geneweft.plans.evidence.summaries import read_summaries
from geneweft.plans.safety.downloads import read_latest_reports
from geneweft.sources.jsonl import write_dataset
from geneweft.streaming.evidence import current_duplicates
from geneweft.streaming.reports import current_drug_signals, current_monthly_reports

READERS = {
    "reports": read_latest_reports,
    "evidence": read_summaries,
    "signals": current_drug_signals,
    "months": current_monthly_reports,
    "duplicates": current_duplicates,
}


def write_snapshot(
    spark: SparkSession, kind: str, table: str, output: str
) -> DataFrame:
    """Write the current state of a merged or streamed table as JSON Lines.

    ``kind`` identifies the producing job: reports, evidence, signals, months or duplicates.
    """
    if kind not in READERS:
        raise ValueError(f"no table of kind {kind}; there are: {', '.join(READERS)}")
    return write_dataset(READERS[kind](spark, table), output)
