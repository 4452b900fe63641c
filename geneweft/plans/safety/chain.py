"""End-to-end adverse-event pipeline, from raw downloads to signal scores with thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geneweft.plans.safety.downloads import write_report_lines
from geneweft.plans.safety.signals import DATASETS, write_signals
from geneweft.plans.safety.thresholds import write_thresholds
from geneweft.sources import files
from geneweft.sources.jsonl import is_published, read_dataset


def write_safety_chain(
    spark: SparkSession,
    downloads: str,
    drugs: str,
    blocked_reactions: str,
    output: str,
    seed: int = 0,
    compress: bool = False,
) -> DataFrame:
    """Extract reports from downloads, score drugs and targets, and compute drug thresholds.

    The stages write reports/, by_drug/, by_target/ and thresholds/. Each reads the previous
    stage's output, and completed stages are skipped so an interrupted run can resume. Returns
    ``(kind, entity_id, reaction, a, llr, crit_val)`` read back from the output; targets have no
    threshold. ``compress`` gzips the output of every stage.
    """
    reports_path, by_drug_path, by_target_path, thresholds_path = (
        files.join_path(output, stage) for stage in ("reports", *DATASETS, "thresholds")
    )
    if not is_published(spark, reports_path):
        write_report_lines(spark, downloads, reports_path, compress)
    pending = [
        name
        for name in DATASETS
        if not is_published(spark, files.join_path(output, name))
    ]
    if pending:
        write_signals(
            spark,
            reports_path,
            drugs,
            blocked_reactions,
            output,
            pending,
            compress=compress,
        )
    if not is_published(spark, thresholds_path):
        write_thresholds(
            spark, by_drug_path, thresholds_path, seed=seed, compress=compress
        )

    def read_scores(kind: str, path: str, *extra_columns: str) -> DataFrame:
        return read_dataset(spark, path).selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_id AS entity_id",
            "reaction",
            "a",
            "llr",
            *extra_columns,
        )

    return read_scores("drug", thresholds_path, "crit_val").unionByName(
        read_scores("target", by_target_path), allowMissingColumns=True
    )
