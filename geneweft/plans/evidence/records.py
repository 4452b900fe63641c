"""Base projections of evidence records, shared by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geneweft.functions.origin import scan_row_id
from geneweft.sources import files
from geneweft.sources.scratch import scratch_path
from geneweft.sources.tables import EVIDENCE

# The data sources of a release, in the order of their score columns.
SOURCES = (
    "text-mining",
    "trial_registry",
    "cohort_scan",
    "model_screen",
    "tissue_panel",
    "family_study",
)
SOURCE_PREFIX = "ds__"
PAIR_KEYS = ("target_id", "disease_id")

_BASE_COLUMNS = ("id AS evs_id", "sourceid AS datasource", "type AS datatype")
_EXPORTED_FIELDS = (
    "scores",
    "evidence",
    "target",
    "disease",
    "unique_association_fields",
)


def core_records(evidence: DataFrame) -> DataFrame:
    """Select the evidence fields used by exports, preserving their nesting."""
    return evidence.selectExpr(*_BASE_COLUMNS, *_EXPORTED_FIELDS)


def select_core_fields(evidence: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``(evs_id, datasource, datatype, target_id, disease_id, score)`` and ``extra_columns``."""
    return evidence.selectExpr(
        *_BASE_COLUMNS,
        "target.id AS target_id",
        "disease.id AS disease_id",
        "scores.association_score AS score",
        *extra_columns,
    )


def select_linked_evidence(evidence: DataFrame) -> DataFrame:
    """Select the core fields of rows with non-null target and disease ids."""
    return select_core_fields(evidence).filter(
        "target_id IS NOT NULL AND disease_id IS NOT NULL"
    )


def write_clustered_evidence(
    spark: SparkSession, evidence: str, output: str, n_files: int | None = None
) -> DataFrame:
    """Write the core fields as Parquet sorted by target and disease, for fast lookups by target.

    Each file covers one range of targets, so readers can use its statistics for data skipping. A
    target with too much evidence for one file spans consecutive files.
    """
    records = select_core_fields(EVIDENCE.read(spark, evidence))
    partitioned = records.repartitionByRange(
        *([n_files] if n_files else []), *PAIR_KEYS, scan_row_id()
    )
    with files.publishing(spark, output) as staging_path:
        partitioned.sortWithinPartitions(*PAIR_KEYS).write.parquet(staging_path)
    return spark.read.schema(records.schema).parquet(output)


def evidence_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all evidence with export column names, excluding the private and drug fields."""
    return core_records(EVIDENCE.load(spark, data_dir))


def cluster_evidence_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core evidence fields to files clustered by target and read them back."""
    output = scratch_path(spark, "evidence")
    return write_clustered_evidence(spark, EVIDENCE.locate(spark, data_dir), output)
