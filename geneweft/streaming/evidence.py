"""Streaming validation and enrichment of incoming evidence files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geneweft.operators.duplicates import find_duplicate_keys
from geneweft.operators.joins import join_lookup
from geneweft.plans.entities.diseases import with_disease_id
from geneweft.plans.evidence.audit import drop_malformed_records, with_fingerprints
from geneweft.plans.evidence.records import select_core_fields
from geneweft.sources import files
from geneweft.sources.merge_table import MergeTable
from geneweft.sources.tables import (
    AUDITED_EVIDENCE,
    DISEASES_TABLE,
    EVIDENCE,
    GENES_TABLE,
)
from geneweft.streaming.batches import make_merge_sink, start

ACCEPTED_COLUMNS = (
    *("evs_id", "datasource", "datatype", "score"),
    *("target_id", "symbol", "disease_id", "label"),
)
_QUARANTINE_REASON_SQL = """
    CASE WHEN broken_line IS NOT NULL THEN 'malformed_line'
         WHEN evs_id IS NULL THEN 'missing_id'
         WHEN known_target IS NULL THEN 'unknown_target'
         WHEN known_disease IS NULL THEN 'unknown_disease'
    END
"""


def _get_duplicates_table(spark: SparkSession, output: str) -> MergeTable:
    def get_latest_totals(totals_df: DataFrame) -> DataFrame:
        # The stream emits monotonic running aggregates, so the max or min of each is its latest value.
        return totals_df.groupBy("hash_digest").agg(
            F.max("copies").alias("copies"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )

    return MergeTable(spark, files.join_path(output, "duplicates"), get_latest_totals)


def follow_duplicates(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Detect duplicate evidence as files arrive, across all files ingested so far."""
    duplicates_df = find_duplicate_keys(
        with_fingerprints(
            drop_malformed_records(
                AUDITED_EVIDENCE.stream(spark, inbox, files_per_batch)
            )
        ),
        "hash_digest",
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )
    return start(
        duplicates_df,
        make_merge_sink(_get_duplicates_table(spark, output)),
        output,
        interval,
        "update",
    )


def current_duplicates(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(hash_digest, copies, first_file, last_file)`` as of the last completed batch."""
    return _get_duplicates_table(spark, output).read()


def resolve_evidence(
    evidence: DataFrame, genes: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Enrich the core evidence fields with the gene ``symbol`` and disease ``label``.

    Invalid rows get a quarantine ``reason`` and the full ``record``, or ``broken_line`` if malformed.
    """
    fields = ", ".join(
        f"`{n}`" for n in evidence.columns if n not in ("file_name", "broken_line")
    )
    core_df = select_core_fields(
        evidence, "file_name", "broken_line", f"struct({fields}) AS record"
    )
    symbols_df = genes.selectExpr(
        "id AS target_id", "approved_symbol AS symbol", "1 AS known_target"
    )
    labels_df = with_disease_id(diseases).selectExpr(
        "disease_id", "label", "1 AS known_disease"
    )
    enriched_df = join_lookup(core_df, symbols_df, "target_id", "left")
    enriched_df = join_lookup(enriched_df, labels_df, "disease_id", "left")
    return enriched_df.withColumn("reason", F.expr(_QUARANTINE_REASON_SQL)).selectExpr(
        *ACCEPTED_COLUMNS,
        "file_name",
        "reason",
        "broken_line",
        "if(reason != 'malformed_line', record, NULL) AS record",
    )


def follow_enrichment(
    spark: SparkSession,
    inbox: str,
    genes: str,
    diseases: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich incoming evidence, appending valid rows to accepted/ and invalid rows to quarantine/."""
    lookup_dfs = GENES_TABLE.read(spark, genes), DISEASES_TABLE.read(spark, diseases)

    def process_batch(evidence: DataFrame, batch_id: int) -> None:
        # Unlike a streaming join, a batch join does not replicate the lookup tables for every salt.
        resolved_df = resolve_evidence(evidence, *lookup_dfs)
        output_dfs = {
            "accepted": resolved_df.filter("reason IS NULL").select(*ACCEPTED_COLUMNS),
            "quarantine": resolved_df.filter("reason IS NOT NULL").drop(
                *ACCEPTED_COLUMNS
            ),
        }
        resolved_df.persist()
        try:
            for name, output_df in output_dfs.items():
                # A replayed batch has the same ID and files, so an existing directory is complete.
                batch_path = files.join_path(output, name, f"batch={batch_id}")
                if not files.exists(spark, batch_path):
                    with files.publishing(spark, batch_path) as staging_path:
                        output_df.write.parquet(staging_path)
        finally:
            resolved_df.unpersist()

    return start(
        EVIDENCE.stream(spark, inbox, files_per_batch), process_batch, output, interval
    )


def read_accepted_evidence(spark: SparkSession, output: str) -> DataFrame:
    """Read the evidence accepted so far as a flat table."""
    return spark.read.parquet(files.join_path(output, "accepted")).drop("batch")


def read_quarantined_evidence(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows quarantined so far as ``(file_name, reason, broken_line, record, batch)``."""
    return spark.read.parquet(files.join_path(output, "quarantine"))
