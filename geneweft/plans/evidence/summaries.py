"""Evidence aggregates per target and disease: source pivots, rollups and incremental merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import collect_sorted_list
from geneweft.operators.pivot import build_category_columns, find_categories
from geneweft.plans.entities.diseases import build_transitive_closure
from geneweft.plans.evidence.records import (
    PAIR_KEYS,
    SOURCE_PREFIX,
    SOURCES,
    select_linked_evidence,
)
from geneweft.sources.merge_table import MergeTable, IngestResult
from geneweft.sources.tables import DISEASES_TABLE, EVIDENCE


def aggregate_by_pair(evidence: DataFrame) -> DataFrame:
    """Aggregate evidence to ``(target_id, disease_id, n_evidence, max_score)``."""
    return (
        select_linked_evidence(evidence)
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("n_evidence"), F.max("score").alias("max_score"))
    )


def pivot_source_scores(
    evidence: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per pair with each source's max score or 0; defaults to all sources present."""
    linked_evidence = select_linked_evidence(evidence)
    sources = (
        find_categories(linked_evidence, "datasource") if sources is None else sources
    )
    scores = build_category_columns("datasource", "score", sources, SOURCE_PREFIX)
    return linked_evidence.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("n_evidence"),
        *(
            F.coalesce(F.max(score), F.lit(0.0)).alias(name)
            for name, score in scores.items()
        ),
    )


def roll_up(evidence: DataFrame, diseases: DataFrame) -> DataFrame:
    """Aggregate evidence by target and ancestor, covering that disease and all its descendants.

    Evidence is pre-aggregated by pair to limit the fan-out of the ancestor join.
    """
    ancestors = build_transitive_closure(diseases).selectExpr(
        "descendant AS disease_id", "ancestor"
    )
    return (
        join_lookup(aggregate_by_pair(evidence), ancestors, "disease_id")
        .groupBy("target_id", "ancestor")
        .agg(
            F.sum("n_evidence").alias("n_evidence"),
            F.count("*").alias("n_diseases"),
            F.max("max_score").alias("max_score"),
            F.expr("bool_or(disease_id = ancestor) AS is_direct"),
        )
    )


def _to_partial_aggregates(evidence: DataFrame) -> DataFrame:
    return select_linked_evidence(evidence).selectExpr(
        *PAIR_KEYS,
        "datasource",
        "1L AS n_evidence",
        "if(score IS NULL, 0L, 1L) AS n_scored",
        "score AS score_sum",
        "score AS max_score",
    )


def _merge_aggregates(tallies: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_evidence", "n_scored", "score_sum"))
    return tallies.groupBy(*PAIR_KEYS, "datasource").agg(
        *sums, F.max("max_score").alias("max_score")
    )


def evidence_aggregates_table(spark: SparkSession, table: str) -> MergeTable:
    """Return the aggregate table keyed by pair and source. It stores sums, as means are not additive."""
    return MergeTable(spark, table, _merge_aggregates)


def merge_evidence(evidence: DataFrame, table: str) -> IngestResult:
    """Merge the rows of whole files into ``evidence_aggregates_table``, skipping files already merged."""
    return evidence_aggregates_table(evidence.sparkSession, table).apply_files(
        evidence, _to_partial_aggregates
    )


def merge_evidence_delivery(
    spark: SparkSession, delivery: str, table: str
) -> IngestResult:
    """Idempotently merge one delivery of evidence files into the stored aggregates."""
    return merge_evidence(EVIDENCE.with_paths().read(spark, delivery), table)


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """Return the current evidence count, data sources, and max and mean score for each pair."""
    return (
        evidence_aggregates_table(spark, table)
        .read()
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("n_evidence").alias("n_evidence"),
            collect_sorted_list("datasource").alias("datasources"),
            F.max("max_score").alias("max_score"),
            F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("avg_score"),
        )
    )


def target_disease_source_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per target-disease pair, with a max score column for each data source."""
    return pivot_source_scores(EVIDENCE.load(spark, data_dir), SOURCES)


def evidence_ancestor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate evidence by target and disease, including evidence for descendant diseases."""
    return roll_up(EVIDENCE.load(spark, data_dir), DISEASES_TABLE.load(spark, data_dir))
