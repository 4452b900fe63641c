"""Target overview with one summary row per gene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators import graph
from geneweft.plans.entities.associations import filter_direct
from geneweft.plans.entities.drugs import extract_drug_targets
from geneweft.plans.entities.expression import Thresholds
from geneweft.plans.evidence.records import select_core_fields
from geneweft.plans.network.interactions import build_gene_edges
from geneweft.sources.tables import (
    ASSOCIATIONS_TABLE,
    DRUGS_TABLE,
    EVIDENCE,
    EXPRESSION_TABLE,
    GENES_TABLE,
    INTERACTIONS_TABLE,
)

COUNT_COLUMNS = ("n_diseases", "n_evidence", "n_drugs", "n_tissues", "degree")


def _diseases_per_target(associations: DataFrame) -> DataFrame:
    top_disease_expr = (
        "min(struct(-score, disease_id)) FILTER (WHERE score IS NOT NULL)"
    )
    return (
        filter_direct(associations)
        .filter("disease_id IS NOT NULL")
        .groupBy("target_id", "disease_id")
        .agg(F.max("score").alias("score"))
        .groupBy("target_id")
        .agg(
            F.count("*").alias("n_diseases"),
            F.expr(top_disease_expr)["disease_id"].alias("top_disease_id"),
            F.max("score").alias("top_score"),
        )
    )


def summarize_targets(
    genes: DataFrame,
    associations: DataFrame,
    evidence: DataFrame,
    drugs: DataFrame,
    expression: DataFrame,
    interactions: DataFrame,
) -> DataFrame:
    """Return each gene's top-scoring disease and counts, aggregating each dump before the join."""
    n_tissues = F.array_size(F.array_compact(Thresholds().expressing_tissues())).cast(
        "bigint"
    )
    edges = graph.symmetrize(build_gene_edges(interactions, genes))
    summaries = (
        _diseases_per_target(associations),
        select_core_fields(evidence)
        .groupBy("target_id")
        .agg(F.count("*").alias("n_evidence")),
        extract_drug_targets(drugs)
        .groupBy("target_id")
        .agg(F.count("*").alias("n_drugs")),
        expression.select(
            F.col("gene").alias("target_id"), n_tissues.alias("n_tissues")
        ),
        graph.compute_degrees(edges).withColumnRenamed("src", "target_id"),
    )
    overview = genes.selectExpr("id AS target_id", "approved_symbol AS symbol")
    for summary in summaries:
        overview = overview.join(summary, "target_id", "left")
    return overview.fillna(0, COUNT_COLUMNS)


def target_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize diseases, evidence, drugs, tissues and interactions in one row per gene."""
    tables = (
        GENES_TABLE,
        ASSOCIATIONS_TABLE,
        EVIDENCE,
        DRUGS_TABLE,
        EXPRESSION_TABLE,
        INTERACTIONS_TABLE,
    )
    return summarize_targets(*(table.load(spark, data_dir) for table in tables))
