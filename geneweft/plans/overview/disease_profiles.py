"""Biological process enrichment of disease targets, and their coverage of the disease hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.contingency import score_pairs
from geneweft.operators.joins import join_lookup
from geneweft.plans.entities.associations import filter_direct_by_score
from geneweft.plans.entities.diseases import build_ancestor_rows
from geneweft.plans.entities.genes import extract_process_annotations
from geneweft.sources.tables import ASSOCIATIONS_TABLE, DISEASES_TABLE, GENES_TABLE

# A theta sketch retains 2 ** HLL_PRECISION hashes. Counts are exact up to that size and within
# about 3% above it.
HLL_PRECISION = 10


def score_processes(associations: DataFrame, genes: DataFrame) -> DataFrame:
    """Compute the disproportionality score of each disease-process pair, with genes as cases."""
    annotations = (
        extract_process_annotations(genes)
        .selectExpr("id AS target_id", "go_id")
        .dropna()
    )
    annotated_targets = join_lookup(
        filter_direct_by_score(associations, inclusive=False), annotations, "target_id"
    )
    return score_pairs(
        annotated_targets, "target_id", "disease_id", "go_id"
    ).selectExpr(
        "disease_id",
        "go_id",
        "a",
        "n_entity AS n_disease",
        "n_event AS n_process",
        "llr",
    )


def estimate_coverage(associations: DataFrame, diseases: DataFrame) -> DataFrame:
    """Estimate distinct targets and count diseases under each therapeutic area and ancestor.

    Targets are sketched once per disease and the sketches are merged per ancestor, which avoids
    fanning out associations by ancestor. Theta sketch estimates are independent of merge order.
    """
    sketches = (
        filter_direct_by_score(associations, inclusive=True)
        .groupBy(F.col("disease_id").alias("id"))
        .agg(
            F.theta_sketch_agg(F.xxhash64("target_id"), HLL_PRECISION).alias("targets")
        )
    )
    return (
        join_lookup(
            build_ancestor_rows(diseases).drop("label").distinct(), sketches, "id"
        )
        .groupBy("therapeutic_label", "path_code")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("targets", HLL_PRECISION)).alias(
                "n_targets"
            ),
            F.count("*").alias("n_diseases"),
        )
    )


def disease_process_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the enrichment of biological processes among the targets of each disease."""
    return score_processes(
        ASSOCIATIONS_TABLE.load(spark, data_dir), GENES_TABLE.load(spark, data_dir)
    )


def approx_ancestor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate target and disease counts under each hierarchy node, per therapeutic area."""
    return estimate_coverage(
        ASSOCIATIONS_TABLE.load(spark, data_dir), DISEASES_TABLE.load(spark, data_dir)
    )
