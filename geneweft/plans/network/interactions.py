"""Reported protein interactions, with their accessions resolved to genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.graph import add_reverse_edges, symmetrize
from geneweft.operators.joins import join_edge_endpoints
from geneweft.operators.lists import collect_sorted_list
from geneweft.plans.entities.genes import extract_proteins
from geneweft.sources.tables import GENES_TABLE, INTERACTIONS_TABLE

ENDPOINT_COLUMNS = ("a", "b")
# Relative standard deviation of the approximate degree counts.
RELATIVE_ERROR = 0.05


def extract_protein_pairs(interactions: DataFrame) -> DataFrame:
    """Return both accessions and the confidence score of each interaction as ``(a, b, score)``."""
    return interactions.selectExpr(
        "interactora_uniprot_name AS a",
        "interactorb_uniprot_name AS b",
        "mi_score AS score",
    )


def resolve_interactions(interactions: DataFrame, genes: DataFrame) -> DataFrame:
    """Resolve both endpoints of each interaction to genes.

    Returns ``a``, ``b`` and ``score``, plus ``_id``, ``_symbol`` and ``_hgnc_id`` per endpoint.
    No score filter or deduplication is applied, so an accession listed twice yields two rows.
    """
    return join_edge_endpoints(
        extract_protein_pairs(interactions),
        extract_proteins(genes),
        "accession",
        ENDPOINT_COLUMNS,
    )


def resolve_pairs(interactions: DataFrame, genes: DataFrame) -> DataFrame:
    """Deduplicate protein pairs, keeping the highest score, and resolve them to genes."""
    pairs = (
        extract_protein_pairs(interactions)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.max("score").alias("score"))
    )
    return join_edge_endpoints(
        pairs, extract_proteins(genes), "accession", ENDPOINT_COLUMNS
    )


def build_gene_edges(interactions: DataFrame, genes: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` gene ids in the reported direction.

    Genes with multiple proteins can produce duplicate edges.
    """
    return resolve_pairs(interactions, genes).selectExpr("a_id AS src", "b_id AS dst")


def adjacency(interactions: DataFrame, genes: DataFrame) -> DataFrame:
    """Return ``(target__id, neighbours, degree)`` for the undirected network (no score filter)."""
    return (
        symmetrize(build_gene_edges(interactions, genes))
        .groupBy(F.col("src").alias("target__id"))
        .agg(
            collect_sorted_list("dst").alias("neighbours"), F.count("*").alias("degree")
        )
    )


def gene_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undirected network as one row per gene and neighbour.

    Unlike an adjacency list, this avoids oversized rows for hub genes.
    """
    edges = build_gene_edges(
        INTERACTIONS_TABLE.load(spark, data_dir), GENES_TABLE.load(spark, data_dir)
    )
    return symmetrize(edges).toDF("target_id", "neighbour_id")


def approx_network_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the degree of each connected gene using a fixed-size sketch per gene."""
    edges = build_gene_edges(
        INTERACTIONS_TABLE.load(spark, data_dir), GENES_TABLE.load(spark, data_dir)
    )
    return (
        add_reverse_edges(edges)
        .groupBy(F.col("src").alias("target__id"))
        .agg(F.approx_count_distinct("dst", RELATIVE_ERROR).alias("degree"))
    )
