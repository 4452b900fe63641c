"""Gene network analysis: connected components, distances to drug targets and candidate targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators import graph
from geneweft.operators.joins import join_edge_endpoints, join_lookup
from geneweft.plans.entities.associations import filter_direct_by_score
from geneweft.plans.entities.drugs import extract_drug_targets
from geneweft.plans.entities.genes import extract_proteins
from geneweft.plans.network.interactions import (
    ENDPOINT_COLUMNS,
    build_gene_edges,
    extract_protein_pairs,
    resolve_pairs,
)
from geneweft.plans.network.protein_links import confident_links, load_protein_lines
from geneweft.sources.scratch import materialize
from geneweft.sources.tables import (
    ASSOCIATIONS_TABLE,
    DRUGS_TABLE,
    GENES_TABLE,
    INTERACTIONS_TABLE,
)

# Interactions scoring strictly above this threshold are considered high-confidence.
MIN_CONFIDENCE = 0.45


def find_gene_components(
    interactions: DataFrame, genes: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``(target_id, component_id, component_size)`` for all genes, even isolated ones.

    Edges link genes to their interacting proteins rather than to each other. This yields the same
    components without generating every pair of genes that share an accession.
    """
    gene_accessions = extract_proteins(genes).select("accession", "id")
    confident_pairs = extract_protein_pairs(interactions).filter(
        F.col("score") > min_confidence
    )
    protein_edges = materialize(
        join_edge_endpoints(
            confident_pairs,
            gene_accessions.select("accession").distinct(),
            "accession",
            ENDPOINT_COLUMNS,
        )
        .selectExpr("'protein ' || a AS src", "'protein ' || b AS dst")
        .distinct()
    )
    protein_gene_edges = join_lookup(
        gene_accessions.selectExpr(
            "'protein ' || accession AS src", "'gene ' || id AS dst"
        ),
        graph.add_reverse_edges(protein_edges).select("src").distinct(),
        "src",
    )
    nodes = genes.selectExpr("'gene ' || id AS node")
    return graph.connected_components(
        nodes, protein_edges.unionByName(protein_gene_edges)
    ).selectExpr(
        "substring(node, length('gene ') + 1) AS target_id",
        "substring(component, length('gene ') + 1) AS component_id",
        "size AS component_size",
    )


def distances_to_drug_targets(
    drugs: DataFrame, interactions: DataFrame, genes: DataFrame
) -> DataFrame:
    """Return ``(target_id, hops, nearest_id)`` per gene; nulls if no drug target is reachable."""
    nodes = genes.selectExpr("id AS node")
    drug_targets = (
        extract_drug_targets(drugs).selectExpr("target_id AS node").distinct()
    )
    distances = graph.find_nearest_sources(
        nodes.join(drug_targets, "node", "left_semi"),
        build_gene_edges(interactions, genes),
    )
    return nodes.join(distances, "node", "left").toDF("target_id", "hops", "nearest_id")


def find_candidate_targets(
    associations: DataFrame, interactions: DataFrame, genes: DataFrame
) -> DataFrame:
    """Find genes adjacent to two or more known targets of a disease.

    Returns ``(disease_id, candidate_id, support)``, excluding the disease's known targets.
    """
    known_targets = materialize(
        filter_direct_by_score(associations, inclusive=False)
        .select("disease_id", "target_id")
        .distinct()
    )
    edges = materialize(graph.symmetrize(build_gene_edges(interactions, genes)))
    return (
        graph.find_shared_neighbours(known_targets, edges, "disease_id", "target_id")
        .join(
            known_targets.toDF("disease_id", "neighbour"),
            ["disease_id", "neighbour"],
            "left_anti",
        )
        .withColumnRenamed("neighbour", "candidate_id")
    )


def merge_networks(
    interactions: DataFrame, genes: DataFrame, protein_lines: DataFrame
) -> DataFrame:
    """Merge both networks into one row per unordered symbol pair, flagged by source network."""
    interaction_edges = resolve_pairs(interactions, genes).selectExpr(
        "a_symbol AS src", "b_symbol AS dst", "true AS reported", "score"
    )
    link_edges = confident_links(protein_lines).withColumn("reported", F.lit(False))
    return (
        interaction_edges.unionByName(link_edges, allowMissingColumns=True)
        .filter("src != dst")
        .groupBy(
            F.expr("least(src, dst) AS symbol_a"),
            F.expr("greatest(src, dst) AS symbol_b"),
        )
        .agg(
            F.expr("bool_or(reported) AS in_interactions"),
            F.expr("bool_or(NOT reported) AS in_links"),
            F.max("score").alias("best_mi_score"),
        )
    )


def _load_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return INTERACTIONS_TABLE.load(spark, data_dir), GENES_TABLE.load(spark, data_dir)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the high-confidence interaction network."""
    return find_gene_components(*_load_network(spark, data_dir))


def drug_target_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each gene to its nearest drug target."""
    return distances_to_drug_targets(
        DRUGS_TABLE.load(spark, data_dir), *_load_network(spark, data_dir)
    )


def disease_network_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate genes that interact with at least two known targets of a disease."""
    return find_candidate_targets(
        ASSOCIATIONS_TABLE.load(spark, data_dir), *_load_network(spark, data_dir)
    )


def merged_gene_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both protein networks into one undirected network of gene symbols."""
    return merge_networks(
        *_load_network(spark, data_dir), load_protein_lines(spark, data_dir)
    )
