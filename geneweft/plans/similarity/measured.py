"""Similarity measures that need no training: target overlap, expression and stored embeddings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.approximate_neighbours import approximate_neighbours
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import collect_sorted_list
from geneweft.operators.neighbours import (
    as_ranked_rows,
    nearest_neighbours,
    usable_vectors,
)
from geneweft.operators.overlap import find_overlapping_sets, with_element_frequency
from geneweft.operators.ranking import with_positions
from geneweft.plans.entities.associations import filter_direct_by_score
from geneweft.plans.entities.expression import tissue_rows
from geneweft.sources.scratch import materialize
from geneweft.sources.tables import (
    ASSOCIATIONS_TABLE,
    EXPRESSION_TABLE,
    EMBEDDINGS_TABLE,
)

MIN_SHARED_TARGETS = 2
MIN_JACCARD = Fraction(3, 10)
STORED_DIMENSIONS = 64
VECTOR_NEIGHBOURS = 20
PROFILE_NEIGHBOURS = 10


def find_overlapping_diseases(
    associations: DataFrame,
    min_shared: int = MIN_SHARED_TARGETS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Return direct-target overlap as ``(disease_a, disease_b, n_shared, n_either, jaccard)``."""
    targets = (
        filter_direct_by_score(associations, inclusive=True)
        .select("disease_id", "target_id")
        .distinct()
    )
    targets_with_freq = with_element_frequency(targets, "disease_id", "target_id")
    return find_overlapping_sets(
        targets_with_freq, "disease_id", "target_id", min_shared, min_jaccard
    ).selectExpr(
        "first AS disease_a",
        "second AS disease_b",
        "n_shared",
        "n_either",
        "n_shared / n_either AS jaccard",
    )


def build_expression_profiles(expression: DataFrame) -> DataFrame:
    """Return ``(item, vector)`` of maximum RNA levels per tissue for genes with any level > 0."""
    expressed = tissue_rows(expression).filter("label IS NOT NULL AND rna.level > 0")
    labels = expressed.selectExpr("label", "0 AS everything").distinct()
    tissue_indices = with_positions(labels, "everything", ["label"]).selectExpr(
        "label", "int(position)"
    )
    # Build a dense vector by zero-filling the gap between each entry and the previous one.
    gap_zeros = "array_repeat(0D, entry.position - coalesce(get(filled, at - 1).position + 1, 0))"
    dense_prefix = f"flatten(transform(filled, (entry, at) -> array_append({gap_zeros}, entry.level)))"
    trailing_zeros = f"array_repeat(0D, {tissue_indices.count() - 1} - element_at(filled, -1).position)"
    return (
        join_lookup(
            expressed.select("gene", "label", "rna.level"), tissue_indices, "label"
        )
        .groupBy("gene", "position")
        .agg(F.max("level").cast("double").alias("level"))
        .groupBy("gene")
        .agg(collect_sorted_list(F.struct("position", "level")).alias("filled"))
        .selectExpr(
            "gene AS item", f"concat({dense_prefix}, {trailing_zeros}) AS vector"
        )
    )


def _load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = EMBEDDINGS_TABLE.load(spark, data_dir).selectExpr(
        "vec_id AS item", "embedding AS vector"
    )
    return usable_vectors(vectors, STORED_DIMENSIONS)


def _format_vector_neighbours(neighbours: DataFrame) -> DataFrame:
    return as_ranked_rows(neighbours).toDF(
        "vec_id", "rank", "neighbour_id", "similarity"
    )


def disease_target_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all disease pairs whose direct targets meet the overlap thresholds."""
    return find_overlapping_diseases(ASSOCIATIONS_TABLE.load(spark, data_dir))


def expression_profile_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's ten nearest neighbours by RNA expression across tissues."""
    profiles = materialize(
        build_expression_profiles(EXPRESSION_TABLE.load(spark, data_dir))
    )
    neighbours = nearest_neighbours(profiles, PROFILE_NEIGHBOURS)
    return as_ranked_rows(neighbours).withColumnRenamed("item", "gene")


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 20 nearest neighbours of each stored vector, excluding itself."""
    return _format_vector_neighbours(
        nearest_neighbours(_load_vectors(spark, data_dir), VECTOR_NEIGHBOURS)
    )


def approx_vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's approximate 20 nearest neighbours, without comparing all pairs."""
    vectors = _load_vectors(spark, data_dir)
    return _format_vector_neighbours(approximate_neighbours(vectors, VECTOR_NEIGHBOURS))
