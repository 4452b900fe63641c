"""Score target-disease associations from their evidence.

Scores are combined by *harmonic sums*: in descending order, the i-th score has weight 1 / i**2.
More evidence always helps, but many weak scores cannot outweigh a few strong ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import collect_sorted_list
from geneweft.operators.ranking import with_positions
from geneweft.plans.entities.diseases import build_transitive_closure, with_disease_id
from geneweft.sources import files
from geneweft.sources.jsonl import write_dataset
from geneweft.sources.scratch import materialize, scratch_path
from geneweft.sources.tables import DISEASES_TABLE, EVIDENCE

PAIR_KEYS = ("target_id", "disease_id")
# The sum of all weights, used to normalize a harmonic sum to [0, 1].
TOTAL_WEIGHT = math.pi**2 / 6
# Pairs with more evidence rows than this are treated as skewed and ranked across multiple tasks.
ROWS_PER_TASK = 1_000_000
_GROUP_KEYS = (*PAIR_KEYS, "by_source", "name")


def compute_harmonic_scores(
    evidence: DataFrame, diseases: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``(target_id, disease_id, is_direct, n_evidence, overall, datasources, datatypes)``.

    Only records with a target, a disease, a source and a score in [0, 1] are used, and they are not
    deduplicated. Each record contributes to its target's association with its own disease (even if
    missing from ``diseases``) and with each ancestor. ``datasources`` and ``datatypes`` hold
    ``(name, score)`` for every name present, sorted by name, and ``overall`` is the harmonic sum of
    the per-source scores. There is no cap on the number of records in a sum.
    """
    propagated = _propagate_evidence(evidence, diseases)
    skewed_pairs = materialize(
        propagated.groupBy(*PAIR_KEYS).count().filter(F.col("count") > rows_per_task)
    )
    if skewed_pairs.isEmpty():
        return _aggregate_scores(_rank_by_pair(propagated))
    flagged = join_lookup(propagated, skewed_pairs, PAIR_KEYS, "left")
    regular, skewed = (
        flagged.filter(f"count {predicate}").drop("count")
        for predicate in ("IS NULL", "IS NOT NULL")
    )
    return _aggregate_scores(_rank_by_pair(regular)).unionByName(
        _aggregate_scores(_rank_range_partitioned(skewed))
    )


def _propagate_evidence(evidence: DataFrame, diseases: DataFrame) -> DataFrame:
    """Explode each valid record into one row for its own disease and one per ancestor."""
    valid_evidence = materialize(
        evidence.selectExpr(
            "target.id AS target_id",
            "disease.id AS descendant",
            "sourceid",
            "type",
            "scores.association_score AS score",
        )
        .dropna(subset=["target_id", "descendant", "sourceid"])
        .filter("score BETWEEN 0 AND 1")
    )
    by_descendant = (
        build_transitive_closure(diseases)
        .filter("ancestor != descendant")
        .groupBy("descendant")
    )
    ancestors = materialize(
        by_descendant.agg(F.collect_list("ancestor").alias("broader"))
    )
    disease_id_expr = (
        "explode(array_append(coalesce(broader, array()), descendant)) AS disease_id"
    )
    return (
        join_lookup(valid_evidence, ancestors, "descendant", "left")
        .selectExpr("*", disease_id_expr)
        .selectExpr(
            *PAIR_KEYS,
            "disease_id = descendant AS is_direct",
            "sourceid",
            "type",
            "score",
        )
    )


def _explode_source_and_type(propagated: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, true, sourceid, false, type) AS (by_source, name)"
    return propagated.selectExpr(*PAIR_KEYS, "is_direct", "score", unpivot_expr).filter(
        "name IS NOT NULL"
    )


def _rank_by_pair(propagated: DataFrame) -> DataFrame:
    """Add each score's rank in its group as ``place``. Ranking and aggregation share one shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("score"))
    )
    return _explode_source_and_type(propagated.repartition(*PAIR_KEYS)).withColumn(
        "place", rank
    )


def _rank_range_partitioned(propagated: DataFrame) -> DataFrame:
    """Rank like ``_rank_by_pair``, but split large groups across tasks, even if all scores tie."""
    rows = _explode_source_and_type(propagated).select(
        F.struct(*_GROUP_KEYS).alias("key"), "is_direct", "score"
    )
    ranked = with_positions(rows, "key", [F.desc("score")])
    return ranked.selectExpr("key.*", "is_direct", "score", "position + 1 AS place")


def _harmonic_term(score: Column, rank: Column) -> Column:
    return score / rank / rank / TOTAL_WEIGHT


def _aggregate_scores(ranked: DataFrame) -> DataFrame:
    by_source = F.col("by_source")
    entry = F.struct("name", "score")
    sorted_scores = F.sort_array("datasources.score", asc=False)
    terms = F.transform(sorted_scores, lambda score, i: _harmonic_term(score, i + 1))
    return (
        ranked.groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(_harmonic_term(F.col("score"), F.col("place"))).alias("score"),
            F.count("*").alias("n_evidence"),
            F.bool_or("is_direct").alias("is_direct"),
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.bool_or("is_direct").alias("is_direct"),
            F.sum(F.when(by_source, F.col("n_evidence"))).alias("n_evidence"),
            collect_sorted_list(F.when(by_source, entry)).alias("datasources"),
            collect_sorted_list(F.when(~by_source, entry)).alias("datatypes"),
        )
        .withColumn(
            "overall", F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .select(
            *PAIR_KEYS, "is_direct", "n_evidence", "overall", "datasources", "datatypes"
        )
    )


def as_association_records(scores: DataFrame, diseases: DataFrame) -> DataFrame:
    """Convert scores to the nested association dump schema, adding disease labels where available."""
    labels = (
        with_disease_id(diseases)
        .groupBy("disease_id")
        .agg(F.min("label").alias("label"))
    )
    return join_lookup(scores, labels, "disease_id", "left").selectExpr(
        "concat(target_id, '-', disease_id) AS id",
        "is_direct",
        "n_evidence",
        "struct(overall, map_from_entries(datasources) AS datasources,"
        " map_from_entries(datatypes) AS datatypes) AS harmonic_sum",
        "struct(target_id AS id) AS target",
        "struct(disease_id AS id, struct(label) AS efo_info) AS disease",
    )


def write_associations(
    spark: SparkSession, evidence: str, diseases: str, output: str
) -> DataFrame:
    """Build an association dump from evidence, with direct and inherited associations."""
    files.require_absent(spark, output)
    hierarchy = DISEASES_TABLE.read(spark, diseases)
    scores = compute_harmonic_scores(EVIDENCE.read(spark, evidence), hierarchy)
    return write_dataset(as_association_records(scores, hierarchy), output)


def score_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an association dump and read back the harmonic sums for each target-disease pair."""
    input_paths = EVIDENCE.locate(spark, data_dir), DISEASES_TABLE.locate(
        spark, data_dir
    )
    entries_type = "array<struct<name: string, score: double>>"
    return write_associations(
        spark, *input_paths, scratch_path(spark, "associations")
    ).selectExpr(
        "target.id AS target_id",
        "disease.id AS disease_id",
        "is_direct",
        "n_evidence",
        "harmonic_sum.overall",
        f"CAST(map_entries(harmonic_sum.datasources) AS {entries_type}) AS datasources",
        f"CAST(map_entries(harmonic_sum.datatypes) AS {entries_type}) AS datatypes",
    )
