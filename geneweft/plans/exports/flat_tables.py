"""Flat, denormalized release tables. Join keys are named after the flattened fields they match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.functions.arrays import prepend_distinct
from geneweft.operators.duplicates import find_duplicate_keys
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import collect_structs_by_group
from geneweft.operators.pivot import build_category_columns, find_categories
from geneweft.operators.reshape import flatten_and_sanitize
from geneweft.plans.entities.associations import with_scores
from geneweft.plans.entities.diseases import with_relatives
from geneweft.plans.entities.genes import widen_genes
from geneweft.plans.evidence.records import (
    PAIR_KEYS,
    SOURCE_PREFIX,
    core_records,
    select_linked_evidence,
)
from geneweft.plans.network.interactions import adjacency
from geneweft.sources.scratch import materialize


def flat_targets(genes: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return one row per gene with its ``degree`` and ``nodes`` (the gene, then its neighbours)."""
    return (
        flatten_and_sanitize(widen_genes(genes))
        .join(adjacency(interactions, genes), "target__id", "left")
        .withColumn("nodes", prepend_distinct("target__id", "neighbours"))
        .drop("neighbours")
    )


def flat_diseases(diseases: DataFrame) -> DataFrame:
    """Return one row per disease in the hierarchy, with all of its ancestors and descendants."""
    return flatten_and_sanitize(with_relatives(diseases))


def nested_expression(expression: DataFrame) -> DataFrame:
    """Return one row per gene and ``tissue``, sorted by ``target__id``."""
    # Sort before exploding to shuffle only one row per gene; explode preserves the order.
    ordered = expression.withColumnRenamed("gene", "target__id").orderBy("target__id")
    return ordered.withColumn("tissue", F.explode("tissues")).drop("tissues")


def flat_expression(expression: DataFrame) -> DataFrame:
    """Return one flattened row per gene and tissue, sorted by ``target__id``."""
    return flatten_and_sanitize(nested_expression(expression))


def flat_evidence(
    evidence: DataFrame, diseases: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Flatten evidence rows with a non-null id and inner join them to the full disease record.

    Each source gets a column with its minimum score for the row's id, or 0 if it has none.
    ``sources`` defaults to the sources present in the data.
    """
    sources = find_categories(evidence, "sourceid") if sources is None else sources
    rows = flatten_and_sanitize(core_records(evidence)).filter("evs_id IS NOT NULL")
    row_scores = build_category_columns(
        "datasource", "scores__association_score", sources, SOURCE_PREFIX
    )
    # Nearly all ids are unique and can use their row's scores; only duplicate ids need a lookup.
    min_scores = (
        F.array(*map(F.min, row_scores.values())).cast("array<double>").alias("_least")
    )
    duplicate_id_scores = materialize(
        find_duplicate_keys(rows, "evs_id", min_scores).drop("copies")
    )
    score_columns = {
        name: F.coalesce(F.col("_least")[i], score, F.lit(0.0))
        for i, (name, score) in enumerate(row_scores.items())
    }
    scored = (
        join_lookup(rows, duplicate_id_scores, "evs_id", "left")
        .withColumns(score_columns)
        .drop("_least")
    )
    return join_lookup(scored, flat_diseases(diseases), "disease__id")


def flat_associations(
    associations: DataFrame, evidence: DataFrame, genes: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Return one row per association that has evidence, joined to its full gene and disease records.

    ``evs_datasources`` and ``evs_scores`` are parallel arrays with one element per evidence row.
    """
    join_keys = ["target__id", "disease__id"]
    rows = flatten_and_sanitize(with_scores(associations))
    linked_evidence = select_linked_evidence(evidence).withColumnsRenamed(
        dict(zip(PAIR_KEYS, join_keys))
    )
    collected = collect_structs_by_group(
        linked_evidence, join_keys, ["datasource", "score"], "listed", only=rows
    )
    evidence_arrays = collected.selectExpr(
        *join_keys, "listed.datasource AS evs_datasources", "listed.score AS evs_scores"
    )
    rows = join_lookup(rows, evidence_arrays, join_keys)
    rows = join_lookup(rows, flatten_and_sanitize(widen_genes(genes)), "target__id")
    return join_lookup(rows, flat_diseases(diseases), "disease__id")
