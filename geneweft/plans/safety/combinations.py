"""Disproportionality analysis of reactions reported for pairs of suspect drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.contingency import score_counts
from geneweft.operators.joins import join_edge_endpoints, join_lookup
from geneweft.operators.overlap import (
    find_sets_containing_pairs,
    find_overlapping_sets,
    with_element_frequency,
)
from geneweft.operators.partitioning import hash_repartition
from geneweft.plans.safety.reports import (
    REPORT_ID,
    build_drug_reaction_rows,
    load_signal_inputs,
)
from geneweft.sources.scratch import materialize

MIN_REPORTS = 3


def score_drug_pairs(
    drug_reactions: DataFrame, min_reports: int = MIN_REPORTS
) -> DataFrame:
    """Score each drug pair and reaction that co-occur in at least ``min_reports`` reports.

    ``drug_reactions`` has columns ``(safetyreportid, drug_id, reaction)``. Reports with many drugs
    are fully counted without enumerating all their pairs: pairs come from an overlap search on
    the sets of reports, and per-reaction totals only check whether a report has a second drug.
    """
    with_drug_counts = with_element_frequency(
        materialize(drug_reactions.distinct()), "drug_id", REPORT_ID, ["reaction"]
    )
    multi_drug_rows = with_drug_counts.filter("crowd > 1")
    overlaps = materialize(
        find_overlapping_sets(
            multi_drug_rows, "drug_id", REPORT_ID, min_reports, within=["reaction"]
        )
    )
    pair_expr = "struct(least(first, second) AS drug_a, greatest(first, second) AS drug_b) AS pair"
    counts = (
        overlaps.selectExpr(pair_expr, "reaction", "n_shared AS cases")
        .unionByName(
            _count_reports_per_pair(multi_drug_rows, overlaps).selectExpr(
                pair_expr, "cases"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            multi_drug_rows.rollup("reaction").agg(
                F.count_distinct(REPORT_ID).alias("cases")
            ),
            allowMissingColumns=True,
        )
    )
    return score_counts(materialize(counts), "pair", "reaction").selectExpr(
        "pair.*", "reaction", "a", "n_entity AS n_pair", "n_event AS n_reaction", "llr"
    )


def _count_reports_per_pair(
    drug_reactions: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """For each pair in ``overlaps``, count the reports in which both drugs share a reaction."""
    report_drugs = materialize(drug_reactions.select(REPORT_ID, "drug_id").distinct())
    pair_reports = find_sets_containing_pairs(
        report_drugs,
        _orient_pairs_by_frequency(overlaps, report_drugs),
        REPORT_ID,
        "drug_id",
    )
    # Two versions of a report can list the two drugs with different reactions.
    first_reactions, second_reactions = (
        drug_reactions.selectExpr(REPORT_ID, f"drug_id AS {side}", "reaction")
        for side in ("first", "second")
    )
    pair_reactions = join_lookup(
        hash_repartition(pair_reports), first_reactions, [REPORT_ID, "first"]
    )
    return (
        join_lookup(
            pair_reactions,
            second_reactions,
            [REPORT_ID, "second", "reaction"],
            "left_semi",
        )
        .groupBy("first", "second")
        .agg(F.count_distinct(REPORT_ID).alias("cases"))
    )


def _orient_pairs_by_frequency(
    overlaps: DataFrame, report_drugs: DataFrame
) -> DataFrame:
    """Return the distinct pairs with the less frequent drug first, so it drives the lookup."""
    pairs = overlaps.select("first", "second").distinct()
    pairs_with_counts = join_edge_endpoints(
        pairs, report_drugs.groupBy("drug_id").count(), "drug_id", pairs.columns
    )
    return materialize(
        pairs_with_counts.selectExpr(
            "if(first_count <= second_count, first, second) AS first",
            "if(first_count <= second_count, second, first) AS second",
        )
    )


def drug_pair_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each drug pair and reaction that co-occur in at least three reports."""
    return score_drug_pairs(
        build_drug_reaction_rows(*load_signal_inputs(spark, data_dir))
    )
