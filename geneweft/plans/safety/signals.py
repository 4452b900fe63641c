"""Disproportionality scores for drug-reaction and target-reaction pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.contingency import (
    CELLS,
    filter_over_reported,
    score_exclusive_pairs,
    score_pairs,
)
from geneweft.operators.joins import join_lookup
from geneweft.operators.ranking import top_k_per_group
from geneweft.plans.entities.drugs import extract_drug_targets
from geneweft.plans.safety.reports import (
    REPORT_ID,
    SIGNAL_INPUTS,
    build_drug_reaction_rows,
    load_signal_inputs,
)
from geneweft.sources import files
from geneweft.sources.jsonl import write_dataset
from geneweft.sources.scratch import materialize, scratch_path
from geneweft.sources.tables import BLOCKED_REACTIONS_TABLE, DRUGS_TABLE, REPORTS

DATASETS = ("by_drug", "by_target")
TOP_REACTIONS = 10
# Relative standard error of the approximate distinct counts.
RELATIVE_ERROR = 0.04


def _score(rows: DataFrame, drugs: DataFrame, entity_type: str) -> DataFrame:
    """Score the output of ``build_drug_reaction_rows`` by drug or by target."""
    if entity_type == "target":
        rows = join_lookup(rows, extract_drug_targets(drugs), "drug_id")
    return score_pairs(rows, REPORT_ID, f"{entity_type}_id", "reaction").selectExpr(
        f"{entity_type}_id",
        "reaction",
        f"n_entity AS n_{entity_type}",
        "n_event AS n_reaction",
        *CELLS,
        *("aterm", "cterm", "acterm", "llr"),
    )


def score_drugs(reports: DataFrame, drugs: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return the 2x2 contingency table and score for each co-reported drug-reaction pair."""
    return _score(build_drug_reaction_rows(reports, drugs, blocked), drugs, "drug")


def score_targets(
    reports: DataFrame, drugs: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Score each target-reaction pair, excluding drugs without a target from all totals."""
    return _score(build_drug_reaction_rows(reports, drugs, blocked), drugs, "target")


def write_signals(
    spark: SparkSession,
    reports: str,
    drugs: str,
    blocked_reactions: str,
    output: str,
    datasets: Sequence[str] = DATASETS,
    score_exclusive: bool = False,
    compress: bool = False,
) -> dict[str, DataFrame]:
    """Write adverse reaction scores per drug and per target to by_drug/ and by_target/.

    If every report for a drug includes a given reaction, that pair's score is null unless
    ``score_exclusive`` is set. ``compress`` gzips the output.
    """
    if not set(datasets) <= set(DATASETS):
        raise ValueError(f"the datasets are {', '.join(DATASETS)}")
    files.require_absent(spark, *(files.join_path(output, name) for name in datasets))
    drugs_df = DRUGS_TABLE.read(spark, drugs)
    blocked_df = BLOCKED_REACTIONS_TABLE.read(spark, blocked_reactions)
    rows = build_drug_reaction_rows(REPORTS.read(spark, reports), drugs_df, blocked_df)
    if len(datasets) > 1:
        # Materialize these much smaller rows so that the reports are parsed only once.
        rows = materialize(rows)
    results = {}
    for name in datasets:
        scores = _score(rows, drugs_df, name.removeprefix("by_"))
        if score_exclusive:
            scores = score_exclusive_pairs(scores)
        results[name] = write_dataset(
            scores, files.join_path(output, name), compress=compress
        )
    return results


def get_top_reactions(scores: DataFrame, k: int = TOP_REACTIONS) -> DataFrame:
    """Rank the top ``k`` over-reported reactions per drug, breaking near-ties by reaction name."""
    order_by = [F.round("llr", 6).desc(), "reaction"]
    return top_k_per_group(filter_over_reported(scores), "drug_id", order_by, k)


def estimate_margins(rows: DataFrame) -> DataFrame:
    """Return approximate counts ``(kind, name, n_reports)`` per drug, per reaction and overall."""
    estimates = materialize(
        rows.groupingSets([["drug_id"], ["reaction"], []], "drug_id", "reaction").agg(
            F.approx_count_distinct(REPORT_ID, RELATIVE_ERROR).alias("n_reports")
        )
    ).selectExpr(
        "if(drug_id IS NULL, 'reaction', 'drug') AS kind",
        "coalesce(drug_id, reaction) AS name",
        "n_reports",
    )
    # A global aggregate returns one row even when there are no reports.
    total = estimates.filter("name IS NULL").selectExpr(
        "'total' AS kind", "'all' AS name", "coalesce(max(n_reports), 0) AS n_reports"
    )
    return estimates.filter("name IS NOT NULL").unionByName(total)


def write_release_signals(
    spark: SparkSession, data_dir: str, output: str, dataset: str
) -> DataFrame:
    """Run ``write_signals`` for one dataset on a release directory."""
    paths = (table.locate(spark, data_dir) for table in SIGNAL_INPUTS)
    return write_signals(spark, *paths, output, [dataset])[dataset]


def drug_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every co-reported drug-reaction pair."""
    return write_release_signals(
        spark, data_dir, scratch_path(spark, "signals"), "by_drug"
    )


def target_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every co-reported target-reaction pair."""
    return write_release_signals(
        spark, data_dir, scratch_path(spark, "signals"), "by_target"
    )


def top_reactions_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most over-reported reactions for each drug."""
    reports, drugs, blocked = load_signal_inputs(spark, data_dir)
    top_reactions = get_top_reactions(score_drugs(reports, drugs, blocked))
    return top_reactions.join(
        drugs.selectExpr("id AS drug_id", "pref_name"), "drug_id"
    ).select("drug_id", "rank", "pref_name", "reaction", "a", "llr")


def approx_signal_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate report totals to quickly profile a new load without deduplicating it."""
    return estimate_margins(
        build_drug_reaction_rows(*load_signal_inputs(spark, data_dir))
    )
