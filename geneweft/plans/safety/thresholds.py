"""Statistical significance thresholds for disproportionality scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geneweft.operators.contingency import filter_over_reported
from geneweft.operators.joins import join_lookup
from geneweft.operators.resampling import QUANTILE, REPLICATES, compute_critical_values
from geneweft.plans.safety.reports import load_signal_inputs
from geneweft.plans.safety.signals import (
    score_drugs,
    score_targets,
    write_release_signals,
)
from geneweft.sources import files
from geneweft.sources.jsonl import read_dataset, write_dataset
from geneweft.sources.scratch import scratch_path

_OUTPUT_COLUMNS = ("drug_id", "reaction", "a", "llr", "crit_val")


def with_thresholds(
    scores: DataFrame,
    entity_col: str,
    replicates: int = REPLICATES,
    quantile: float = QUANTILE,
    seed: int = 0,
) -> DataFrame:
    """Join each entity's resampled critical value, ``crit_val``, onto its scores."""
    thresholds = compute_critical_values(scores, entity_col, replicates, quantile, seed)
    return join_lookup(scores, thresholds.select(entity_col, "crit_val"), entity_col)


def write_thresholds(
    spark: SparkSession,
    scores: str,
    output: str,
    replicates: int = REPLICATES,
    quantile: float = QUANTILE,
    seed: int = 0,
    compress: bool = False,
) -> DataFrame:
    """Add significance thresholds to saved drug or target scores and write the result.

    ``compress`` gzips the output.
    """
    scores_df = read_dataset(spark, scores)
    entity_col = "drug_id" if "drug_id" in scores_df.columns else "target_id"
    scores_with_thresholds = with_thresholds(
        scores_df, entity_col, replicates, quantile, seed
    )
    return write_dataset(scores_with_thresholds, output, compress=compress)


def drug_signal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug-reaction score with the drug's significance threshold."""
    signals_dir = scratch_path(spark, "signals")
    write_release_signals(spark, data_dir, signals_dir, "by_drug")
    scores_path = files.join_path(signals_dir, "by_drug")
    output_path = files.join_path(signals_dir, "thresholds")
    return write_thresholds(spark, scores_path, output_path).select(*_OUTPUT_COLUMNS)


def significant_drug_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return over-reported drug-reaction pairs whose score exceeds the drug's threshold."""
    scores = with_thresholds(
        score_drugs(*load_signal_inputs(spark, data_dir)), "drug_id"
    )
    return (
        filter_over_reported(scores).filter("llr > crit_val").select(*_OUTPUT_COLUMNS)
    )


def target_signal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the significance threshold for each drug target."""
    scores = score_targets(*load_signal_inputs(spark, data_dir))
    return compute_critical_values(scores, "target_id").withColumnsRenamed(
        {"n_entity": "n_target", "n_events": "n_reactions"}
    )
