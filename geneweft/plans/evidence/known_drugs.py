"""Clinical trial evidence linking drugs to diseases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import run_length_decode, collect_sorted_list
from geneweft.plans.safety.reports import load_signal_inputs
from geneweft.plans.safety.signals import score_drugs, get_top_reactions
from geneweft.sources.jsonl import write_dataset
from geneweft.sources.scratch import scratch_path
from geneweft.sources.tables import EVIDENCE

TRIAL_GROUP_KEYS = (
    "disease_id",
    "drug_id",
    "clinical_trial_phase",
    "clinical_trial_status",
    "target_name",
)


def extract_trials(evidence: DataFrame) -> DataFrame:
    """Filter to known-drug evidence and extract the nested clinical trial fields."""
    return evidence.filter("private.datatype = 'known_drug'").selectExpr(
        "disease.id AS disease_id",
        "drug.id AS drug_id",
        "target.id AS target_id",
        "target.target_name",
        "evidence.drug2clinic.clinical_trial_phase.label AS clinical_trial_phase",
        "evidence.drug2clinic.status AS clinical_trial_status",
        "evidence.drug2clinic.urls.url AS urls",
        """struct(
            drug.molecule_type AS drug_type, evidence.target2drug.mechanism_of_action,
            target.activity, target.target_class
        ) AS details""",
    )


def summarize_trials(evidence: DataFrame) -> DataFrame:
    """Aggregate trials by disease, drug, phase, status and target, collecting all trial URLs.

    ``list_urls_counts`` is the number of evidence rows with a non-null URL array. The details all
    come from one row, the maximum struct, which prefers non-null fields and is independent of row
    order. URLs are pre-aggregated in a separate shuffle to avoid skew from heavily studied drugs.
    """
    trials = extract_trials(evidence).withColumn("listed", F.col("urls").isNotNull())
    exploded_urls = trials.selectExpr(
        "* EXCEPT (urls)", "posexplode_outer(urls) AS (position, value)"
    )
    url_counts = exploded_urls.groupBy(*TRIAL_GROUP_KEYS, "value").agg(
        F.count("position").alias("times"),
        F.expr("count_if(listed AND coalesce(position, 0) = 0) AS lists"),
        F.max("details").alias("details"),
    )
    return (
        url_counts.groupBy(*TRIAL_GROUP_KEYS)
        .agg(
            run_length_decode(collect_sorted_list(F.struct("value", "times"))).alias(
                "list_urls"
            ),
            F.sum("lists").alias("list_urls_counts"),
            F.max("details").alias("details"),
        )
        .selectExpr("* EXCEPT (details)", "details.*")
    )


def write_known_drugs(spark: SparkSession, evidence: str, output: str) -> DataFrame:
    """Write known-drug evidence aggregated by disease, drug, trial phase, trial status and target."""
    return write_dataset(summarize_trials(EVIDENCE.read(spark, evidence)), output)


def build_safety_profile(evidence: DataFrame, scores: DataFrame) -> DataFrame:
    """Return trial evidence counts per disease and drug, with the drug's strongest safety signal."""
    trial_counts = (
        extract_trials(evidence)
        .filter("disease_id IS NOT NULL AND drug_id IS NOT NULL")
        .groupBy("disease_id", "drug_id")
        .agg(
            F.count("*").alias("n_evidence"),
            F.count_distinct("target_id").alias("n_targets"),
        )
    )
    top_reactions = get_top_reactions(scores, k=1).selectExpr(
        "drug_id", "reaction AS top_reaction", "llr AS top_llr"
    )
    drug_safety = (
        scores.groupBy("drug_id")
        .agg(F.max("n_drug").alias("n_reports"))
        .join(top_reactions, "drug_id", "left")
    )
    return join_lookup(trial_counts, drug_safety, "drug_id", "left").fillna(
        0, "n_reports"
    )


def known_drug_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate known-drug evidence by disease, drug, trial phase, trial status and target."""
    output = scratch_path(spark, "known_drugs")
    return write_known_drugs(spark, EVIDENCE.locate(spark, data_dir), output)


def known_drug_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trial evidence counts and the drug's strongest safety signal per disease-drug pair."""
    scores = score_drugs(*load_signal_inputs(spark, data_dir))
    return build_safety_profile(EVIDENCE.load(spark, data_dir), scores)
