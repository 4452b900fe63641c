"""Drug names and drug-target pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.functions.arrays import (
    concat_arrays,
    flatten_distinct,
    distinct_lowercase,
)
from geneweft.operators.joins import join_lookup
from geneweft.sources.tables import DRUGS_TABLE


def extract_drug_names(drugs: DataFrame) -> DataFrame:
    """Return distinct ``(drug_id, drug_name)`` for lowercased preferred names, synonyms and trade names."""
    names = distinct_lowercase(
        concat_arrays(F.array("pref_name"), "synonyms", "trade_names")
    )
    return drugs.select(
        F.col("id").alias("drug_id"), F.explode(names).alias("drug_name")
    )


def extract_drug_targets(drugs: DataFrame) -> DataFrame:
    """Return distinct ``(drug_id, target_id)`` pairs from the mechanisms of action."""
    targets_per_mechanism = F.expr(
        "transform(mechanisms_of_action, m -> m.target_components.ensembl)"
    )
    targets = flatten_distinct(targets_per_mechanism)
    return drugs.select(
        F.col("id").alias("drug_id"), F.explode(targets).alias("target_id")
    )


def drug_name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drug names with an ``n_drugs`` count so curators can spot ambiguous names."""
    names = extract_drug_names(DRUGS_TABLE.load(spark, data_dir))
    drug_counts = names.groupBy("drug_name").agg(F.count("*").alias("n_drugs"))
    return join_lookup(names, drug_counts, "drug_name")


def drug_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's targets, including those missing from the gene dump."""
    return extract_drug_targets(DRUGS_TABLE.load(spark, data_dir))
