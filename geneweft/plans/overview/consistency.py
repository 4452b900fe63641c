"""Consistency checks to run before an export, whose inner joins silently drop unmatched rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.plans.entities.associations import filter_direct
from geneweft.plans.entities.diseases import with_disease_id
from geneweft.plans.evidence.records import PAIR_KEYS
from geneweft.plans.evidence.summaries import aggregate_by_pair
from geneweft.sources.tables import (
    ASSOCIATIONS_TABLE,
    DISEASES_TABLE,
    DRUGS_TABLE,
    EVIDENCE,
    EXPRESSION_TABLE,
    GENES_TABLE,
    INTERACTIONS_TABLE,
)

# Dump name -> foreign key field -> referenced entity type.
FOREIGN_KEYS = {
    "evidence": {"target.id": "gene", "disease.id": "disease", "drug.id": "drug"},
    "associations": {"target.id": "gene", "disease.id": "disease"},
    "gene_expression": {"gene": "gene"},
    "interactions": {
        "interactora_uniprot_name": "protein",
        "interactorb_uniprot_name": "protein",
    },
}


def extract_known_ids(
    genes: DataFrame, diseases: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Return the distinct ``(kind, value)`` ids that other dumps may reference."""
    return (
        genes.selectExpr("'gene' AS kind", "id AS value")
        .unionAll(genes.selectExpr("'protein'", "explode(uniprot_accessions)"))
        .unionAll(with_disease_id(diseases).selectExpr("'disease'", "disease_id"))
        .unionAll(drugs.selectExpr("'drug'", "id"))
        .distinct()
    )


def check_foreign_keys(
    dumps: Mapping[str, DataFrame], known_ids: DataFrame
) -> DataFrame:
    """Count the rows, nulls, dangling rows and distinct dangling values per foreign key.

    Each dump is scanned once and aggregated to its distinct values before the join.
    """
    # Seed each field with a zero-count row so that empty dumps still appear in the report.
    references = [f"{dump}.{field}" for dump in dumps for field in FOREIGN_KEYS[dump]]
    reference_counts = known_ids.sparkSession.range(1).select(
        F.explode(F.lit(references)).alias("reference"), F.lit(0).alias("count")
    )
    for dump, df in dumps.items():
        fields = FOREIGN_KEYS[dump]
        stack_args = ", ".join(
            f"'{dump}.{field}', '{kind}', {field}" for field, kind in fields.items()
        )
        values = df.selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (reference, kind, value)"
        )
        value_counts = values.groupBy("reference", "kind", "value").count()
        reference_counts = reference_counts.unionByName(
            value_counts, allowMissingColumns=True
        )
    return (
        reference_counts.join(
            known_ids.withColumn("known", F.lit(True)), ["kind", "value"], "left"
        )
        .withColumn("dangling", F.expr("value IS NOT NULL AND known IS NULL"))
        .groupBy("reference")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            F.expr("sum(if(dangling, count, 0)) AS n_dangling"),
            F.expr("count_if(dangling) AS n_dangling_values"),
        )
    )


def reconcile(associations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Label each target-disease pair as present in direct associations, evidence or both."""
    direct_pairs = (
        filter_direct(associations)
        .dropna(subset=list(PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(F.max("score").alias("score"), F.lit(True).alias("claimed"))
    )
    return direct_pairs.join(
        aggregate_by_pair(evidence), list(PAIR_KEYS), "full"
    ).selectExpr(
        *PAIR_KEYS,
        """CASE WHEN claimed IS NULL THEN 'evidence_only'
                WHEN n_evidence IS NULL THEN 'association_only'
                ELSE 'both' END AS status""",
        "score",
        "coalesce(n_evidence, 0) AS n_evidence",
        "max_score AS best_evidence_score",
    )


def dump_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across dumps by counting null and dangling foreign keys."""
    referencing_tables = (
        EVIDENCE,
        ASSOCIATIONS_TABLE,
        EXPRESSION_TABLE,
        INTERACTIONS_TABLE,
    )
    known_ids = extract_known_ids(
        *(
            table.load(spark, data_dir)
            for table in (GENES_TABLE, DISEASES_TABLE, DRUGS_TABLE)
        )
    )
    return check_foreign_keys(
        {table.name: table.load(spark, data_dir) for table in referencing_tables},
        known_ids,
    )


def association_evidence_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile direct associations with evidence, flagging pairs present on only one side."""
    return reconcile(
        ASSOCIATIONS_TABLE.load(spark, data_dir), EVIDENCE.load(spark, data_dir)
    )
