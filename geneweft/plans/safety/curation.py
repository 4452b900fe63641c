"""Data quality reports for curators: duplicate, blocked, unmatched and excluded input records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.functions.arrays import distinct_lowercase, find_duplicate_elements
from geneweft.operators.duplicates import find_duplicate_keys
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import with_column_no_pushdown
from geneweft.operators.pivot import build_summary_rows
from geneweft.plans.entities.drugs import extract_drug_names
from geneweft.plans.safety.reports import (
    ELIGIBILITY_RULES,
    REACTIONS,
    REPORT_ID,
    SUSPECT_ENTRIES,
    normalize_blocked_terms,
    entry_names,
    load_signal_inputs,
    suspect_names,
)
from geneweft.sources.scratch import materialize_with_row_ids
from geneweft.sources.tables import BLOCKED_REACTIONS_TABLE, DRUGS_TABLE, REPORTS

# Stages with row-level predicates, followed by the two that require a lookup join.
_STAGE_PREDICATES = {
    "all": "true",
    **ELIGIBILITY_RULES,
    "has_suspect": f"size({SUSPECT_ENTRIES}) > 0",
}
FUNNEL_STAGES = (*_STAGE_PREDICATES, "has_reaction", "matched")


def _filter_known_drug_rows(indexed_df: DataFrame, drugs: DataFrame) -> DataFrame:
    names = indexed_df.selectExpr("row", "explode(names) AS drug_name")
    return join_lookup(
        names, extract_drug_names(drugs), "drug_name", "left_semi"
    ).select("row")


def _count_stages_passed(
    reports: DataFrame, drugs: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Return each row's report id and the number of stages ``passed`` before its first failure."""
    n_predicates = len(_STAGE_PREDICATES)
    when_clauses = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN {n_passed}"
        for n_passed, predicate in enumerate(_STAGE_PREDICATES.values())
    )
    df = reports.withColumn(
        "passed", F.expr(f"CASE {when_clauses} ELSE {n_predicates} END")
    )
    passes_predicates = F.col("passed") == n_predicates
    df = materialize_with_row_ids(
        df.select(
            REPORT_ID,
            "passed",
            F.when(passes_predicates, distinct_lowercase(REACTIONS)).alias("reactions"),
            F.when(passes_predicates, suspect_names()).alias("names"),
        ),
        "row",
    )
    reactions = df.selectExpr("row", "explode(reactions) AS reaction")
    allowed_reactions = join_lookup(
        reactions, normalize_blocked_terms(blocklist), "reaction", "left_anti"
    )
    lookup_stage_counts = (
        allowed_reactions.selectExpr("row", "true AS reacted", "false AS matched")
        .unionAll(_filter_known_drug_rows(df, drugs).selectExpr("row", "false", "true"))
        .groupBy("row")
        .agg(F.expr("if(bool_or(reacted), if(bool_or(matched), 2, 1), 0) AS further"))
    )
    return df.join(lookup_stage_counts, "row", "left").selectExpr(
        REPORT_ID, "passed + coalesce(further, 0) AS passed"
    )


def build_eligibility_funnel(
    reports: DataFrame, drugs: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Return the counts remaining after each rule in turn: ``(stage, name, n_rows, n_reports)``."""
    stages = list(enumerate(FUNNEL_STAGES, start=1))
    stage_counts = (
        F.count_if(F.col("passed") >= stage).alias(name) for stage, name in stages
    )
    counts_per_report = (
        _count_stages_passed(reports, drugs, blocklist)
        .groupBy(REPORT_ID)
        .agg(*stage_counts)
    )
    totals = (
        {
            "stage": F.lit(stage),
            "name": F.lit(name),
            "n_rows": F.coalesce(F.sum(name), F.lit(0)),
            "n_reports": F.count(F.when(F.col(name) > 0, F.col(REPORT_ID))),
        }
        for stage, name in stages
    )
    return build_summary_rows(counts_per_report, totals)


def find_unmatched_products(reports: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return ``(product, n_entries, n_reports)`` for suspect entries that match no known drug."""
    entry = F.col("entry")
    entries = materialize_with_row_ids(
        reports.selectExpr(REPORT_ID, f"explode({SUSPECT_ENTRIES}) AS entry")
        .filter("entry.medicinalproduct IS NOT NULL")
        .select(
            REPORT_ID,
            F.lower(entry["medicinalproduct"]).alias("product"),
            distinct_lowercase(entry_names(entry)).alias("names"),
        ),
        "row",
    )
    return (
        entries.join(_filter_known_drug_rows(entries, drugs), "row", "left_anti")
        .groupBy("product")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct(REPORT_ID).alias("n_reports"),
        )
    )


def count_blocked(reports: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count blocklist lines and matching reports per term as ``(term, n_lines, n_reports)``."""
    blocked_terms = normalize_blocked_terms(blocklist).toDF("term").filter("term != ''")
    reported_terms = reports.select(
        REPORT_ID, F.explode(distinct_lowercase(REACTIONS)).alias("term")
    )
    report_counts = (
        join_lookup(reported_terms, blocked_terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.count_distinct(REPORT_ID).alias("n_reports"))
    )
    line_counts = blocked_terms.groupBy("term").agg(F.count("*").alias("n_lines"))
    return line_counts.join(report_counts, "term", "left").fillna(0, "n_reports")


def report_eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports remaining after each eligibility rule for signal scoring."""
    return build_eligibility_funnel(*load_signal_inputs(spark, data_dir))


def unmatched_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspect products that match no known drug, so the drug dictionary can be extended."""
    return find_unmatched_products(
        REPORTS.load(spark, data_dir), DRUGS_TABLE.load(spark, data_dir)
    )


def blocked_reaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that contain each term on the reaction blocklist."""
    return count_blocked(
        REPORTS.load(spark, data_dir), BLOCKED_REACTIONS_TABLE.load(spark, data_dir)
    )


def repeated_report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate report ids, with their row, version and file counts."""
    return find_duplicate_keys(
        REPORTS.load(spark, data_dir),
        REPORT_ID,
        F.count_distinct("safetyreportversion").alias("n_versions"),
        F.count_distinct("file_name").alias("n_files"),
        name="n_rows",
    )


def repeated_report_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows with duplicate reactions (case-insensitive) and list the duplicates."""
    reports = REPORTS.load(spark, data_dir)
    reported_terms = reports.selectExpr(REPORT_ID, "file_name", f"{REACTIONS} AS terms")
    return (
        with_column_no_pushdown(
            reported_terms, "terms", F.transform("terms", lambda term: F.lower(term))
        )
        .select(
            REPORT_ID, "file_name", find_duplicate_elements("terms").alias("repeated")
        )
        .filter("size(repeated) > 0")
    )
