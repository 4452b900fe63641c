"""Filter reports by eligibility and extract their suspect drugs and reactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geneweft.functions.arrays import concat_arrays, distinct_lowercase
from geneweft.operators.joins import join_lookup
from geneweft.operators.lists import unnest
from geneweft.plans.entities.drugs import extract_drug_names
from geneweft.sources.tables import BLOCKED_REACTIONS_TABLE, DRUGS_TABLE, REPORTS

REPORT_ID = "safetyreportid"
# Predicates a report must satisfy, in order. Qualification codes 1 to 3 are health professionals.
ELIGIBILITY_RULES = {
    "has_id": f"{REPORT_ID} IS NOT NULL",
    "qualified": "primarysource.qualification IN ('1', '2', '3')",
    "not_fatal": "seriousnessdeath IS NULL OR seriousnessdeath = '0'",
}
# Drug entries that the reporter marked as suspect, as opposed to concomitant.
SUSPECT_ENTRIES = "filter(patient.drug, entry -> entry.drugcharacterization = '1')"
REACTIONS = "patient.reaction.reactionmeddrapt"
DRUG_NAME_FIELDS = ("generic_name", "brand_name", "substance_name")

SIGNAL_INPUTS = (REPORTS, DRUGS_TABLE, BLOCKED_REACTIONS_TABLE)


def load_signal_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the reports, drugs and reaction blocklist of a release."""
    return [table.load(spark, data_dir) for table in SIGNAL_INPUTS]


def entry_names(entry: Column) -> Column:
    """Return an array of all names in a drug entry, as reported."""
    name_arrays = (entry["openfda"][field] for field in DRUG_NAME_FIELDS)
    return concat_arrays(F.array(entry["medicinalproduct"]), *name_arrays)


def suspect_names() -> Column:
    """Return the distinct lowercase names of a report's suspect drugs."""
    return distinct_lowercase(
        F.flatten(F.transform(F.expr(SUSPECT_ENTRIES), entry_names))
    )


def normalize_blocked_terms(blocklist: DataFrame) -> DataFrame:
    """Trim and lowercase the manually curated blocklist terms into a ``reaction`` column."""
    return blocklist.selectExpr("lower(trim(reactions)) AS reaction")


def match_suspect_drugs(
    reports: DataFrame, drugs: DataFrame, keep: Sequence[Column | str]
) -> DataFrame:
    """Join suspect drug names to known drugs, returning ``keep`` and ``drug_id`` for each match."""
    names = unnest(
        reports.select(*keep, suspect_names().alias("names")), "names", "drug_name"
    )
    return join_lookup(names, extract_drug_names(drugs), "drug_name").drop("drug_name")


def build_drug_reaction_rows(
    reports: DataFrame, drugs: DataFrame, blocklist: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``(safetyreportid, drug_id, reaction)`` for eligible reports, including duplicates.

    Drug names are matched before reactions are exploded, so the many unmatched names never fan
    out. Rows are processed independently with no aggregation, so ``reports`` may be a streaming
    DataFrame. The columns in ``keep`` are passed through.
    """
    eligible_reports = reports.filter(
        " AND ".join(f"({predicate})" for predicate in ELIGIBILITY_RULES.values())
    )
    passthrough_columns = [
        REPORT_ID,
        *keep,
        distinct_lowercase(REACTIONS).alias("reactions"),
    ]
    pairs = unnest(
        match_suspect_drugs(eligible_reports, drugs, passthrough_columns),
        "reactions",
        "reaction",
    )
    allowed_pairs = join_lookup(
        pairs, normalize_blocked_terms(blocklist), "reaction", "left_anti"
    )
    return allowed_pairs.select(REPORT_ID, *keep, "drug_id", "reaction")


def report_drug_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (report, drug, reaction) rows from which all signals are computed."""
    return build_drug_reaction_rows(*load_signal_inputs(spark, data_dir)).distinct()
