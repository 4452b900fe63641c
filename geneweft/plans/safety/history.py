"""Cumulative signal scores as of the end of each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geneweft.functions.text import parse_compact_date
from geneweft.operators.contingency import score_counts, with_margin_rows
from geneweft.plans.safety.reports import (
    REPORT_ID,
    build_drug_reaction_rows,
    load_signal_inputs,
)
from geneweft.sources.scratch import materialize


def score_by_year(
    reports: DataFrame, drugs: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Score drug-reaction pairs over the reports received up to the end of each year.

    Each report is counted once, in the first year it contributes to a count, and the running
    totals are forward-filled. This avoids duplicating reports for every year.
    """
    dated_reports = reports.withColumn(
        "year", F.year(parse_compact_date("receivedate"))
    ).dropna(subset="year")
    drug_reactions = build_drug_reaction_rows(
        dated_reports, drugs, blocklist, keep=["year"]
    )
    pair_keys = ("drug_id", "reaction")
    yearly_increments = (
        with_margin_rows(drug_reactions, *pair_keys)
        .groupBy(*pair_keys, REPORT_ID)
        .agg(F.min("year").alias("since"))
        .groupBy(*pair_keys, "since")
        .count()
    )
    # Years have four digits, which bounds the size of this array and of each window partition.
    years = dated_reports.agg(F.collect_set("year")).scalar()
    window = Window.partitionBy(*pair_keys).orderBy("since")
    cumulative_counts = yearly_increments.withColumns(
        {
            "cases": F.sum("count").over(window),
            "until": F.lead("since", 1, 10_000).over(window),
            "years": years,
        }
    ).selectExpr(
        *pair_keys,
        "cases",
        "explode(filter(years, y -> y >= since AND y < until)) AS year",
    )
    return score_counts(
        materialize(cumulative_counts), *pair_keys, within=["year"]
    ).selectExpr(
        "year",
        *pair_keys,
        "a",
        "n_entity AS n_drug",
        "n_event AS n_reaction",
        "n_total AS n_reports",
        "llr",
    )


def yearly_cumulative_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drug-reaction scores as of each year end, to show when each signal emerged."""
    return score_by_year(*load_signal_inputs(spark, data_dir))
