"""Streaming drug safety metrics computed from adverse-event reports.

Both metrics are distinct counts of report ids. The stream is deduplicated so that each id
contributes to a count only once, and the resulting increments are summed into a table. State is
keyed by grouping key and report id, so common drugs do not cause skew, and the cost of a
micro-batch depends only on its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geneweft.functions.text import parse_compact_date
from geneweft.operators.contingency import CELLS, score_counts, with_margin_rows
from geneweft.plans.safety.reports import (
    REPORT_ID,
    build_drug_reaction_rows,
    match_suspect_drugs,
)
from geneweft.sources import files
from geneweft.sources.merge_table import MergeTable
from geneweft.sources.tables import BLOCKED_REACTIONS_TABLE, DRUGS_TABLE, REPORTS
from geneweft.streaming.batches import (
    deduplicate_stream,
    make_merge_sink,
    start,
    make_sum_table,
)

_DRUG_REACTION_KEYS = ("drug_id", "reaction")
_MONTH_DRUG_KEYS = ("month", "drug_id")


def _get_signal_counts_table(spark: SparkSession, output: str) -> MergeTable:
    return make_sum_table(spark, files.join_path(output, "counts"), _DRUG_REACTION_KEYS)


def follow_drug_signals(
    spark: SparkSession,
    inbox: str,
    drugs: str,
    blocked_reactions: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the counts used for drug-reaction scores as report files arrive."""
    drug_reactions = build_drug_reaction_rows(
        REPORTS.stream(spark, inbox, files_per_batch),
        DRUGS_TABLE.read(spark, drugs),
        BLOCKED_REACTIONS_TABLE.read(spark, blocked_reactions),
    )
    increments = deduplicate_stream(
        with_margin_rows(drug_reactions, *_DRUG_REACTION_KEYS)
    ).selectExpr(*_DRUG_REACTION_KEYS, "1L AS cases")
    return start(
        increments,
        make_merge_sink(_get_signal_counts_table(spark, output)),
        output,
        interval,
        "update",
    )


def current_drug_signals(spark: SparkSession, output: str) -> DataFrame:
    """Return the drug-reaction scores as of the last completed micro-batch.

    Scores are computed on read because every batch changes the total, which affects all of them.
    """
    counts = _get_signal_counts_table(spark, output).read()
    return score_counts(counts, *_DRUG_REACTION_KEYS).select(
        *_DRUG_REACTION_KEYS, *CELLS, "llr"
    )


def _get_monthly_counts_table(spark: SparkSession, output: str) -> MergeTable:
    return make_sum_table(spark, files.join_path(output, "months"), _MONTH_DRUG_KEYS)


def follow_monthly_reports(
    spark: SparkSession,
    inbox: str,
    drugs: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Count reports per suspect drug and month received; late data updates past months."""
    dated_reports = (
        REPORTS.stream(spark, inbox, files_per_batch)
        .withColumn("month", F.trunc(parse_compact_date("receivedate"), "month"))
        .dropna(subset=[REPORT_ID, "month"])
    )
    matched_reports = match_suspect_drugs(
        dated_reports,
        DRUGS_TABLE.read(spark, drugs),
        [REPORT_ID, "month", "seriousnessdeath"],
    )
    # A fatal row feeds both counts separately, as an earlier version of the report may be non-fatal.
    fatal_flags_expr = (
        "explode(if(seriousnessdeath = '1', array(false, true), array(false))) AS fatal"
    )
    increments = deduplicate_stream(
        matched_reports.selectExpr(*_MONTH_DRUG_KEYS, REPORT_ID, fatal_flags_expr)
    ).selectExpr(
        *_MONTH_DRUG_KEYS, "bigint(NOT fatal) AS n_reports", "bigint(fatal) AS n_fatal"
    )
    sink = make_merge_sink(_get_monthly_counts_table(spark, output))
    return start(increments, sink, output, interval, "update")


def current_monthly_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(month, drug_id, n_reports, n_fatal)`` as of the last completed micro-batch."""
    return _get_monthly_counts_table(spark, output).read()
