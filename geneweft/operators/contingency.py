"""Disproportionality analysis: find entities and events that co-occur more often than expected.

A case can have multiple entities and events, so marginal totals cannot be summed from pair counts.
All four distinct counts are stored in one *count table* ``(entity, event, cases)``, where a null
entity or event means "any". Input rows must not have nulls in these columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.functions.likelihood import is_over_reported, likelihood_terms
from geneweft.operators.joins import join_lookup
from geneweft.sources.scratch import materialize

CELLS = ("a", "b", "c", "d")


def count_cases(
    df: DataFrame, case_col: str, entity_col: str, event_col: str
) -> DataFrame:
    """Build the count table in a single pass over ``df``.

    Rows are deduplicated in a shuffle whose key includes the case, so a frequent entity, event or
    case is never concentrated in a single task.
    """
    return df.cube(entity_col, event_col).agg(F.count_distinct(case_col).alias("cases"))


def with_margin_rows(df: DataFrame, entity_col: str, event_col: str) -> DataFrame:
    """Expand each row into its four grouping sets, for jobs that count incrementally."""
    for name in (entity_col, event_col):
        df = df.withColumn(name, F.explode(F.array(name, F.lit(None))))
    return df


def score_counts(
    counts: DataFrame, entity_col: str, event_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the 2x2 table and score for each observed pair in a materialized count table.

    Adds ``n_entity``, ``n_event``, ``n_total``, the four cells, and ``llr`` with its terms.
    ``within`` lists the columns that stratify the table into separate populations.
    """
    has_entity = F.col(entity_col).isNotNull()
    has_event = F.col(event_col).isNotNull()

    def select_counts(condition, name: str, *keys: str) -> DataFrame:
        return counts.filter(condition).selectExpr(*within, *keys, f"cases AS {name}")

    pairs = select_counts(has_entity & has_event, "a", entity_col, event_col)
    pairs = join_lookup(
        pairs,
        select_counts(has_entity & ~has_event, "n_entity", entity_col),
        [*within, entity_col],
    )
    pairs = join_lookup(
        pairs,
        select_counts(~has_entity & has_event, "n_event", event_col),
        [*within, event_col],
    )
    totals = select_counts(~has_entity & ~has_event, "n_total")
    if within:
        pairs = join_lookup(pairs, totals, within)
    else:
        pairs = pairs.withColumn("n_total", totals.scalar())
    cells = pairs.selectExpr(
        "*",
        "n_event - a AS b",
        "n_entity - a AS c",
        "n_total - n_entity - n_event + a AS d",
    )
    return cells.withColumns(likelihood_terms(*map(F.col, CELLS)))


def score_pairs(
    df: DataFrame, case_col: str, entity_col: str, event_col: str
) -> DataFrame:
    """Count and score ``(case, entity, event)`` rows, which may contain duplicates."""
    return score_counts(
        materialize(count_cases(df, case_col, entity_col, event_col)),
        entity_col,
        event_col,
    )


def score_exclusive_pairs(scores: DataFrame) -> DataFrame:
    """Fill in scores for entities that never occur without their event, treating 0 * ln(0) as 0."""
    filled = scores.fillna(0.0, "cterm")
    return filled.withColumn("llr", F.expr("aterm + cterm - acterm"))


def filter_over_reported(scores: DataFrame) -> DataFrame:
    """Keep the scored pairs that occur more often than expected."""
    return scores.filter(
        F.col("llr").isNotNull() & is_over_reported(*map(F.col, CELLS))
    )
