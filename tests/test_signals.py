"""Tests for contingency tables and their Monte Carlo significance thresholds."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from geneweft.operators import resampling
from geneweft.operators.contingency import score_exclusive_pairs, score_pairs
from geneweft.plans.safety import thresholds
from geneweft.plans.safety.combinations import score_drug_pairs
from geneweft.queries import load_query_sql
from tests.comparison import collect_sorted_rows, run_sql


def test_margins_count_distinct_reports(spark):
    rows = [(1, "x", "p"), (1, "x", "q"), (2, "x", "p"), (2, "y", "p"), (3, "y", "q")]
    df = spark.createDataFrame(
        rows + rows[-2:], "report int, drug string, reaction string"
    )
    scores_df = score_pairs(df, "report", "drug", "reaction").filter("drug = 'x'")
    assert collect_sorted_rows(scores_df.select("reaction", *"abcd")) == [
        ("p", 2, 0, 0, 1),
        ("q", 1, 1, 1, 0),
    ]
    exclusive_df = scores_df.filter("c = 0")
    assert exclusive_df.first().llr is None
    assert score_exclusive_pairs(exclusive_df).first().llr == pytest.approx(
        2 * math.log(3 / 2)
    )


def test_counts_all_pairs_in_reports_with_many_drugs(spark):
    rng = random.Random(0)
    drugs = [f"d{n:02d}" for n in range(40)]
    report_drugs = {
        (n, r): rng.sample(drugs[:12], 3)
        for n in range(60)
        for r in rng.sample("pqr", 2)
    }
    report_drugs |= {
        (n, r): drugs for n, r in [(100, "p"), (100, "q"), (101, "p"), (102, "p")]
    }
    rows = [
        (n, drug, reaction)
        for (n, reaction), drug_ids in report_drugs.items()
        for drug in drug_ids
    ]
    df = spark.createDataFrame(
        rows * 2, "safetyreportid long, drug_id string, reaction string"
    )

    pair_reaction_counts = Counter()
    report_ids = defaultdict(set)
    for (n, reaction), drug_ids in report_drugs.items():
        for pair in combinations(sorted(drug_ids), 2):
            pair_reaction_counts[pair, reaction] += 1
            report_ids[pair].add(n)
            report_ids[reaction].add(n)
    assert collect_sorted_rows(score_drug_pairs(df).drop("llr")) == sorted(
        (*pair, reaction, a, len(report_ids[pair]), len(report_ids[reaction]))
        for (pair, reaction), a in pair_reaction_counts.items()
        if a >= 3
    )


def score(observed, margin, cases, total):
    if observed in (0, cases) or margin == total:
        return 0.0
    event_term = observed * math.log(observed / margin)
    complement_term = (cases - observed) * math.log(
        (cases - observed) / (total - margin)
    )
    return event_term + complement_term - cases * math.log(cases / total)


def compute_exact_quantile(margins, cases, total, quantile):
    """Compute a quantile of the maximum LLR by enumerating all assignments of cases to events."""
    outcomes = []
    for assignment in product(range(len(margins)), repeat=cases):
        max_llr = max(
            score(assignment.count(i), m, cases, total) for i, m in enumerate(margins)
        )
        outcomes.append(
            (max_llr, math.prod(margins[i] / sum(margins) for i in assignment))
        )
    values, probabilities = zip(*sorted(outcomes))
    return values[np.searchsorted(np.cumsum(probabilities), quantile)]


# Entity -> (case count, marginal totals of its events), out of 50 total cases.
ENTITIES = {
    "usual": (6, [2, 5, 5, 11, 30]),
    "one case": (1, [3, 9]),
    "one event": (4, [20]),
    "event in every case": (5, [50, 7, 12]),
}


def test_thresholds_match_exact_distribution(spark, monkeypatch):
    monkeypatch.setattr(resampling, "DRAWS_PER_BLOCK", 700)
    cells = [
        (e, 1, y - 1, z - 1, 50 - y - z + 1)
        for e, (z, ys) in ENTITIES.items()
        for y in ys
    ]
    schema = "entity string, a long, b long, c long, d long"
    actual = collect_sorted_rows(
        resampling.compute_critical_values(
            spark.createDataFrame(cells, schema), "entity"
        )
    )
    assert [row[0] for row in actual] == sorted(ENTITIES)
    for entity, cases, n_events, threshold in actual:
        margins = ENTITIES[entity][1]
        low, high = (
            compute_exact_quantile(margins, cases, 50, quantile)
            for quantile in (0.92, 0.975)
        )
        assert n_events == len(margins) and low - 1e-9 <= threshold <= high + 1e-9

    reordered_df = spark.createDataFrame(cells[::-1], schema).repartition(3)
    assert (
        collect_sorted_rows(resampling.compute_critical_values(reordered_df, "entity"))
        == actual
    )


def compute_reference_scores(entity_type, release):
    return run_sql(
        load_query_sql(f"{entity_type}_reaction_signals"), release
    ).to_pylist()


def assert_thresholds_match_simulation(scores, entity_col, critical_values):
    """Assert each threshold is near the 95th percentile of the maximum LLR, simulated case by case."""
    rng = np.random.default_rng(0)
    margins_by_entity = defaultdict(list)
    for s in scores:
        margins_by_entity[
            s[entity_col], s["a"] + s["c"], sum(s[cell] for cell in "abcd")
        ].append(s["n_reaction"])
    assert len(critical_values) == len(margins_by_entity)
    for (entity_id, cases, total), margins in sorted(margins_by_entity.items()):
        margins = sorted(margins)
        samples = rng.choice(
            len(margins), (3000, cases), p=np.array(margins) / sum(margins)
        )
        counts = np.array(
            [np.bincount(sample, minlength=len(margins)) for sample in samples]
        )
        llr_table = np.array(
            [[score(x, m, cases, total) for m in margins] for x in range(cases + 1)]
        )
        maxima = np.take_along_axis(llr_table, counts, axis=0).max(axis=1)
        low, high = np.quantile(maxima, [0.91, 0.98])
        assert low - 1e-9 <= critical_values[entity_id] <= high + 1e-9


def test_significant_signals_are_filtered_by_reported_thresholds(spark, tiny_release):
    scores = compute_reference_scores("drug", tiny_release)
    rows = thresholds.drug_signal_thresholds(spark, tiny_release).collect()
    expected_pairs = [(s["drug_id"], s["reaction"], s["a"]) for s in scores]
    assert sorted(row[:3] for row in rows) == sorted(expected_pairs)
    critical_values = {row.drug_id: row.crit_val for row in rows}
    assert_thresholds_match_simulation(scores, "drug_id", critical_values)

    significant_df = thresholds.significant_drug_signals(spark, tiny_release)
    assert collect_sorted_rows(
        significant_df.select("drug_id", "reaction", "crit_val")
    ) == sorted(
        (s["drug_id"], s["reaction"], critical_values[s["drug_id"]])
        for s in scores
        if s["llr"] is not None
        and s["a"] * s["d"] > s["b"] * s["c"]
        and s["llr"] > critical_values[s["drug_id"]]
    )


def test_target_thresholds_match_simulation(spark, tiny_release):
    scores = compute_reference_scores("target", tiny_release)
    rows = thresholds.target_signal_thresholds(spark, tiny_release).collect()
    reaction_counts = Counter((s["target_id"], s["n_target"]) for s in scores)
    assert {
        (row.target_id, row.n_target): row.n_reactions for row in rows
    } == reaction_counts
    assert_thresholds_match_simulation(
        scores, "target_id", {row.target_id: row.crit_val for row in rows}
    )
