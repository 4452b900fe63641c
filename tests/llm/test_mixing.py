"""Tests for domain classification and fitting sampling rates to mixture targets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from geneweft.llm import mixing
from geneweft.llm.domains import OTHER_DOMAIN, DomainClassifier
from geneweft.llm.mixing import MissedTargets, Mixture, fit_rates, resample, solve_rates
from tests.llm.made_up import documents, generate_text

LANGUAGES = {
    "a": "ba ke mi no".split(),
    "b": "zor xil qua".split(),
    "c": "tü pö lä".split(),
}
MEMBERSHIPS_SCHEMA = "n_tokens bigint, posterior array<double>"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    domains = rng.choices(list(LANGUAGES), [7, 2, 1], k=600)
    return [
        (doc_id, generate_text(rng, rng.randint(20, 60), LANGUAGES[domain]), domain)
        for doc_id, domain in enumerate(domains)
    ]


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels = [(doc_id, domain) for doc_id, _, domain in corpus[:200]] + [
        (300, None),
        (None, "z"),
    ]
    docs = documents(spark, [row[:2] for row in corpus])
    return DomainClassifier.fit(
        docs, spark.createDataFrame(labels, "doc_id int, x string"), "x"
    )


def expected_tokens(rows):
    return sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)


def test_expected_token_totals_match_mixture_weights(spark, corpus, classifier):
    edge_cases = [
        (1000, None),
        (1001, " "),
        (1002, "ba " * 3000),
        (None, "zor"),
        *[(1003, "tü")] * 2,
    ]
    docs = documents(spark, [row[:2] for row in corpus] + edge_cases)
    mixture = Mixture({"a": 2, "b": 1, "c": 1})
    rows = {row.doc_id: row for row in fit_rates(docs, classifier, mixture).collect()}

    assert all(rows[doc_id].domain == domain for doc_id, _, domain in corpus[200:])
    assert [rows[doc_id].n_tokens for doc_id in (1000, 1001, 1002, None, 1003)] == [
        0,
        0,
        3000,
        1,
        2,
    ]
    shares = expected_tokens(rows.values()) / sum(row.n_tokens for row in rows.values())
    assert shares == pytest.approx([0.5, 0.25, 0.25], abs=1e-3)
    assert all(
        0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows.values()
    )
    assert np.mean([row.n_copies - row.rate for row in rows.values()]) == pytest.approx(
        0, abs=0.06
    )

    resampled = resample(docs, classifier, mixture)
    expected_counts = {
        doc_id: row.n_copies * (2 if doc_id == 1003 else 1)
        for doc_id, row in rows.items()
    }
    assert resampled.columns == docs.columns
    assert Counter(row.doc_id for row in resampled.collect()) == +Counter(
        expected_counts
    )


def test_overlapping_domains_converge_across_materialized_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_STEPS_PER_TABLE", 4)
    rng = np.random.default_rng(1)
    rows = zip(
        rng.integers(1, 500, 200).tolist(), rng.dirichlet([0.6] * 3, 200).tolist()
    )
    memberships = spark.createDataFrame(rows, MEMBERSHIPS_SCHEMA).coalesce(1)
    mixture = Mixture({"a": 0.6, "b": 0.3, "c": 0.1}, budget=0.5, tolerance=1e-3)
    fitted = solve_rates(memberships, "abc", mixture).collect()
    shares = expected_tokens(fitted) / sum(row.n_tokens for row in fitted)
    assert shares == pytest.approx([0.3, 0.15, 0.05], abs=1e-3)
    assert min(row.rate for row in fitted) == 0


def test_infeasible_target_is_approximated_within_rate_bounds(spark):
    rows = [(90, [1.0, 0.0]), (10, [0.0, 1.0])]
    memberships = spark.createDataFrame(rows, MEMBERSHIPS_SCHEMA).coalesce(1)
    with pytest.warns(MissedTargets, match="^b gets 20 of 50 tokens$"):
        fitted = solve_rates(memberships, "ab", Mixture({"a": 1, "b": 1}, max_rate=2))
    assert dict(fitted["n_tokens", "rate"].collect()) == pytest.approx(
        {90: 5 / 9, 10: 2}
    )
    assert fitted.first().targets == [
        50,
        50,
    ] and fitted.first().reached == pytest.approx([50, 20])
    unbounded = solve_rates(memberships, "ab", Mixture({"a": 1, "b": 4}))
    assert unbounded.first().reached == pytest.approx([20, 80])


def test_fully_sampled_domain_converges_in_few_iterations(spark):
    # The last tokens of b are a tiny share of documents in a, which small steps barely distinguish.
    rows = [(1000, [0.0, 1.0]), (7000, [1.0, 0.0]), (1000, [0.99, 0.01])]
    memberships = spark.createDataFrame(rows, MEMBERSHIPS_SCHEMA).coalesce(1)
    mixture = Mixture({"a": 5, "b": 1}, budget=None, tolerance=1e-5, max_steps=15)
    fitted = solve_rates(memberships, "ab", mixture).collect()
    assert expected_tokens(fitted) == pytest.approx([5050, 1010], abs=0.1)
    assert all(0 <= row.rate <= 1 for row in fitted)


def compute_best_fit_totals(token_matrix, targets):
    """Return the best nonnegative fit's totals; an optimum needs no more documents than domains."""
    scale = np.sqrt(token_matrix.sum(axis=1))
    fits = []
    for size in range(1, len(targets) + 1):
        for subset in combinations(token_matrix.T / scale, size):
            rates = np.linalg.lstsq(np.transpose(subset), targets / scale)[0]
            fits += [rates @ subset] * bool(rates.min() >= 0)
    return scale * min(fits, key=lambda fit: np.linalg.norm(fit - targets / scale))


def test_infeasible_overlapping_targets_match_exact_least_squares_fit(spark):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(50, 500, 14)
    posteriors = rng.dirichlet([2] * 3, 14)
    memberships = spark.createDataFrame(
        zip(token_counts.tolist(), posteriors.tolist()), MEMBERSHIPS_SCHEMA
    )
    weights = {"a": 0.5, "b": 0.48, "c": 0.02}
    with pytest.warns(MissedTargets):
        fitted = solve_rates(memberships.coalesce(1), "abc", Mixture(weights)).collect()
    optimal_totals = compute_best_fit_totals(
        posteriors.T * token_counts,
        token_counts.sum() * np.array(list(weights.values())),
    )
    assert expected_tokens(fitted) == pytest.approx(
        optimal_totals, abs=1e-3 * token_counts.sum()
    )
    assert fitted[0].reached == pytest.approx(expected_tokens(fitted))
    with pytest.raises(ArithmeticError, match="max_steps"):
        solve_rates(memberships.coalesce(1), "abc", Mixture(weights, max_steps=2))


def test_fits_forty_domains_and_resolves_ties_to_first(spark):
    rows = [
        (doc_id, f"own{doc_id} word{doc_id} " * (200 + doc_id)) for doc_id in range(39)
    ] + [(39, "long " * 300_000)]
    docs = documents(spark, [*rows, (99, None)])
    labels = spark.range(40).selectExpr(
        "id AS doc_id", "format_string('d%02d', id) AS x"
    )
    classifier = DomainClassifier.fit(docs, labels, "x")
    fitted = fit_rates(
        docs, classifier, Mixture(dict.fromkeys(classifier.domains, 1))
    ).collect()
    domains = {row.doc_id: row.domain for row in fitted}
    assert domains == {doc_id: f"d{doc_id:02}" for doc_id in range(40)} | {99: "d00"}
    shares = expected_tokens(fitted) / sum(row.n_tokens for row in fitted)
    assert shares == pytest.approx([1 / 40] * 40, abs=1e-3)


def test_rejects_weights_for_unknown_domains():
    with pytest.raises(ValueError, match="named after"):
        Mixture({"typo": 1}).targets(["a"], [1.0])


def test_falls_back_to_single_domain_without_labels(spark):
    docs = documents(spark, [(1, "some words")])
    fallback_classifier = DomainClassifier.fit(
        docs, spark.createDataFrame([], "doc_id int, x string"), "x"
    )
    assert tuple(fit_rates(docs, fallback_classifier).first()) == (
        1,
        2,
        OTHER_DOMAIN,
        [1.0],
        1.0,
        1,
        [2.0],
        [2.0],
    )
    assert fit_rates(documents(spark, []), fallback_classifier).count() == 0
