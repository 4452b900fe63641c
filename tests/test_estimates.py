"""Tests that approximate counts have the same keys as exact counts and stay within tolerance."""

import numpy as np
import pytest

from geneweft.plans.safety.signals import approx_signal_margins
from geneweft.queries import all_queries, load_query_sql
from tests.comparison import collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    ("counts", "n_keys"),
    [
        ("network_degree", 1),
        ("expression_counts", 3),
        ("ancestor_coverage", 2),
        ("signal_margins", 2),
    ],
)
def test_approximate_counts_are_within_tolerance(spark, odd_release, counts, n_keys):
    table = run_sql(load_query_sql(f"exact_{counts}"), odd_release)
    exact_rows = [tuple(row.values()) for row in table.to_pylist()]
    exact_by_key = {row[:n_keys]: row[n_keys:] for row in exact_rows}
    approx_rows = collect_sorted_rows(
        all_queries()[f"approx_{counts}"](spark, odd_release)
    )
    assert len(approx_rows) == len(exact_by_key)
    estimates = np.array([row[n_keys:] for row in approx_rows])
    expected = np.array([exact_by_key[row[:n_keys]] for row in approx_rows])
    assert ((estimates == 0) == (expected == 0)).all()
    assert np.mean(abs(estimates - expected) <= np.maximum(2, 0.15 * expected)) >= 0.99


def test_signal_margins_return_zero_total_for_empty_input(spark, empty_release):
    assert collect_sorted_rows(approx_signal_margins(spark, empty_release)) == [
        ("total", "all", 0)
    ]
