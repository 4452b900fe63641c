"""Tests for nearest-neighbour search against a full similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from geneweft.plans.similarity.measured import (
    approx_vector_top_k,
    build_expression_profiles,
)
from geneweft.queries import load_query_sql
from tests.comparison import collect_sorted_rows, run_sql

TIE_PRONE_VALUES = st.sampled_from([-1, -0.25, 0, 1e-10, 0.5, 1])


def make_vectors_df(spark, matrix):
    rows = list(enumerate(matrix.tolist()))
    return spark.createDataFrame(rows, "item long, vector array<double>")


def compute_cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def get_top_k_neighbours(similarity, item, k):
    order = np.argsort(-similarity[item].round(9), kind="stable")
    return order[order != item][:k].tolist()


def generate_anisotropic_vectors(rng, n_rows, n_dims):
    """Generate unclustered vectors that vary mostly in a few directions, like learned embeddings."""
    rotation = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[0]
    return rng.normal(size=(n_rows, n_dims)) * 0.85 ** np.arange(n_dims) @ rotation


def test_expression_profiles_support_any_number_of_tissues(spark):
    tissue_expr = "named_struct('label', string(n), 'rna', named_struct('level', n))"
    expression_df = spark.range(1, 3, 1, 1).selectExpr(
        "string(id) AS gene",
        f"transform(sequence(10000L, 22001L, id), n -> {tissue_expr}) AS tissues",
    )
    levels = range(10_000, 22_002)
    assert collect_sorted_rows(build_expression_profiles(expression_df)) == [
        ("1", list(levels)),
        ("2", [level * (level % 2 == 0) for level in levels]),
    ]


def test_approximate_search_has_high_recall_on_unclustered_vectors(spark, odd_release):
    exact_rows = run_sql(load_query_sql("vector_top_k"), odd_release).to_pylist()
    approx_rows = approx_vector_top_k(spark, odd_release).collect()
    approx_pairs = {(row.vec_id, row.neighbour_id) for row in approx_rows}
    assert len(approx_pairs) == len(exact_rows)
    assert (
        np.mean(
            [(row["vec_id"], row["neighbour_id"]) in approx_pairs for row in exact_rows]
        )
        >= 0.85
    )
