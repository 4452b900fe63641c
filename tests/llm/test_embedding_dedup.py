"""Tests for spherical cap filters and embedding deduplication against brute force."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from geneweft.llm.cap_filters import CapFilters, list_decode
from geneweft.llm.embedding_dedup import group_similar_embeddings, padded_length
from tests.llm.made_up import components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_to_cosine(rng, vectors, cosine):
    """Return unit vectors with cosine similarity exactly ``cosine`` to the given unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_finds_all_filters_meeting_threshold():
    scores = np.random.default_rng(0).normal(size=(3, 20, 6)).astype(np.float32)
    expected = {
        (row, 36 * a + 6 * b + c)
        for row, a, b, c in product(range(20), *[range(6)] * 3)
        if scores[0, row, a] + scores[1, row, b] + scores[2, row, c] >= 2.5
    }
    assert expected and set(zip(*list_decode(scores, 2.5))) == expected


@pytest.mark.parametrize(
    ("length", "n_vectors"), [(3, 100), (64, 50_000), (384, 10**9)]
)
def test_pairs_at_threshold_collide_even_when_axis_aligned(length, n_vectors):
    rng = np.random.default_rng(1)
    basis_vectors = np.eye(length)[rng.integers(length, size=300)]
    filters = CapFilters.design(length, n_vectors, 0.9, 0.999, seed=0)
    filter_hits = [
        set(zip(*filters.decode(vectors)))
        for vectors in (basis_vectors, rotate_to_cosine(rng, basis_vectors, 0.9))
    ]
    assert (
        len({pair_id for pair_id, _ in filter_hits[0] & filter_hits[1]}) >= 0.98 * 300
    )


def test_groups_and_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(60, 64))
    originals /= np.linalg.norm(originals, axis=1, keepdims=True)
    cluster = rotate_to_cosine(rng, np.repeat(originals[:1], 50, axis=0), 0.95)
    matrix = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:20], 0.9001),
            rotate_to_cosine(rng, originals[20:], 0.8999),
            cluster,
            cluster[:5],
        ]
    )
    adjacency = (matrix @ matrix.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)
    roots = components(len(matrix), zip(*np.nonzero(adjacency)))
    scales = 10.0 ** rng.integers(-200, 200, (len(matrix), 1))
    rows = list(enumerate((matrix * scales).tolist()))
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows += enumerate([*invalid_vectors, [3.0, 4.0, 0.0]], 1000)
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(1000, 1001 + len(invalid_vectors))
    ]
    rows += [(2000, [3.0, 4.0]), (2000, [3.0, 4.0]), (None, [6.0, 8.1])]
    expected += [(2000, 2, 2000, True), (2000, 2, 2000, True), (None, 2, 2000, False)]

    vectors = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2))
    actual = group_similar_embeddings(
        vectors, recall=0.999999, vectors_per_block=16
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_default_settings_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(600, 64))
    originals /= np.linalg.norm(originals, axis=1, keepdims=True)
    matrix = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:500], 0.9001),
            rotate_to_cosine(rng, originals[500:], 0.8999),
        ]
    )
    expected = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    vectors = spark.createDataFrame(enumerate(matrix.tolist()), SCHEMA).coalesce(2)
    actual = np.array(
        [row.n_links for row in sorted(group_similar_embeddings(vectors).collect())]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_padding_limits_number_of_filter_designs(spark):
    lengths = spark.range(1, 1_000_000)
    padded = lengths.withColumn("padded", padded_length(lengths.id))
    assert padded.filter("padded < id OR padded > id * 1.125").isEmpty()
    distinct_lengths = {
        row.padded for row in padded.select("padded").distinct().collect()
    }
    assert len(distinct_lengths) <= 150 and distinct_lengths >= {64, 384, 768, 1536}


def test_different_dimensions_sharing_filters_are_not_linked(spark):
    vector = np.random.default_rng(4).normal(size=65).tolist()
    rows = enumerate(
        [scale * x for x in vector] + [0.0] * n for n in (0, 7) for scale in (1, 3)
    )
    actual = sorted(
        group_similar_embeddings(
            spark.createDataFrame(rows, SCHEMA).coalesce(1)
        ).collect()
    )
    assert [(row.n_links, row.component_id) for row in actual] == [
        (1, 0),
        (1, 0),
        (1, 2),
        (1, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
