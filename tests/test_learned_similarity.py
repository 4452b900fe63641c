"""Tests for learned-similarity queries: coverage, neighbour list structure and model quality."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from geneweft.plans.similarity import holdout, subjects
from geneweft.queries import load_query_sql
from tests.comparison import run_sql


def run_reference_query(name, release_dir):
    return run_sql(load_query_sql(name), release_dir).to_pylist()


def check_synonyms(pairs, baskets, k, lift):
    """Validate the top-``k`` lists in ``(item, synonyms)`` pairs.

    Mean co-occurrence with the nearest neighbour must be at least ``lift`` times that of a
    random pair.
    """
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    similarity_by_pair, cooccurrences = {}, []
    for item, synonyms in pairs:
        neighbours = {entry.item for entry in synonyms}
        assert len(synonyms) == (
            min(k, len(baskets_by_item) - 1) if item in baskets_by_item else 0
        )
        assert (
            len(neighbours - {item}) == len(synonyms)
            and neighbours <= baskets_by_item.keys()
        )
        assert synonyms == sorted(
            synonyms, key=lambda entry: (-entry.similarity, entry.item)
        )
        for neighbour, similarity in synonyms:
            assert -1 <= similarity <= 1
            assert (
                abs(
                    similarity_by_pair.setdefault(
                        frozenset([item, neighbour]), similarity
                    )
                    - similarity
                )
                < 1e-8
            )
        if synonyms:
            cooccurrences.append(
                len(baskets_by_item[item] & baskets_by_item[synonyms[0].item])
            )
    random_baseline = np.mean(
        [len(a & b) for a, b in combinations(baskets_by_item.values(), 2)]
    )
    assert np.mean(cooccurrences) >= lift * random_baseline


def test_subject_similarity(spark, odd_release):
    baskets = [
        row["subjects"] for row in run_reference_query("ranked_baskets", odd_release)
    ]
    rows = subjects.subject_similarity(spark, odd_release).collect()
    assert sorted(row.subject for row in rows) == sorted(
        {s for basket in baskets for s in basket}
    )
    assert {row.n_synonyms for row in rows} == {20}
    check_synonyms(
        [(row.subject, row.subject_synonyms) for row in rows], baskets, 20, lift=2
    )


def test_subject_embeddings(spark, odd_release):
    expected_counts = Counter(
        s
        for row in run_reference_query("ranked_baskets", odd_release)
        for s in row["subjects"]
    )
    rows = subjects.subject_embeddings(spark, odd_release).collect()
    assert {row.item: row.occurrences for row in rows} == expected_counts
    vectors = np.array([row.vector for row in rows])
    assert vectors.shape == (len(expected_counts), 100)
    assert np.isfinite(vectors).all() and vectors.any(axis=1).all()


def test_holdout_recall_exceeds_random_baseline(spark, odd_release):
    splits_by_subject = defaultdict(lambda: (set(), set()))
    for row in run_reference_query("direct_associations", odd_release):
        subject, disease = row["target_id"], row["disease_id"]
        if None not in (subject, disease, row["score"]):
            is_holdout = sha256(f"{subject}|{disease}".encode()).hexdigest()[0] in "012"
            splits_by_subject[subject][is_holdout].add(disease)
    vocabulary = {
        subject
        for subject, (train_set, _) in splits_by_subject.items()
        if len(train_set) >= 2
    }

    rows = holdout.similarity_holdout_check(spark, odd_release).collect()
    random_baseline = 0
    assert sorted(row.subject for row in rows) == sorted(splits_by_subject)
    for row in rows:
        (train_set, holdout_set), neighbours = splits_by_subject[row.subject], {
            entry.item for entry in row.synonyms
        }
        recovered = holdout_set & {
            disease
            for neighbour in neighbours
            for disease in splits_by_subject[neighbour][0]
        }
        counts = (row.n_train, row.n_heldout, row.n_recovered, row.n_synonyms)
        assert counts == (
            len(train_set),
            len(holdout_set),
            len(recovered),
            20 * (row.subject in vocabulary),
        )
        assert neighbours <= vocabulary - {row.subject}
        for disease in holdout_set if neighbours else ():
            base_rate = np.mean(
                [
                    disease in splits_by_subject[other][0]
                    for other in vocabulary - {row.subject}
                ]
            )
            random_baseline += 1 - (1 - base_rate) ** 20
    assert sum(row.n_recovered for row in rows) > 1.1 * random_baseline


def test_drug_similarity(spark, odd_release):
    baskets = defaultdict(list)
    for s in run_reference_query("drug_reaction_signals", odd_release):
        if s["a"] >= 2 and s["llr"] is not None and s["a"] * s["d"] > s["b"] * s["c"]:
            baskets[s["reaction"]].append(s["drug_id"])
    rows = subjects.drug_similarity_by_reactions(spark, odd_release).collect()
    assert {row.drug_id: row.n_reactions for row in rows} == Counter(
        sum(baskets.values(), [])
    )
    check_synonyms(
        [(row.drug_id, row.synonyms) for row in rows], baskets.values(), 20, lift=1.5
    )
