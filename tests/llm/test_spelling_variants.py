"""Test spelling variants against brute-force edit enumeration. All words are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geneweft.llm import spelling_variants
from geneweft.llm.acceptor import Acceptor, find_one_edit_pairs
from geneweft.llm.batches import to_code_points
from geneweft.llm.spelling_variants import (
    group_variants,
    find_near_pairs,
    extract_word_occurrences,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import documents, with_conflicting_columns

WORD_SETS = st.lists(st.text("abé😀", max_size=5), min_size=1, max_size=60, unique=True)


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = product(splits, ["", *alphabet], (0, 1))
    return {
        left + inserted + right[n_deleted:]
        for (left, right), inserted, n_deleted in edits
    } - {word}


def reference_variant_groups(counts, min_length=6, min_count=5):
    freq = {
        word: c
        for word, c in counts.items()
        if len(word) >= min_length and c >= min_count
    }
    alphabet = set("".join(freq))
    neighbors = {
        word: generate_single_edits(word, alphabet) & freq.keys() for word in freq
    }
    top_neighbor = {
        w: min(neighbors[w], key=lambda other: (-freq[other], other))
        for w in freq
        if neighbors[w]
    }
    parent = {
        word: other
        for word, other in top_neighbor.items()
        if freq[other] >= 5 * freq[word]
    }

    def find_root(word):
        return find_root(parent[word]) if word in parent else word

    return sorted(
        (
            w,
            parent.get(w),
            find_root(w),
            freq[w],
            len(neighbors[w]),
            freq.get(parent.get(w)),
        )
        for w in freq
    )


def occurrences(spark, counts):
    counts_df = spark.createDataFrame(
        list(counts.items()), "word string, n int"
    ).coalesce(2)
    return with_conflicting_columns(
        counts_df.selectExpr("*", "explode(sequence(1, n)) AS state")
    )


def build_acceptor(*partitions):
    partition_ids = np.repeat(np.arange(len(partitions)), list(map(len, partitions)))
    return Acceptor.minimal(
        partition_ids, *to_code_points(pa.array(sum(partitions, [])))
    )


@settings(database=None, deadline=None, derandomize=True)
@given(WORD_SETS, WORD_SETS)
def test_acceptor_has_one_state_per_distinct_suffix_set(words_a, words_b):
    suffix_sets = {
        frozenset(other[i:] for other in partition if other.startswith(word[:i]))
        for partition in (words_a, words_b)
        for word in partition
        for i in range(len(word) + 1)
    }
    acceptor = build_acceptor(words_a, words_b)
    assert len(acceptor.final) == len(suffix_sets)
    assert [(words_a + words_b)[i] for i in acceptor.places] == sorted(
        words_a
    ) + sorted(words_b)


@settings(database=None, deadline=None, derandomize=True)
@given(WORD_SETS, WORD_SETS, st.integers(1, 100))
def test_finds_each_one_edit_pair_within_partition_exactly_once(
    words_a, words_b, edits_per_step
):
    acceptor = build_acceptor(
        *([word + "$" for word in partition] for partition in (words_a, words_b))
    )
    batches = find_one_edit_pairs(acceptor, edits_per_step)
    actual = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    assert sorted(actual) == [
        (i, j)
        for (i, word), (j, other) in combinations(enumerate(words_a + words_b), 2)
        if (i < len(words_a)) == (j < len(words_a))
        and other in generate_single_edits(word, "abé😀")
    ]


@pytest.mark.parametrize("words_per_task", [40, spelling_variants.WORDS_PER_TASK])
def test_groups_match_brute_force_regardless_of_partitioning(spark, words_per_task):
    rng = random.Random(1)
    words = ["".join(rng.choices("aab😀", k=rng.randint(4, 9))) for _ in range(900)]
    words += [
        f"sharedstart{''.join(rng.choices('abcé$', k=3))}sharedend" for _ in range(450)
    ]
    counts = {word: rng.choice([4, 5, 5, 6, 24, 25, 25, 125, 700]) for word in words}
    groups = group_variants(occurrences(spark, counts), words_per_task=words_per_task)
    assert collect_sorted_rows(groups) == reference_variant_groups(counts)


def test_pairs_shortest_words_when_all_states_exceed_task_limit(spark):
    words = ["", "a", "b", "aa", "ab", "ba", "aab", "aaa"]
    vocabulary = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n int"
    )
    actual = (
        find_near_pairs(vocabulary, words_per_task=2).select("word", "other").collect()
    )
    expected = [
        pair
        for pair in combinations(words, 2)
        if pair[1] in generate_single_edits(pair[0], "ab")
    ]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_handles_ties_variant_chains_and_edge_case_texts(spark):
    long_word = "".join(random.Random(2).choices("abc", k=3000))
    chain_counts = {
        "chained": 5,
        "chaines": 25,
        "chainos": 125,
        "chaimos": 625,
        "claimos": 3125,
    }
    other_counts = {
        "COLOUR": 5,
        "dolour": 25,
        "çolour": 25,
        "Çolour": 25,
        long_word: 25,
        long_word[1:]: 5,
    }
    text = " ".join(Counter(chain_counts | other_counts).elements())
    rows = [
        (1, text),
        (2, None),
        (3, ""),
        (None, "short 12345678"),
        *[(4, "Repeat")] * 5,
    ]
    groups = group_variants(extract_word_occurrences(documents(spark, rows))).collect()
    actual = {row.word: tuple(row)[1:] for row in groups}
    assert actual["chained"] == ("chaines", "claimos", 5, 1, 25)
    assert actual["colour"] == ("dolour", "dolour", 5, 3, 25)
    assert actual["Çolour"] == (None, "Çolour", 25, 3, None)
    assert actual["repeat"] == (None, "repeat", 5, 0, None)
    assert actual[long_word[1:]] == (long_word, long_word, 5, 1, 25)
    assert len(actual) == len(chain_counts) + len(other_counts) + 1


def test_deletion_in_long_repeated_character_run_yields_one_pair(spark):
    vocabulary = spark.range(2).selectExpr(
        "repeat('a', int(id) + 20000) AS word", "id AS n"
    )
    assert collect_sorted_rows(find_near_pairs(vocabulary).select("n", "other_n")) == [
        (0, 1)
    ]


@pytest.mark.parametrize("counts", [{}, {None: 9, "": 9}])
def test_empty_vocabulary_returns_no_rows(spark, counts):
    assert group_variants(occurrences(spark, counts)).count() == 0
