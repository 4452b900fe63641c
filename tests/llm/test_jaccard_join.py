"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from geneweft.llm import jaccard_join
from geneweft.llm.components import find_connected_components
from geneweft.llm.set_trie import build_trie, trie_join
from tests.llm.made_up import components, documents, replace_random_words, generate_text


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=14),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_trie_join_matches_brute_force(sets, threshold):
    build_ids = np.arange(0, len(sets), 2)
    probe_ids = np.arange(len(sets))
    actual = trie_join(
        [np.array(sorted(s)) for s in sets], build_ids, probe_ids, threshold
    )
    assert actual.tolist() == [
        [
            a != b and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
            for b in probe_ids
        ]
        for a in build_ids
    ]


def test_sets_with_common_prefix_share_trie_path():
    paths = dict(enumerate(map(np.array, ([1, 2, 3, 4], [1, 2, 5], [1, 2]))))
    root = build_trie(paths, np.array([4, 3, 2]))
    assert (root.edge.tolist(), root.sets, root.longest_rest, root.smallest) == (
        [1, 2],
        [2],
        4,
        2,
    )
    assert sorted(child.edge.tolist() for child in root.children) == [[3, 4], [5]]


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    edges = spark.range(0, 60, 1, 1).selectExpr(
        "if(id < 40, id + 1, 1000) AS src", "id AS dst"
    )
    roots = dict(find_connected_components(edges.filter("dst != 40")).collect())
    assert len({roots[node] for node in range(41)}) == 1
    assert {roots[node] for node in range(41, 60)} == {roots[1000]} != {roots[0]}


def test_groups_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 16)
    rng = random.Random(0)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    nine_words = [f"w{i}" for i in range(9)]
    texts = [
        *(replace_random_words(rng, original, rng.randrange(4)) for _ in range(70)),
        *(f"{passage} {generate_text(rng, rng.randrange(30))}" for _ in range(40)),
        *(generate_text(rng, 50) for _ in range(20)),
        *(long_text, replace_random_words(rng, long_text, 500)),
        # Four of five shingles are shared, which is exactly the threshold.
        *(" ".join(nine_words), " ".join(nine_words[:-1]), " ".join(nine_words[:-2])),
        *("Two Words", " two\twords\n", "two", "É é", "é é", "a\0b c", "a b c"),
        *(None, None, "", " \n "),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0])]
    sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    roots = components(len(rows), edges)
    degrees = Counter(sum(edges, ()))
    expected = [
        (doc_id, len(sets[i]), roots[i], degrees[i], doc_id == roots[i])
        for i, (doc_id, _) in enumerate(rows)
    ]
    actual = jaccard_join.group_by_jaccard(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.group_by_jaccard(documents(spark, [])).count() == 0
