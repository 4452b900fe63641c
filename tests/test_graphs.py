"""Tests comparing graph, hierarchy and overlap operators with pure Python on edge cases."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from geneweft.operators import graph, overlap
from tests.comparison import collect_sorted_rows


def named(prefix, count):
    return [f"{prefix}{n:03d}" for n in range(count)]


@pytest.fixture(scope="module")
def network():
    """Build a random graph with a hub, long chain, cycle, self-loop, and isolated pair and node."""
    rng = random.Random(1)
    core_nodes = named("t", 40)
    chain = named("c", 150)
    cycle = named("r", 7)
    rng.shuffle(chain)
    edges = [tuple(rng.sample(core_nodes, 2)) for _ in range(45)]
    edges += [("hub", node) for node in core_nodes[::3]]
    edges += [*pairwise(["hub", *chain]), *pairwise(cycle + cycle[:1])]
    edges += [("p", "q"), ("q", "p"), ("s", "s")]
    return sorted({node for edge in edges for node in edge} | {"lone"}), edges


def compute_hop_distances(start, edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def to_undirected(edges):
    return {*edges, *((dst, src) for src, dst in edges)}


def make_nodes_df(spark, nodes):
    return spark.createDataFrame([(node,) for node in nodes], "node string")


def test_connected_components_with_small_batches(spark, settings, monkeypatch, network):
    nodes, edges = network
    monkeypatch.setattr(graph, "_BATCHES_PER_STAR_SEARCH", 2)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual_df = graph.connected_components(
            make_nodes_df(spark, nodes),
            spark.createDataFrame(edges, "src string, dst string"),
        )
    reachable = {
        node: compute_hop_distances(node, to_undirected(edges)) for node in nodes
    }
    assert collect_sorted_rows(actual_df) == [
        (node, min(reachable[node]), len(reachable[node])) for node in nodes
    ]


def test_find_nearest_sources_traverses_long_chains(spark, network):
    nodes, edges = network
    sources = ["t001", "t002", "c077", "lone"]
    actual_df = graph.find_nearest_sources(
        make_nodes_df(spark, sources * 2),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    candidates = defaultdict(list)
    for source in sources:
        for node, hops in compute_hop_distances(source, to_undirected(edges)).items():
            candidates[node].append((hops, source))
    assert collect_sorted_rows(actual_df) == [
        (node, *min(candidates[node])) for node in sorted(candidates)
    ]


def test_find_shared_neighbours_counts_all_hub_edges(spark, network):
    edges = sorted(to_undirected(network[1]))
    rng = random.Random(2)
    groups = [["hub", "lone", *rng.sample(named("t", 40), n % 6)] for n in range(20)]
    members = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    actual_df = graph.find_shared_neighbours(
        spark.createDataFrame(members, "team long, member string"),
        spark.createDataFrame(edges, "src string, dst string"),
        "team",
        "member",
    )
    support = Counter(
        (g, dst) for g, member in members for src, dst in edges if src == member
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*key, n) for key, n in support.items() if n >= 2
    )


@pytest.fixture(scope="module")
def links():
    """Build a chain with a shortcut, a cycle, a root with a parent and a disconnected component."""
    chain = named("n", 14)
    extra_edges = [
        ("n009", "n002"),
        ("n003", "n007"),
        ("n000", "n001"),
        ("n005", "n005"),
        ("x", "y"),
    ]
    return [*pairwise(chain[::-1]), *extra_edges, *extra_edges]


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(2, Fraction(3, 10)), (3, Fraction(0))]
)
def test_find_overlapping_sets_matches_brute_force(spark, min_shared, min_jaccard):
    rng = random.Random(3)
    sets = {
        name: {0, *rng.sample(range(25), rng.randrange(9))} for name in named("s", 80)
    }
    sets["whole"] = set(range(25))
    members_df = spark.createDataFrame(
        [(s, e) for s in sets for e in sets[s]], "s string, e long"
    )
    with_frequency_df = overlap.with_element_frequency(members_df, "s", "e")
    actual_df = overlap.find_overlapping_sets(
        with_frequency_df, "s", "e", min_shared, min_jaccard
    )
    pairs = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
    ]
    expected = [
        p for p in pairs if p[2] >= min_shared and Fraction(p[2], p[3]) >= min_jaccard
    ]
    assert expected and collect_sorted_rows(actual_df) == expected
