"""Trie-based similarity join between two blocks of sorted sets."""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from geneweft.llm.batches import lengths_to_offsets, offsets_to_segment_ids


@dataclass
class Node:
    """A trie node whose edge is a run of elements shared by all sets in its subtree."""

    edge: np.ndarray
    # Ids of the sets that end at this node.
    sets: list[int]
    # Maximum remaining path length in this subtree, counted from the start of this edge.
    longest_rest: int
    # Full size of the smallest set in this subtree.
    smallest: int
    children: list[Node] = field(default_factory=list)


def build_trie(paths: dict[int, np.ndarray], sizes: np.ndarray) -> Node:
    """Build a path-compressed trie from ascending sequences keyed by set id."""
    roots: list[Node] = []
    sorted_ids = sorted(paths, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    stack = [(sorted_ids, 0, roots)]
    while stack:
        set_ids, depth, siblings = stack.pop()
        first = paths[set_ids[0]]
        last = paths[set_ids[-1]]
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[depth:min_length] != last[depth:min_length])
        split_depth = depth + mismatches[0] if len(mismatches) else min_length
        node = Node(
            edge=first[depth:split_depth],
            sets=[set_id for set_id in set_ids if len(paths[set_id]) == split_depth],
            longest_rest=max(len(paths[set_id]) for set_id in set_ids) - depth,
            smallest=sizes[set_ids].min(),
        )
        siblings.append(node)
        for _, branch in groupby(
            set_ids[len(node.sets) :], lambda set_id: paths[set_id][split_depth]
        ):
            stack.append((list(branch), split_depth, node.children))
    return roots[0]


def trie_join(
    sets: list[np.ndarray],
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a boolean build-by-probe matrix of the pairs that meet the Jaccard ``threshold``.

    ``sets`` holds ascending arrays, indexed by ``build_ids`` and ``probe_ids``. Self-matches are
    excluded. All probes traverse the trie together, so the overlap with an edge is computed once
    for its whole subtree. A probe is pruned from a subtree as soon as its current overlap, plus
    the smaller of its own and the subtree's remaining length, cannot reach the threshold.
    """
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Elements unique to one set count toward its size, but would only prevent prefix sharing.
    is_shared = frequencies[element_ids] > 1
    ranks = np.cumsum(frequencies > 1)[element_ids[is_shared]] - 1
    set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))[is_shared]
    n_ranks = np.count_nonzero(frequencies > 1)
    offsets = np.searchsorted(set_ids, range(len(sets) + 1))
    root = build_trie(
        {i: ranks[offsets[i] : offsets[i + 1]] for i in build_ids.tolist()}, sizes
    )

    # Membership bitmap with one bit per (element, set).
    membership = np.zeros((n_ranks, len(sets) // 8 + 1), np.uint8)
    np.add.at(membership, (ranks, set_ids // 8), (128 >> set_ids % 8).astype(np.uint8))
    set_rank_keys = set_ids * n_ranks + ranks

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    is_similar = np.zeros((len(sets), len(sets)), bool)
    stack = [
        (
            root,
            probe_ids,
            np.zeros(len(probe_ids), np.int64),
            np.diff(offsets)[probe_ids],
        )
    ]
    while stack:
        node, probes, overlap, remaining = stack.pop()
        max_overlap = overlap + np.minimum(remaining, node.longest_rest)
        can_match = meets_threshold(max_overlap, sizes[probes] + node.smallest)
        if not can_match.any():
            continue
        probes, overlap, remaining = (
            probes[can_match],
            overlap[can_match],
            remaining[can_match],
        )
        if len(node.edge):
            overlap += np.unpackbits(membership[node.edge], axis=1).sum(
                axis=0, dtype=np.int32
            )[probes]
        for set_id in node.sets:
            is_similar[set_id, probes] = meets_threshold(
                overlap, sizes[probes] + sizes[set_id]
            )
        if node.children and len(node.edge):
            next_positions = np.searchsorted(
                set_rank_keys, probes * n_ranks + node.edge[-1], "right"
            )
            remaining = offsets[probes + 1] - next_positions
        stack.extend((child, probes, overlap, remaining) for child in node.children)
    np.fill_diagonal(is_similar, False)
    return is_similar[build_ids][:, probe_ids]
