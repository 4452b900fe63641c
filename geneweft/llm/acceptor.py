"""Minimal finite-state acceptor for a word list, and its composition with a one-edit transducer.

The transducer takes one word of a pair as input and outputs the other:

    copying  --x:x-->  copying
    copying  --x:y, for x < y-->  edited                    (substitution)
    copying  --epsilon:y, then x:x, for x != y-->  edited   (insertion before x)
    edited   --x:x-->  edited, which is final

A deletion is an insertion with input and output swapped, and the edit is always at the first symbol
where the words differ, so each unordered pair has exactly one path. Insertions after the last
symbol are not matched; to allow them, append an end marker to every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from geneweft.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Code points fit in 21 bits. An arc key packs the source state (high bits) and symbol (low bits).
_SYMBOL_BITS = 21
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
EDITS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class Acceptor:
    """A minimal deterministic acceptor with multiple initial states.

    Merged states are shared between words, so a state alone cannot identify a word. Instead, words
    are identified by their rank in sorted order: the ``first_word`` of the initial state plus the
    sum of the ``skips`` along the word's path.
    """

    # Indexed by partition, with one initial state each.
    initial: np.ndarray
    first_word: np.ndarray
    # Indexed by state; the outgoing arcs of state ``s`` are ``first_arc[s]:first_arc[s + 1]``.
    final: np.ndarray
    first_arc: np.ndarray
    # Indexed by arc, sorted by key.
    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    # Maps a word's rank to its index in the input word list.
    places: np.ndarray

    @classmethod
    def minimal(
        cls, partition_ids: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> Acceptor:
        """Build the minimal acceptor for the words delimited by ``offsets``.

        Each word is accepted from its partition's initial state. Partition ids must be contiguous
        from 0, and words must be unique within a partition.
        """
        n_partitions = int(partition_ids.max()) + 1
        trie_keys, end_nodes = _build_trie(
            partition_ids, n_partitions, symbols, offsets
        )
        is_terminal = np.zeros(n_partitions + len(trie_keys), bool)
        is_terminal[end_nodes] = True
        state_ids, n_words = _merge_equivalent_states(
            trie_keys, is_terminal, n_partitions
        )

        merged_keys = (
            state_ids[trie_keys >> _SYMBOL_BITS] << _SYMBOL_BITS
            | trie_keys & _SYMBOL_MASK
        )
        keys, unique_arcs = np.unique(merged_keys, return_index=True)
        sources = keys >> _SYMBOL_BITS
        targets = state_ids[n_partitions + unique_arcs]
        is_final = np.zeros(len(n_words), bool)
        is_final[state_ids[end_nodes]] = True
        first_arc = np.searchsorted(sources, np.arange(len(n_words) + 1))
        word_offsets = lengths_to_offsets(n_words[targets])
        skips = word_offsets[:-1] - word_offsets[first_arc[sources]] + is_final[sources]
        initial = state_ids[:n_partitions]
        first_word = lengths_to_offsets(n_words[initial])[:-1]

        states = initial[partition_ids]
        ranks = first_word[partition_ids]
        lengths = np.diff(offsets)
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            arcs = keys.searchsorted(
                states[active] << _SYMBOL_BITS | symbols[offsets[active] + depth]
            )
            states[active], ranks[active] = targets[arcs], ranks[active] + skips[arcs]
        word_indices = np.argsort(ranks)
        return cls(
            initial, first_word, is_final, first_arc, keys, targets, skips, word_indices
        )

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs of ``states`` as (indices into ``states``, arc indices)."""
        degrees = self.first_arc[states + 1] - self.first_arc[states]
        return offsets_to_segment_ids(lengths_to_offsets(degrees)), concat_ranges(
            self.first_arc[states], degrees
        )

    def arcs_like(
        self, states: np.ndarray, arcs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the outgoing arc of each ``states[i]`` with the same symbol as ``arcs[i]``.

        Returns the indices into ``states`` that have a match, and the matching arcs.
        """
        lookup_keys = states << _SYMBOL_BITS | self.keys[arcs] & _SYMBOL_MASK
        candidates = np.searchsorted(self.keys, lookup_keys).clip(
            max=len(self.keys) - 1
        )
        matched = np.flatnonzero(self.keys[candidates] == lookup_keys)
        return matched, candidates[matched]


def find_one_edit_pairs(
    acceptor: Acceptor, edits_per_step: int = EDITS_PER_STEP
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the input indices of word pairs at edit distance 1, in batches.

    Pairs are found by composing acceptor, transducer and acceptor. While the transducer copies,
    both acceptors are in the same state. The accepted suffixes do not depend on the prefix, so each
    state's edits are expanded once and then combined with every path that reaches it.
    """
    prefix_states, prefix_ranks = _enumerate_prefix_paths(acceptor)
    first_path = np.searchsorted(prefix_states, np.arange(len(acceptor.final) + 1))
    sources = acceptor.keys >> _SYMBOL_BITS
    batch_ids = (
        lengths_to_offsets(np.diff(acceptor.first_arc)[sources])[:-1] // edits_per_step
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(sources)]
    ):
        edit_states, in_skips, out_skips = _match_suffixes(
            acceptor, _expand_edits(acceptor, np.arange(start, end))
        )
        n_paths = first_path[edit_states + 1] - first_path[edit_states]
        base_ranks = prefix_ranks[concat_ranges(first_path[edit_states], n_paths)]
        yield tuple(
            acceptor.places[base_ranks + np.repeat(skips, n_paths)]
            for skips in (in_skips, out_skips)
        )


def _build_trie(
    partition_ids: np.ndarray,
    n_partitions: int,
    symbols: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie and return its sorted arc keys and each word's terminal node.

    Arc ``i`` leads to node ``n_partitions + i``.
    """
    nodes = partition_ids.astype(np.int64)
    lengths = np.diff(offsets)
    levels = [np.zeros(0, np.int64)]
    n_nodes = n_partitions
    for depth in range(lengths.max()):
        active = np.flatnonzero(lengths > depth)
        active_keys = nodes[active] << _SYMBOL_BITS | symbols[offsets[active] + depth]
        keys, arcs = np.unique(active_keys, return_inverse=True)
        nodes[active], n_nodes = n_nodes + arcs, n_nodes + len(keys)
        levels.append(keys)
    return np.concatenate(levels), nodes


def _merge_equivalent_states(
    keys: np.ndarray, is_terminal: np.ndarray, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trie node's state in the minimal acceptor, and each state's accepted word count.

    Nodes are merged bottom-up when they have the same terminal flag, arc symbols and merged arc
    targets (Revuz, "Minimisation of acyclic deterministic automata in linear time", 1992).
    """
    parents = keys >> _SYMBOL_BITS
    degrees = np.bincount(parents, minlength=len(is_terminal))
    first_arc = lengths_to_offsets(degrees)
    pending_arcs = degrees.copy()
    state_ids = np.zeros(len(is_terminal), np.int64)
    n_states = 0
    subtree_counts = is_terminal.astype(np.int64)
    frontier = np.flatnonzero(degrees == 0)
    while len(frontier):
        arcs = concat_ranges(first_arc[frontier], degrees[frontier])
        packed_arcs = (
            state_ids[n_partitions + arcs] << _SYMBOL_BITS | keys[arcs] & _SYMBOL_MASK
        )
        signatures = from_bytes(
            packed_arcs.view(np.uint8), 8 * lengths_to_offsets(degrees[frontier])
        )
        class_keys = (
            signatures.dictionary_encode().indices.to_numpy() * 2
            + is_terminal[frontier]
        )
        classes, class_ids = np.unique(class_keys, return_inverse=True)
        state_ids[frontier], n_states = n_states + class_ids, n_states + len(classes)

        children = frontier[frontier >= n_partitions]
        parent_nodes = parents[children - n_partitions]
        np.add.at(subtree_counts, parent_nodes, subtree_counts[children])
        np.subtract.at(pending_arcs, parent_nodes, 1)
        frontier = np.unique(parent_nodes[pending_arcs[parent_nodes] == 0])
    n_words = np.zeros(n_states, np.int64)
    n_words[state_ids] = subtree_counts
    return state_ids, n_words


def _enumerate_prefix_paths(acceptor: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Return the end state and partial rank of each path from an initial state, sorted by state."""
    levels = [np.stack([acceptor.initial, acceptor.first_word])]
    while levels[-1].size:
        states, ranks = levels[-1]
        path_indices, arcs = acceptor.arcs_from(states)
        levels.append(
            np.stack(
                [acceptor.targets[arcs], ranks[path_indices] + acceptor.skips[arcs]]
            )
        )
    paths = np.hstack(levels)
    return tuple(paths[:, np.argsort(paths[0])])


def _advance_walks(
    acceptor: Acceptor, walks: np.ndarray, in_arcs: np.ndarray, out_arcs: np.ndarray
) -> np.ndarray:
    """Advance each walk by one input arc and one output arc.

    Each column of ``walks`` is one walk. Its rows hold the state where the edit occurred, the input
    and output skips accumulated since then, and the current input and output states.
    """
    skips = walks[1] + acceptor.skips[in_arcs], walks[2] + acceptor.skips[out_arcs]
    return np.stack(
        [walks[0], *skips, acceptor.targets[in_arcs], acceptor.targets[out_arcs]]
    )


def _expand_edits(acceptor: Acceptor, arcs: np.ndarray) -> np.ndarray:
    """Return the walks that substitute the symbol of one of ``arcs``, or insert one before it."""
    arc_indices, out_arcs = acceptor.arcs_from(acceptor.keys[arcs] >> _SYMBOL_BITS)
    is_edit = arcs[arc_indices] != out_arcs
    in_arcs = arcs[arc_indices][is_edit]
    out_arcs = out_arcs[is_edit]
    walks = np.zeros((3, len(in_arcs)), np.int64)
    walks[0] = acceptor.keys[in_arcs] >> _SYMBOL_BITS
    is_ordered = in_arcs < out_arcs
    substitutions = _advance_walks(
        acceptor, walks[:, is_ordered], in_arcs[is_ordered], out_arcs[is_ordered]
    )
    walks[2] = acceptor.skips[out_arcs]
    matched, copy_arcs = acceptor.arcs_like(acceptor.targets[out_arcs], in_arcs)
    return np.hstack(
        [
            substitutions,
            _advance_walks(acceptor, walks[:, matched], in_arcs[matched], copy_arcs),
        ]
    )


def _match_suffixes(acceptor: Acceptor, walks: np.ndarray) -> np.ndarray:
    """Extend walks along common suffixes; return the edit state and skips of each accepted walk."""
    accepted = [walks[:3, :0]]
    while walks.size:
        accepted.append(walks[:3, acceptor.final[walks[3]] & acceptor.final[walks[4]]])
        walk_indices, in_arcs = acceptor.arcs_from(walks[3])
        matched, out_arcs = acceptor.arcs_like(walks[4, walk_indices], in_arcs)
        walks = _advance_walks(
            acceptor, walks[:, walk_indices[matched]], in_arcs[matched], out_arcs
        )
    return np.hstack(accepted)
