"""Align two tokenizations of the same bytes in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from geneweft.llm.batches import from_bytes, to_bytes
from geneweft.llm.tokenizer_pair import Vocabulary

TOKENS_PER_CHUNK = 1 << 16
# Delimiters in serialized groups: between ids, between the A and B sides, and between groups.
_SEPARATORS = ",|;"


@dataclass(frozen=True)
class LinkChunk:
    """Consecutive alignment links from a batch of documents. May start or end mid-document."""

    # Per link: the row index, the A and B token ids, and those tokens' positions in the batch.
    rows: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray
    a_places: np.ndarray
    b_places: np.ndarray
    # Per link: whether it is the last link of its A or B token. A group ends where both are true.
    a_ends: np.ndarray
    b_ends: np.ndarray

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct id pairs packed as ``a_id << 32 | b_id``, and each link's index into them."""
        encoded = pa.array(self.a_ids << 32 | self.b_ids).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

    @cached_property
    def firsts(self) -> np.ndarray:
        """The index of the first link of each row present in this chunk."""
        return np.flatnonzero(np.diff(self.rows, prepend=-1))

    def add_up(self, totals: np.ndarray, values: np.ndarray) -> None:
        """Sum the per-link ``values`` by row and add them to ``totals`` in place."""
        totals[self.rows[self.firsts]] += np.add.reduceat(
            values, self.firsts, dtype=np.int64
        )


class Alignment:
    """Alignment of a batch's ``a_ids`` and ``b_ids``, linking tokens whose byte ranges overlap.

    The token boundaries of both sides split the bytes into segments, each within exactly one A
    token and one B token. There is therefore one link per distinct token end offset.
    """

    def __init__(self, batch: pa.RecordBatch, a: Vocabulary, b: Vocabulary):
        self.a_ids, self.a_offsets = a.unpack(batch["a_ids"])
        self.b_ids, self.b_offsets = b.unpack(batch["b_ids"])
        self._a_lengths = a.lengths
        self._b_lengths = b.lengths

    def stretches(self, max_tokens: int = TOKENS_PER_CHUNK) -> Iterator[LinkChunk]:
        """Yield all links in order, in chunks spanning at most ``max_tokens`` tokens per side."""
        # The next token index on each side, and how many of its bytes earlier chunks covered.
        a_next = b_next = a_covered = b_covered = 0
        while a_next < len(self.a_ids):
            a_stops = (
                self._a_lengths[self.a_ids[a_next : a_next + max_tokens]].cumsum()
                - a_covered
            )
            b_stops = (
                self._b_lengths[self.b_ids[b_next : b_next + max_tokens]].cumsum()
                - b_covered
            )
            n_bytes = min(a_stops[-1], b_stops[-1])
            a_stops = a_stops[a_stops <= n_bytes]
            b_stops = b_stops[b_stops <= n_bytes]
            end_flags = np.zeros(n_bytes + 1, np.uint8)
            end_flags[a_stops] = 1
            end_flags[b_stops] |= 2
            end_flags = end_flags[np.flatnonzero(end_flags != 0)]
            a_ends, b_ends = end_flags != 2, end_flags != 1
            a_positions = a_next + a_ends.cumsum() - a_ends
            b_positions = b_next + b_ends.cumsum() - b_ends
            links_per_row = np.diff(np.searchsorted(a_positions, self.a_offsets))
            rows = np.repeat(np.arange(len(links_per_row)), links_per_row)
            ids = self.a_ids[a_positions], self.b_ids[b_positions]
            yield LinkChunk(rows, *ids, a_positions, b_positions, a_ends, b_ends)
            a_next = a_next + len(a_stops)
            a_covered = n_bytes - a_stops.max(initial=-a_covered)
            b_next = b_next + len(b_stops)
            b_covered = n_bytes - b_stops.max(initial=-b_covered)


class GroupWriter:
    """Serializes alignment groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, n_ids: int):
        id_strings = [
            f"{token_id}{sep}" for token_id in range(n_ids) for sep in _SEPARATORS
        ]
        self._written = pa.array(id_strings, pa.large_string())

    def write(
        self, alignment: Alignment, a_offsets: np.ndarray, b_offsets: np.ndarray
    ) -> pa.Array:
        """Serialize each group to a string with a trailing semicolon.

        On each side, group ``g`` contains the tokens in ``[offsets[g], offsets[g + 1])``.
        """
        a = alignment.a_ids[a_offsets[0] : a_offsets[-1]] * len(_SEPARATORS)
        b = alignment.b_ids[b_offsets[0] : b_offsets[-1]] * len(_SEPARATORS)
        a_offsets = a_offsets - a_offsets[0]
        b_offsets = b_offsets - b_offsets[0]
        a[a_offsets[1:] - 1] += _SEPARATORS.index("|")
        b[b_offsets[1:] - 1] += _SEPARATORS.index(";")
        merged = np.empty(len(a) + len(b), np.int64)
        merged[np.arange(len(a)) + np.repeat(b_offsets[:-1], np.diff(a_offsets))] = a
        merged[np.arange(len(b)) + np.repeat(a_offsets[1:], np.diff(b_offsets))] = b
        data, byte_offsets = to_bytes(self._written.take(merged))
        return from_bytes(data, byte_offsets[a_offsets + b_offsets])
