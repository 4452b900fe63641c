"""Split a batch of texts into words, and hash the words and word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from geneweft.llm.batches import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
    append_trailing_space,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, indexed across the batch, with ASCII letters lowercased.

    ``separators`` are the ASCII bytes that delimit words; they must include the space.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, offsets = to_bytes(append_trailing_space(texts))
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        # Pad the buffer so that an eight-byte read from any word stays in bounds.
        self.data = data.tobytes().translate(translation_table) + b" " * 8
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = bounds[0::2]
        self.ends = bounds[1::2]
        # Text i contains the words in the index range [offsets[i], offsets[i + 1]).
        self.offsets = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.offsets)
        # For each word, the number of words remaining in its text, including itself.
        self.remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.starts)
        )
        self._hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def shingles(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``size``-word shingle at each word, truncated at text end."""
        hashes = self._hashes.copy()
        for shift in range(1, size):
            weighted = self._hashes[shift:] * np.uint64(
                pow(int(GOLDEN_RATIO_64), shift, 1 << 64)
            )
            weighted[self.remaining[:-shift] <= shift] = 0
            hashes[:-shift] += weighted
        return mix(hashes)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range ``[start, end)``."""
        span = self.data[self.starts[start] : self.ends[end - 1]]
        return [word for word in span.split(b" ") if word]
