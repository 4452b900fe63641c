"""A character-level language model of corpus words, and the tokenization that feeds it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geneweft.llm.batches import (
    GOLDEN_RATIO_64,
    MEGABYTE,
    rebatch_by_size,
    split_and_dictionary_encode,
    offsets_to_segment_ids,
    to_bytes,
    to_code_points,
    append_trailing_space,
)
from geneweft.llm.corpus import select_texts

TEXT_BYTES_PER_BATCH = 2 * MEGABYTE

# Each character is encoded as one byte: a-z are unchanged, non-ASCII letters map to 128-255,
# and everything else becomes a word boundary.
BOUNDARY = ord(" ")
# A history packs the last three symbols into one integer. At a word start, all are boundaries.
WORD_START = 0x202020
_SYMBOLS = np.array(
    [min(p, 128 + p % 128) if chr(p).isalpha() else BOUNDARY for p in range(1 << 16)],
    np.uint8,
)
# N-grams are hashed into 2**_SLOT_BITS slots, which bounds the data collected and broadcast.
_SLOT_BITS = 21
# Weight of the lower-order estimate, as a pseudo-count.
_BACKOFF_WEIGHT = 8.0


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    return _SYMBOLS.take(code_points, mode="clip")


def advance_history(history: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Return the updated history after reading ``symbol``."""
    return np.where(symbol == BOUNDARY, WORD_START, (history << 8 | symbol) & 0xFFFFFF)


def compute_histories(symbols: np.ndarray) -> np.ndarray:
    """Return the history preceding each symbol in a text."""
    padded = np.concatenate([np.full(3, BOUNDARY, np.uint8), symbols])
    prev1 = padded[2:-1]
    prev2 = np.where(prev1 == BOUNDARY, prev1, padded[1:-2])
    prev3 = np.where(prev2 == BOUNDARY, prev2, padded[:-3])
    return prev3.astype(np.uint32) << 16 | prev2.astype(np.uint32) << 8 | prev1


class Pieces:
    """The dictionary-encoded pieces of a batch of texts, lowercased and with a space appended.

    A piece is a token plus its trailing whitespace. Consecutive single characters, with or without
    periods, stay in one piece because they may be a spaced-out word.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = to_bytes(texts)
        encoded, self.text_offsets = split_and_dictionary_encode(
            data, offsets, _find_piece_starts(data, offsets)
        )
        # The piece IDs of text i are indices[text_offsets[i] : text_offsets[i + 1]].
        self.indices = encoded.indices.to_numpy()
        lowercased = append_trailing_space(pc.utf8_lower(encoded.dictionary))
        self.points, self.offsets = to_code_points(lowercased)


def _find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    after_space = np.append(True, data <= ord(" "))
    before_space = np.append(data <= ord(" "), True)
    after_space[offsets] = before_space[offsets] = True
    is_start = (data > ord(" ")) & after_space[:-1]
    first = np.flatnonzero(is_start)
    last = np.flatnonzero((data > ord(" ")) & before_space[1:])
    lead_byte = data[first]
    extra_bytes = (
        last - first - (lead_byte >= 0xC0) - (lead_byte >= 0xE0) - (lead_byte >= 0xF0)
    )
    is_single_char = (extra_bytes == 0) | (extra_bytes == 1) & (data[last] == ord("."))
    is_punctuated_char = (extra_bytes == 1) & np.isin(data[last], list(b".,!?;:"))
    is_start[
        first[1:][is_single_char[:-1] & (is_single_char | is_punctuated_char)[1:]]
    ] = False
    return is_start


def _ngram_slots(
    history: np.ndarray, symbol: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash slots of the n-gram and its context for history lengths 0 through 3."""
    history = history.astype(np.uint64)
    shift = np.uint64(64 - _SLOT_BITS)
    for mask in (0, 0xFF, 0xFFFF, 0xFFFFFF):
        context = (history & np.uint64(mask)) << np.uint64(8)
        yield tuple(
            (key * GOLDEN_RATIO_64 >> shift).view(np.int64)
            for key in (context | symbol, context)
        )


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated character 4-gram model whose history resets at each word boundary."""

    counts: Broadcast

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Count n-grams across all documents, excluding pieces that look obfuscated."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(1 << _SLOT_BITS)
            for batch in rebatch_by_size(batches, TEXT_BYTES_PER_BATCH):
                ngrams, weights = _count_clean_ngrams(Pieces(batch["text"]))
                for slots in _ngram_slots(ngrams >> 8, ngrams.astype(np.uint8)):
                    np.add.at(counts, np.concatenate(slots), np.tile(weights, 2))
            nonzero_slots = np.flatnonzero(counts > 0)
            yield pa.record_batch(
                {"slot": nonzero_slots.astype(np.int32), "count": counts[nonzero_slots]}
            )

        partial_counts = (
            select_texts(docs)
            .select("text")
            .mapInArrow(count_ngrams, "slot int, count double")
        )
        total_counts = (
            partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(1 << _SLOT_BITS, np.float32)
        counts[total_counts["slot"].to_numpy()] = total_counts["count"].to_numpy()
        return cls(docs.sparkSession.sparkContext.broadcast(counts))

    def cost(self, history: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its history."""
        counts = self.counts.value
        prob = np.full(len(symbol), 1 / 256)
        for ngram_slot, context_slot in _ngram_slots(history, symbol):
            prob = (counts[ngram_slot] + _BACKOFF_WEIGHT * prob) / (
                counts[context_slot] + _BACKOFF_WEIGHT
            )
        between_words = (history == WORD_START) & (symbol == BOUNDARY)
        return np.where(between_words, 0, -np.log(np.minimum(prob, 1)))


def _count_clean_ngrams(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Return 4-grams and their counts from single-word pieces without digits or tripled letters."""
    symbols = to_symbols(pieces.points)
    piece_ids = offsets_to_segment_ids(pieces.offsets)
    history = compute_histories(symbols)
    is_letter = symbols != BOUNDARY
    piece_counts = np.bincount(pieces.indices, minlength=len(pieces.offsets) - 1)
    piece_counts[
        np.bincount(
            piece_ids[is_letter & (history == WORD_START)], minlength=len(piece_counts)
        )
        != 1
    ] = 0
    piece_counts[
        piece_ids[is_letter & (history & 0xFFFF == symbols * np.uint32(0x101))]
    ] = 0
    piece_counts[
        piece_ids[(pieces.points >= ord("0")) & (pieces.points <= ord("9"))]
    ] = 0
    ngrams = pa.array(history << 8 | symbols).dictionary_encode()
    weights = np.bincount(
        ngrams.indices.to_numpy(), piece_counts[piece_ids], len(ngrams.dictionary)
    )
    distinct_ngrams = ngrams.dictionary.to_numpy()
    inside_word = distinct_ngrams != WORD_START << 8 | BOUNDARY
    return distinct_ngrams[inside_word], weights[inside_word]
