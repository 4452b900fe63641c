"""Batch text encoding with a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from geneweft.llm.batches import (
    split_and_dictionary_encode,
    from_bytes,
    lengths_to_offsets,
    to_bytes,
)

# The tokenizers library uses about 100 bytes per token, so keep each call small to limit memory.
_PIECES_PER_RUN = 256
_RUNS_PER_CALL = 32


@dataclass(frozen=True)
class Encoder:
    """Batch encoder whose output matches tokenizing each full text without adding special tokens.

    Byte-level BPE never merges across the start of a word, so only the distinct words in a batch
    need encoding. Other tokenizers fall back to encoding full texts.
    """

    tokenizer: Broadcast
    vocabulary_size: int
    # Strings that are encoded as special tokens when they appear in a text.
    special_strings: tuple[str, ...]
    # Byte length of each token, indexed by id; None if words cannot be encoded independently.
    token_bytes: np.ndarray | None

    @classmethod
    def load(
        cls, spark: SparkSession, tokenizer_file: str, special_as_text: bool
    ) -> Encoder:
        """Load a tokenizer from a local file and broadcast it to the executors."""
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        vocabulary = tokenizer.get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.uint16)
        token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        special = tuple(
            token["content"] for token in config["added_tokens"] if token["special"]
        )
        return cls(
            spark.sparkContext.broadcast(tokenizer),
            len(token_bytes),
            () if special_as_text else special,
            token_bytes if _encodes_word_by_word(config) else None,
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each text, treating nulls as empty strings."""
        texts = texts.fill_null("")
        if self.token_bytes is None:
            return self._encode_whole(texts)
        encoded = self._encode_by_word(texts)
        has_special = np.zeros(len(texts), bool)
        for token in self.special_strings:
            has_special |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        if has_special.any():
            full_text_ids = self._encode_whole(pc.if_else(has_special, texts, ""))
            encoded = pc.if_else(has_special, full_text_ids, encoded)
        return encoded

    def _encode_whole(self, texts: pa.Array) -> pa.LargeListArray:
        ids = [self._ids([text.as_py()], not self.special_strings) for text in texts]
        return pa.array(ids, pa.large_list(pa.uint32()))

    def _encode_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        data, offsets = to_bytes(texts)
        pieces, text_offsets = split_and_dictionary_encode(
            data, offsets, _find_token_starts(data)
        )
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.LargeListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Encode runs of non-merging pieces for speed, then split the ids by piece byte length."""
        data, offsets = to_bytes(pieces)
        is_run_boundary = np.append(~_find_token_starts(data)[offsets[:-1]], True)
        is_run_boundary[::_PIECES_PER_RUN] = True
        runs = from_bytes(data, offsets[is_run_boundary]).to_pylist()
        chunks = [
            runs[i : i + _RUNS_PER_CALL] for i in range(0, len(runs), _RUNS_PER_CALL)
        ]
        ids = np.concatenate(
            [self._ids(chunk, special_as_text=True) for chunk in chunks or [[""]]]
        )
        id_offsets = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _ids(self, parts: list[str], special_as_text: bool) -> np.ndarray:
        """Encode each of ``parts`` independently and return the concatenated token ids."""
        tokenizer = self.tokenizer.value
        tokenizer.encode_special_tokens = special_as_text
        (encoding,) = tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _encodes_word_by_word(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and model["type"] == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_token_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes before which the byte-level pre-tokenizer splits in any context.

    These are an ASCII non-letter after an ASCII letter, and a space after a known non-whitespace
    character: printable ASCII, or anything from U+00C0 to U+07FF.
    """
    folded = data | 0x20
    is_letter = (folded >= ord("a")) & (folded <= ord("z"))
    is_space = data == ord(" ")
    is_start = np.zeros(len(data), bool)
    is_start[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_start[1:] |= is_space[1:] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_start[2:] |= is_space[2:] & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return is_start
