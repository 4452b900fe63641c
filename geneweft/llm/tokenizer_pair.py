"""Encode texts with two tokenizers so that both token sequences decode to the same bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from geneweft.llm.batches import (
    MEGABYTE,
    rebatch_by_size,
    split_and_dictionary_encode,
    from_bytes,
    to_bytes,
)
from geneweft.llm.corpus import select_texts
from geneweft.llm.token_encoder import Encoder

# The marker that SentencePiece uses for a space.
_SENTENCEPIECE_SPACE = "▁"
_MULTIWORD_TOKEN_PATTERN = re.compile(
    f"[^{_SENTENCEPIECE_SPACE}]{_SENTENCEPIECE_SPACE}"
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BATCH_BYTES = 4 * MEGABYTE
_TEXTS_PER_CALL = 8192


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token id to token bytes."""

    spellings: pa.LargeBinaryArray

    def __len__(self) -> int:
        return len(self.spellings)

    @property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy()

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self) <= 1 << 16 else "<u4")

    def spell(self, ids: pa.LargeListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, offsets = to_bytes(
            self.spellings.take(ids.values).view(pa.large_string())
        )
        return from_bytes(data, offsets[ids.offsets]).view(pa.large_binary())

    def pack(self, ids: pa.LargeListArray) -> pa.Array:
        """Pack each list of ids into a binary value, which Spark transfers much faster."""
        data = ids.values.to_numpy().astype(self.id_type).view(np.uint8)
        return from_bytes(data, ids.offsets.to_numpy() * self.id_type.itemsize).cast(
            pa.binary()
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack binary values into a flat array of ids and each value's offset into it."""
        data, offsets = to_bytes(packed.cast(pa.large_binary()).view(pa.large_string()))
        return (
            data.view(self.id_type).astype(np.int64),
            offsets // self.id_type.itemsize,
        )


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer from the ``tokenizers`` library (A) and a SentencePiece model (B)."""

    a: Vocabulary
    b: Vocabulary
    a_encoder: Encoder
    b_model: Broadcast
    # True if no B token spans a word boundary, so words can be encoded independently.
    b_by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, a_file: str, b_file: str) -> TokenizerPair:
        """Load both tokenizers from local files and broadcast them to the executors."""
        encoder = Encoder.load(spark, a_file, special_as_text=True)
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(unprintable_bytes)}
        a_tokens = [b""] * encoder.vocabulary_size
        for token, token_id in encoder.tokenizer.value.get_vocab(
            with_added_tokens=False
        ).items():
            a_tokens[token_id] = token.translate(unicode_to_byte).encode("latin-1")

        model = SentencePieceProcessor(model_file=b_file)
        pieces = model.id_to_piece(list(range(len(model))))
        b_tokens = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(i)
                else piece.replace(_SENTENCEPIECE_SPACE, " ")
            )
            for i, piece in enumerate(pieces)
        ]
        return cls(
            *(
                Vocabulary(pa.array(tokens, pa.large_binary()))
                for tokens in (a_tokens, b_tokens)
            ),
            encoder,
            spark.sparkContext.broadcast(model),
            not any(map(_MULTIWORD_TOKEN_PATTERN.search, pieces)),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, a_ids, b_ids)`` for each row, with ids packed by ``Vocabulary.pack``.

        B prepends a space to each text, so A's input gets one too. No special tokens are added,
        and special token strings in the input are encoded as plain text. A text has no ids if it
        is null or empty, or if it does not round-trip byte for byte through both tokenizers.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, _BATCH_BYTES):
                texts = batch["text"].fill_null("").cast(pa.large_string())
                prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
                a = self.a_encoder.encode(prefixed)
                b = self._encode_b(prefixed)
                expected, decoded = prefixed.view(pa.large_binary()), (
                    self.a.spell(a),
                    self.b.spell(b),
                )
                is_lossless = pc.and_(
                    *(pc.equal(actual, expected) for actual in decoded)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "a_ids": pc.if_else(is_lossless, self.a.pack(a), b""),
                        "b_ids": pc.if_else(is_lossless, self.b.pack(b), b""),
                    }
                )

        return select_texts(docs).mapInArrow(
            encode_batches, "doc_id bigint, a_ids binary, b_ids binary"
        )

    def _encode_b(self, prefixed_texts: pa.Array) -> pa.LargeListArray:
        """Encode each distinct word once, stripping the leading space that the model adds back."""
        data, offsets = to_bytes(prefixed_texts)
        split_mask = np.zeros(len(data), bool)
        if self.b_by_word:
            split_mask[1:] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
            # Keep a trailing space with its word, since the model adds no prefix to an empty text.
            split_mask[offsets[1:] - 1] = False
        words, text_offsets = split_and_dictionary_encode(data, offsets, split_mask)
        stripped_words = pc.binary_replace_slice(words.dictionary, 0, 1, "")
        encoded = []
        for start in range(0, len(stripped_words), _TEXTS_PER_CALL):
            texts = stripped_words.slice(start, _TEXTS_PER_CALL).to_pylist()
            ids = self.b_model.value.encode(texts, num_threads=1)
            encoded.append(pa.array(ids, pa.large_list(pa.uint32())))
        token_ids = pa.concat_arrays(encoded).take(words.indices)
        return pa.LargeListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )
