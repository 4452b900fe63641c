"""Toxicity scoring of deobfuscated text.

Texts are deobfuscated by noisy-channel decoding (see ``deobfuscation``). The score is a noisy-OR
over binary features (``cues``): each feature present makes the text toxic with its own learned
probability, so a single insult counts regardless of text length. A feature indicates that at least
one, two or three distinct tokens start with a given stem. A stem that is harmless once can
therefore still be predictive when it recurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from geneweft.llm.batches import (
    MEGABYTE,
    rebatch_by_size,
    mix,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sorted_distinct,
)
from geneweft.llm.character_model import (
    BOUNDARY,
    TEXT_BYTES_PER_BATCH,
    CharacterModel,
    Pieces,
    to_symbols,
)
from geneweft.llm.corpus import sample_labelled_texts, select_texts
from geneweft.llm.deobfuscation import deobfuscate, deobfuscate_texts
from geneweft.operators.partitioning import hash_repartition
from geneweft.operators.reshape import quoted
from geneweft.sources.scratch import materialize, release

_MIN_STEM_LENGTH = 3
_MAX_NGRAM_TOKENS = 3
# The low bits of a feature encode its token count; the remaining bits are the stem hash.
_STEM_MASK = ~3
_SIGNIFICANCE = 0.05
_EM_ITERATIONS = 30
# Pseudocount of non-toxic texts added to every feature. It shifts weight from weakly predictive
# features to strongly predictive ones.
_SMOOTHING = 1.0
_HASH_FILTER_SIZE = 1 << 22


def held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate for the 20% held-out test split, which never includes null ids."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % 5).eqNullSafe(0)


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    # Feature hashes in ascending order, and the probability that each makes a text toxic.
    cues: np.ndarray
    chances: np.ndarray
    # The probability that a text with no features is toxic (the noisy-OR leak term).
    base_chance: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_false_positives: float = 2_000,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs`` and the features on ``(doc_id, toxic)`` labels.

        At most ``max_rows`` labelled rows are sampled by id hash. Every feature significantly
        overrepresented in the toxic texts is selected, with no cap on their number. The
        significance level is 5%, lowered if more than ``max_false_positives`` of the tested
        features would be expected to pass by chance. Null labels are ignored, and examples are
        deduplicated by text and label. Without toxic examples, every text scores 0.
        """
        char_model = CharacterModel.fit(docs)
        sample = sample_labelled_texts(docs, labels, "toxic", max_rows)
        deduplicated = sample.selectExpr("text", "boolean(label) AS toxic").distinct()
        examples = materialize(deobfuscate(hash_repartition(deduplicated), char_model))
        n_rows, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
        features, doc_freqs = _select_candidate_features(
            examples, n_toxic / max(n_rows, 1), max_false_positives
        )
        example_features = _collect_example_features(examples.filter("toxic"), features)
        release(examples)
        return cls(
            char_model, features, *_fit_noisy_or(example_features, doc_freqs, n_rows)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for each row: its toxicity probability, based only on text.

        A null or empty text gets the base probability, and texts are never truncated. Null and
        duplicate ids are passed through. Other columns are ignored regardless of name. An empty
        input produces an empty result.
        """
        return self._scored(select_texts(docs), ["doc_id"])

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns and without a shuffle.

        Invalid UTF-8 bytes in the text become the Unicode replacement character.
        """
        other_cols = F.struct(*map(quoted, docs.drop("text").columns)).alias("others")
        df = docs.select(other_cols, F.make_valid_utf8("text").alias("text"))
        nontoxic = self._scored(df, df.columns).filter(F.col("score") < threshold)
        return nontoxic.select("others.*", "text").select(*map(quoted, docs.columns))

    def _scored(self, df: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return ``keep_cols`` plus a ``score`` column computed from ``text``."""
        char_model, features = self.characters, self.cues
        log_weights = np.log1p(-self.chances)
        log_base = np.log1p(-self.base_chance)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, TEXT_BYTES_PER_BATCH):
                pieces = Pieces(deobfuscate_texts(batch["text"], char_model))
                text_idx, feature_idx = _match_features(
                    pieces, pieces.points, pieces.offsets, features
                )
                log_nontoxic = log_base + np.bincount(
                    text_idx, log_weights[feature_idx], len(batch)
                )
                scores = pa.array(np.abs(np.expm1(log_nontoxic)))
                yield batch.select(keep_cols).append_column("score", scores)

        return df.mapInArrow(
            score_batches, df.select(keep_cols).schema.add("score", DoubleType())
        )


def _hash_word_prefixes(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word prefix's end position and hash; the longest includes the word boundary."""
    is_letter = to_symbols(code_points) != BOUNDARY
    bounds = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts = bounds[0::2]
    lengths = bounds[1::2] - bounds[0::2] + 1
    positions = concat_ranges(starts, lengths)
    prefix_lengths = concat_ranges(np.ones_like(lengths), lengths)
    char_keys = (prefix_lengths << 32 | (code_points * is_letter)[positions]).view(
        np.uint64
    )
    prefix_sums = lengths_to_offsets(mix(char_keys).view(np.int64))
    hashes = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    is_long_enough = prefix_lengths >= _MIN_STEM_LENGTH
    return positions[is_long_enough], hashes[is_long_enough] & _STEM_MASK


def _extract_text_features(
    pieces: Pieces, piece_idx: np.ndarray, stems: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ``(text index, feature)`` pairs from stem hashes ordered by piece."""
    encoded = pa.array(stems).dictionary_encode()
    counts = np.bincount(piece_idx, minlength=len(pieces.offsets) - 1)
    occurrences = np.flatnonzero(counts[pieces.indices])
    keys = sorted_distinct(
        offsets_to_segment_ids(pieces.text_offsets)[occurrences] << 32
        | pieces.indices[occurrences]
    )
    text_idx = keys >> 32
    used_pieces = keys & 0xFFFFFFFF
    stem_idx = encoded.indices.to_numpy()[
        concat_ranges(lengths_to_offsets(counts)[used_pieces], counts[used_pieces])
    ]
    pairs = np.sort(np.repeat(text_idx, counts[used_pieces]) << 32 | stem_idx)
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    ranks = concat_ranges(
        np.zeros_like(run_starts), np.diff(run_starts, append=len(pairs))
    )
    pairs = pairs[ranks < _MAX_NGRAM_TOKENS]
    ranks = ranks[ranks < _MAX_NGRAM_TOKENS]
    return pairs >> 32, encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF] | ranks


def _match_features(
    pieces: Pieces, code_points: np.ndarray, offsets: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ``(text index, feature index)`` matches, given the pieces' code points."""
    positions, stems = _hash_word_prefixes(code_points)
    hash_filter = np.zeros(_HASH_FILTER_SIZE, bool)
    hash_filter[features & _STEM_MASK & (_HASH_FILTER_SIZE - 1)] = True
    candidates = np.flatnonzero(hash_filter[stems & (_HASH_FILTER_SIZE - 1)])
    piece_idx = np.searchsorted(offsets, positions[candidates], "right") - 1
    text_idx, text_features = _extract_text_features(
        pieces, piece_idx, stems[candidates]
    )
    is_known = np.isin(text_features, features)
    return text_idx[is_known], np.searchsorted(features, text_features[is_known])


def _select_candidate_features(
    examples: DataFrame, toxic_rate: float, max_false_positives: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with toxicity, ascending, and their document frequencies."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 2 * MEGABYTE):
            pieces = Pieces(batch["text"])
            positions, stems = _hash_word_prefixes(pieces.points)
            text_idx, text_features = _extract_text_features(
                pieces, offsets_to_segment_ids(pieces.offsets)[positions], stems
            )
            features, doc_freqs = np.unique(text_features, return_counts=True)
            toxic_features = np.sort(
                text_features[batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]]
            )
            n_toxic = np.bincount(
                np.searchsorted(features, toxic_features), minlength=len(features)
            )
            yield pa.record_batch(
                {"cue": features, "n_holding": doc_freqs, "n_toxic": n_toxic}
            )

    lift = F.try_divide(
        F.col("n_toxic") / (F.col("n_holding") + _SMOOTHING), F.lit(toxic_rate)
    )
    # Twice the Poisson log-likelihood ratio of the observed versus expected toxic count.
    deviance = 2 * F.col("n_toxic") * (F.log(lift) - 1 + F.try_divide(F.lit(1), lift))
    feature_counts = materialize(
        examples.mapInArrow(
            count_features, "cue bigint, n_holding bigint, n_toxic bigint"
        )
        .groupBy("cue")
        .agg(F.sum("n_holding").alias("n_holding"), F.sum("n_toxic").alias("n_toxic"))
        .filter("n_holding >= 2")
    )
    alpha = min(_SIGNIFICANCE, max_false_positives / max(feature_counts.count(), 1))
    is_significant = (lift > 1) & (deviance >= NormalDist().inv_cdf(alpha) ** 2)
    selected = (
        feature_counts.filter((F.col("n_toxic") >= 2) & is_significant)
        .toArrow()
        .sort_by("cue")
    )
    release(feature_counts)
    return selected["cue"].to_numpy(), selected["n_holding"].to_numpy()


def _collect_example_features(
    examples: DataFrame, features: np.ndarray
) -> list[np.ndarray]:
    """Collect each example's feature indices to the driver (at most ``max_rows`` examples)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, MEGABYTE):
            pieces = Pieces(batch["text"])
            text_idx, feature_idx = _match_features(
                pieces, pieces.points, pieces.offsets, features
            )
            indices_by_text = np.split(
                feature_idx.astype("<i4"),
                np.searchsorted(text_idx, range(1, len(batch))),
            )
            yield pa.record_batch(
                {"held": [np.sort(idx).tobytes() for idx in indices_by_text]}
            )

    packed_rows = (
        examples.select("text")
        .mapInArrow(featurize, "held binary")
        .toArrow()["held"]
        .to_pylist()
    )
    return [np.frombuffer(packed, "<i4") for packed in sorted(packed_rows)]


def _fit_noisy_or(
    example_features: list[np.ndarray], doc_freqs: np.ndarray, n_rows: int
) -> tuple[np.ndarray, float]:
    """Fit by expectation maximisation, attributing each toxic example across its features."""
    example_idx = offsets_to_segment_ids(
        lengths_to_offsets(list(map(len, example_features)))
    )
    feature_idx = np.concatenate([np.zeros(0, int), *example_features])
    probs = (
        np.bincount(feature_idx, minlength=len(doc_freqs))
        / (doc_freqs + _SMOOTHING)
        / 2
    )
    base_prob = len(example_features) / (n_rows + _SMOOTHING)
    for _ in range(_EM_ITERATIONS):
        log_nontoxic = np.log1p(-base_prob) + np.bincount(
            example_idx, np.log1p(-probs)[feature_idx], len(example_features)
        )
        inv_toxic_prob = -1 / np.expm1(log_nontoxic)
        probs *= np.bincount(feature_idx, inv_toxic_prob[example_idx], len(probs)) / (
            doc_freqs + _SMOOTHING
        )
        base_prob *= inv_toxic_prob.sum() / (n_rows + _SMOOTHING)
    return probs, float(base_prob)
