"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each window of an item is a set of word shingles with their offsets, ordered by corpus frequency.
A passage that meets the containment threshold must contain one of the window's rarest shingles,
so only those are joined with the corpus. Length and position filters prune candidates where the
window cannot fit, and the remaining candidates are verified by exact word comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geneweft.llm.batches import MEGABYTE, rebatch_by_size
from geneweft.llm.corpus import row_key
from geneweft.llm.prefilter import bloom_semi_join, bloom_anti_join
from geneweft.llm.words import Words
from geneweft.operators.joins import salted_join, join_lookup
from geneweft.operators.reshape import quoted
from geneweft.sources.scratch import materialize, release

# Words consist of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MATCHES_PER_BATCH = 10_000
_FILTER_BITS_PER_SHINGLE = 4096
# Cap the broadcast filter at 32 MB. Saturation adds false positives but does not change the result.
_MAX_FILTER_BITS = 1 << 28


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans)`` for every row of ``docs``.

    ``items`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or all of a shorter item. It matches any passage of the same length that contains at
    least ``min_containment`` of its shingles at the same offsets; 1.0 requires an exact match.
    ``spans`` holds the merged matches as zero-based, end-exclusive word ranges. ``n_hit`` counts
    their words, and ``item_ids`` lists the matched items, sorted as strings. Matching is
    case-insensitive for ASCII letters.

    Documents and items with null or empty text have no words and never match. Text is not
    truncated. Documents with null or duplicate IDs are each evaluated on their own text. Duplicate
    item IDs are listed once; items with a null ID produce matches but are not listed. Empty
    ``items`` gives no matches, and empty ``docs`` gives an empty result. Other columns are ignored,
    regardless of name.
    """
    contamination = _find_contamination_by_row(
        docs, items, window_words, shingle_words, min_containment
    )
    return contamination.selectExpr(
        "row_key.id AS doc_id", "n_words", "n_hit", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    contamination = _find_contamination_by_row(
        docs, items, window_words, shingle_words, min_containment
    )
    keyed_docs = docs.select(
        row_key(), F.struct(*map(quoted, docs.columns)).alias("row")
    )
    contaminated_keys = materialize(
        contamination.filter("n_hit > 0").select("row_key").distinct()
    )
    # Rows that the Bloom filter proves clean bypass the anti join.
    false_positives = join_lookup(
        bloom_semi_join(keyed_docs, contaminated_keys, "row_key"),
        contaminated_keys,
        "row_key",
        "left_anti",
    )
    return false_positives.unionByName(
        bloom_anti_join(keyed_docs, contaminated_keys, "row_key")
    ).select("row.*")


def _find_contamination_by_row(
    docs: DataFrame,
    items: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    if not 0 < min_containment <= 1 or not 1 <= shingle_words <= window_words:
        raise ValueError(
            "min_containment must lie in (0, 1], and a shingle fit in a window"
        )
    texts = docs.select(row_key(), "text")
    windows = materialize(_build_item_windows(items, window_words, shingle_words))
    window_shingles = (
        windows.select("words", "shingles", "width")
        .distinct()
        .selectExpr("words", "width", "posexplode(shingles) AS (offset, shingle)")
    )
    frequencies = _count_corpus_shingles(texts, _ShingleFilter.of(window_shingles))
    prefixes = materialize(
        _select_prefix_shingles(window_shingles, frequencies, min_containment)
    )
    scanned = materialize(_scan(texts, _ShingleFilter.of(prefixes), window_words))
    matches = materialize(
        _verify_matches(scanned.filter("shingle IS NOT NULL"), prefixes)
    )

    window_items = windows.select("words", "item_id").distinct()
    item_ids = (
        salted_join(
            matches.select("row_key", "words").distinct(), window_items, "words"
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    doc_matches = _merge_spans(matches).join(item_ids, "row_key")
    word_counts = scanned.filter("shingle IS NULL").select("row_key", "n_words")
    release(prefixes)
    return join_lookup(word_counts, doc_matches, "row_key", "left").select(
        "row_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _build_item_windows(
    items: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``(item_id, words, shingles, width)`` per window; ``width`` is words per shingle."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, MEGABYTE):
            words = Words(batch["text"], SEPARATORS)
            hashes = words.shingles(shingle_words).view(np.int64)
            nonempty_rows = np.flatnonzero(words.counts)
            spans = list(
                zip(words.offsets[nonempty_rows], words.offsets[nonempty_rows + 1])
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(nonempty_rows),
                    "words": pa.array(
                        [words.between(*s) for s in spans], pa.list_(pa.string())
                    ),
                    "shingles": pa.array(
                        [hashes[slice(*s)] for s in spans], pa.list_(pa.int64())
                    ),
                }
            )

    return (
        items.selectExpr("string(item_id) AS item_id", "make_valid_utf8(text) AS text")
        .mapInArrow(
            tokenize_items,
            "item_id string, words array<string>, shingles array<bigint>",
        )
        .selectExpr(
            "*",
            f"least(size(words), {window_words}) AS length",
            f"least(size(words), {shingle_words}) AS width",
        )
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .selectExpr(
            "item_id",
            "slice(words, start, length) AS words",
            "slice(shingles, start, length - width + 1) AS shingles",
            "width",
        )
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A bitmap filter that prunes most corpus shingles before the join, with no false negatives."""

    bitmap: Broadcast
    widths: tuple[int, ...]

    @classmethod
    def of(cls, window_shingles: DataFrame) -> _ShingleFilter:
        n_shingles, widths = window_shingles.agg(
            F.count("*"), F.collect_set("width")
        ).first()
        n_bits = min(
            1 << (max(n_shingles, 1) * _FILTER_BITS_PER_SHINGLE).bit_length(),
            _MAX_FILTER_BITS,
        )
        nonzero_slots = (
            window_shingles.selectExpr(f"int(shingle & {n_bits - 1}) AS bit")
            .groupBy(F.expr("shiftright(bit, 6) AS slot"))
            .agg(F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
        sc = window_shingles.sparkSession.sparkContext
        return cls(sc.broadcast(bitmap.view(np.uint8)), tuple(widths))

    def matches(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start word indices and hashes of candidate shingles in bounded batches."""
        bitmap = self.bitmap.value
        for width in self.widths:
            shingles = words.shingles(width).view(np.int64)
            bit = shingles & (8 * len(bitmap) - 1)
            is_candidate = (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & (
                words.remaining >= width
            )
            starts = np.flatnonzero(is_candidate)
            for batch_starts in np.array_split(
                starts, len(starts) // _MATCHES_PER_BATCH + 1
            ):
                yield batch_starts, shingles[batch_starts]


def _count_corpus_shingles(
    texts: DataFrame, shingle_filter: _ShingleFilter
) -> DataFrame:
    """Return corpus-wide ``(shingle, frequency)`` counts for the shingles that pass the filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, MEGABYTE):
            for _, shingles in shingle_filter.matches(Words(batch["text"], SEPARATORS)):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)),
                    ["shingle", "frequency"],
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, frequency bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number a match may be missing."""
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    return (
        join_lookup(window_shingles, frequencies, "shingle", "left")
        .groupBy("words", "width")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ordered"))
        .selectExpr(
            "*", f"int(ceil(size(ordered) * {min_containment:.9f}BD)) AS needed"
        )
        .selectExpr(
            "words",
            "width",
            "needed",
            "inline(slice(ordered, 1, size(ordered) - needed + 1))",
        )
        .drop("frequency")
    )


def _scan(
    texts: DataFrame, shingle_filter: _ShingleFilter, window_words: int
) -> DataFrame:
    """Emit a null-shingle row per document and a candidate row per shingle that passes the filter.

    A candidate's ``context`` holds the words a window could span, with ``lead`` before the shingle.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, MEGABYTE):
            words = Words(batch["text"], SEPARATORS)
            nulls = pa.nulls(len(batch), pa.int64())
            yield pa.record_batch(
                {"row_key": batch["row_key"], "n_words": words.counts}
                | dict.fromkeys(["shingle", "position", "lead"], nulls)
                | {"context": pa.nulls(len(batch), pa.list_(pa.string()))}
            )
            for starts, shingles in shingle_filter.matches(words):
                row_indices = np.searchsorted(words.offsets, starts, "right") - 1
                position = starts - words.offsets[row_indices]
                n_preceding = np.minimum(position, window_words - 1)
                context_ends = starts + np.minimum(
                    words.remaining[starts], window_words
                )
                contexts = map(words.between, starts - n_preceding, context_ends)
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"].take(row_indices),
                        "n_words": words.counts[row_indices],
                        "shingle": shingles,
                        "position": position,
                        "lead": n_preceding,
                        "context": pa.array(contexts, pa.list_(pa.string())),
                    }
                )

    key_type = texts.schema["row_key"].dataType.simpleString()
    return texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        scan_partition,
        f"row_key {key_type}, n_words bigint, shingle bigint, position bigint, lead bigint, "
        "context array<string>",
    )


def _verify_matches(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the distinct ``(row_key, start, end, words)`` rows for verified window matches."""
    shingle_match_sql = (
        "slice(context, int(lead - offset) + at, width) = slice(words, at, width)"
    )
    match_count_sql = (
        f"size(filter(sequence(1, size(words) - width + 1), at -> {shingle_match_sql}))"
    )
    return (
        salted_join(candidates, prefixes, "shingle")
        .selectExpr(
            "*", "position - offset AS start", "position - offset + size(words) AS end"
        )
        .filter("size(words) <= n_words")
        .filter(
            f"if(start >= 0 AND end <= n_words, {match_count_sql} >= needed, false)"
        )
        .select("row_key", "start", "end", "words")
        .distinct()
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans and return ``(row_key, n_hit, spans)``."""
    doc_window = Window.partitionBy("row_key").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("row_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
