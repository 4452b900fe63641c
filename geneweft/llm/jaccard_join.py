"""An exact Jaccard self-join of documents on word shingles, using prefix filtering and tries.

Shingles are sorted in one global order, rarest first. Two sets can only be similar if their short
prefixes in that order overlap, so the prefixes narrow each set's comparisons to a few candidates.
Candidates are then verified by indexing the sets in a trie and probing it (see ``set_trie``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geneweft.llm.batches import (
    MEGABYTE,
    rebatch_by_size,
    lengths_to_offsets,
    sorted_distinct,
)
from geneweft.llm.corpus import row_key
from geneweft.llm.linking import (
    leaders,
    link_neighbours,
    find_shared_keys,
    summarize_links,
)
from geneweft.llm.prefilter import bloom_semi_join, bloom_anti_join
from geneweft.llm.set_trie import trie_join
from geneweft.llm.words import Words
from geneweft.operators.joins import join_lookup
from geneweft.operators.reshape import quoted
from geneweft.sources.scratch import materialize, materialize_with_row_ids, release

WHITE_SPACE = b" \t\n\v\f\r"

# A shingle is packed into a non-negative integer that sorts by rarity. From the high bits down:
# frequency level, inverted length (long shingles rarely recur by chance) and hash.
_HASH_BITS, _LENGTH_BITS, _LEVEL_BITS = 52, 6, 5
# Shingle counts are summed into this many hash slots, which bounds the collect and broadcast size.
_NUM_SLOTS = 1 << 22
# A shingle is counted only in chunks of this size where at least this many documents contain it.
_COMMON_FROM, _MEGABYTES_PER_COUNT = 3, 16
# Prefixes get one extra shingle per this many shingles in the set; see ``_assign_leaders``.
_PREFIX_EXTENSION_INTERVAL = 20
# Approximate block capacity when a large neighbourhood is split.
_SETS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 200_000


def group_by_jaccard(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``(doc_id, n_shingles, component_id, n_links, kept)`` for every row. ``component_id`` is
    the minimum id in the connected component, ``n_links`` counts the other directly linked rows,
    and ``kept`` marks the first document of each component. There are no false negatives, and the
    threshold is inclusive. Shingles are compared by their length and a 52-bit hash.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a
    shingle forms a single shingle. A null or blank text has no shingles and is never linked. Texts
    are never truncated. Duplicate rows link to each other and get identical results. A row with a
    null id links normally but never supplies the component id. Other columns are ignored,
    regardless of their names. Empty input gives an empty result.
    """
    return _compute_groups(docs, threshold, shingle_words).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return one copy of each row that ``group_by_jaccard`` marks ``kept``, with all its columns."""
    key_counts_df = (
        _compute_groups(docs, threshold, shingle_words)
        .groupBy("row_key", "kept")
        .count()
    )
    duplicate_keys_df = materialize(key_counts_df.filter("count > 1 OR NOT kept"))
    keyed_df = docs.select(row_key(), F.struct(*map(quoted, docs.columns)).alias("row"))
    # Rows that need no deduplication bypass the shuffle.
    deduplicated_df = (
        bloom_semi_join(keyed_df, duplicate_keys_df, "row_key")
        .groupBy("row_key")
        .agg(F.min("row").alias("row"))
    )
    retained_df = deduplicated_df.join(
        duplicate_keys_df.filter("NOT kept"), "row_key", "left_anti"
    )
    return retained_df.unionByName(
        bloom_anti_join(keyed_df, duplicate_keys_df, "row_key")
    ).select("row.*")


def _compute_groups(docs: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1], and shingle_words be positive")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = docs.select(row_key(), "text")
    levels = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(docs, shingle_words)
    )

    sketches_df = materialize(_compute_sketches(texts_df, levels, shingle_words, ratio))
    members_df = materialize_with_row_ids(
        sketches_df.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("row_key").alias("first"),
            F.count("*").alias("copies"),
            F.first("prefix").alias("prefix"),
        ),
        "member",
    )
    candidates_df = _assign_leaders(members_df, ratio)
    candidate_texts_df = _select_candidate_texts(texts_df, candidates_df)

    def verify_candidates(
        tile: pa.Array, build_indices: np.ndarray, probe_indices: np.ndarray
    ) -> np.ndarray:
        return trie_join(
            _build_ordered_shingle_sets(tile, shingle_words, levels.value),
            build_indices,
            probe_indices,
            ratio,
        )

    links_df = link_neighbours(
        candidates_df,
        lambda df: df.join(candidate_texts_df, "first"),
        verify_candidates,
    )
    link_summary_df = summarize_links(
        members_df.select("member", "digest", "first", "copies"), links_df
    )
    representative_key = F.coalesce("component_first", "row_key")
    groups_df = materialize(
        join_lookup(
            sketches_df.drop("prefix"), link_summary_df, "digest", "left"
        ).select(
            F.col("row_key.id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            representative_key["id"].alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (F.col("row_key") == representative_key).alias("kept"),
            "row_key",
        )
    )
    release(sketches_df, members_df, candidates_df, links_df)
    levels.destroy()
    return groups_df


def _build_ordered_shingle_sets(
    texts: pa.Array, size: int, levels: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the distinct shingles of each text, sorted in the global order."""
    words = Words(texts, WHITE_SPACE)
    is_shingle_start = words.remaining >= size
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    byte_lengths = (
        byte_offsets[starts + np.minimum(words.remaining[starts], size)]
        - byte_offsets[starts]
    )
    shingles = (words.shingles(size)[starts] >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )
    shingles |= np.maximum((1 << _LENGTH_BITS) - 1 - byte_lengths, 0) << _HASH_BITS
    if levels is not None:
        shingles |= levels[shingles & (_NUM_SLOTS - 1)].astype(np.int64) << (
            _HASH_BITS + _LENGTH_BITS
        )
    text_offsets = np.searchsorted(starts, words.offsets).tolist()
    return [
        sorted_distinct(shingles[start:end]) for start, end in pairwise(text_offsets)
    ]


def _compute_frequency_levels(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Return the approximate log2 document frequency of the shingles in each hash slot.

    All documents are counted. Any ordering produces the same links, so approximate counts are
    enough; they only need to keep boilerplate out of the prefixes.
    """

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shingles = (
            np.concatenate(_build_ordered_shingle_sets(batch["text"], shingle_words))
            for batch in rebatch_by_size(batches, MEGABYTE)
        )
        while chunk := list(islice(shingles, _MEGABYTES_PER_COUNT)):
            sorted_shingles = np.sort(np.concatenate(chunk))
            shifted = sorted_shingles[_COMMON_FROM - 1 :]
            frequent, excess_counts = np.unique(
                shifted[shifted == sorted_shingles[: len(shifted)]], return_counts=True
            )
            slots = (frequent & (_NUM_SLOTS - 1)).astype(np.int32)
            yield pa.record_batch(
                {"slot": slots, "documents": excess_counts + _COMMON_FROM - 1}
            )

    level = F.least(F.log2(F.sum("documents")), F.lit((1 << _LEVEL_BITS) - 1)).cast(
        "tinyint"
    )
    slot_levels = (
        docs.select("text")
        .mapInArrow(count_frequent_shingles, "slot int, documents bigint")
        .groupBy("slot")
        .agg(level.alias("level"))
        .toArrow()
    )
    levels = np.zeros(_NUM_SLOTS, np.int8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _compute_sketches(
    texts_df: DataFrame, levels: Broadcast, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Return each set's size, a digest for exact deduplication, and its prefix for filtering."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance_numerator = ratio.denominator - ratio.numerator
        denominator = ratio.denominator
        for batch in rebatch_by_size(batches, MEGABYTE):
            shingle_sets = _build_ordered_shingle_sets(
                batch["text"], shingle_words, levels.value
            )
            prefixes = [
                s[
                    : len(s) * distance_numerator // denominator
                    + 1
                    + len(s) // _PREFIX_EXTENSION_INTERVAL
                ]
                for s in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    key_type = texts_df.schema["row_key"].dataType.simpleString()
    return texts_df.mapInArrow(
        sketch_batches,
        f"row_key {key_type}, size bigint, digest binary, prefix array<bigint>",
    )


def _assign_leaders(members_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Return a materialized table of the members that may have a match, with their ``leaders``.

    Each shingle added to two prefixes raises the overlap a matching pair must have by one (Wang, Li
    and Feng, SIGMOD 2012). The prefix filter can therefore be reapplied to the shingles that
    prefixes actually share, now that their exact counts are known: each member can drop its most
    frequent few. This prunes the many documents that only share a passage with others.
    """
    numerator, denominator = ratio.as_integer_ratio()
    postings_df = members_df.selectExpr("member", "size", "explode(prefix) AS key")
    shared_keys_df = find_shared_keys(
        postings_df, F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    compatible_keys_df = shared_keys_df.filter(
        f"holders > 2 OR smallest * {denominator} >= largest * {numerator}"
    )
    frequency_window = Window.partitionBy("member").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    leaders_df = (
        postings_df.join(compatible_keys_df, "key")
        .groupBy("member", "size", "holders", "leader")
        .count()
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .filter(
            f"so_far > size * {numerator} DIV {denominator * _PREFIX_EXTENSION_INTERVAL}"
        )
        .groupBy("member")
        .agg(leaders())
    )
    load = F.greatest(
        F.col("size") / _SHINGLES_PER_BLOCK, F.lit(1 / _SETS_PER_BLOCK)
    ).alias("load")
    candidates_df = materialize(
        members_df.select("member", "first", "copies", load).join(leaders_df, "member")
    )
    release(shared_keys_df)
    return candidates_df


def _select_candidate_texts(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return one ``(first, content)`` row per candidate, plus a few Bloom filter false positives.

    Texts are used because they take less space than their shingle sets.
    """
    return bloom_semi_join(
        texts_df.toDF("first", "content"), candidates_df, "first"
    ).dropDuplicates(["first"])
